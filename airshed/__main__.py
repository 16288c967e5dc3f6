"""CLI entry point. Run ``python -m airshed`` or pass this file to ``spark-submit``."""

from airshed.cli import main

main()
