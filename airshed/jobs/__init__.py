"""Batch jobs that move data between stores. Each is safe to rerun if interrupted at any point."""
