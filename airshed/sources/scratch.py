"""Scratch storage for intermediate results, under the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from airshed.session import is_local_mode
from airshed.sources.files import Folder, WorkFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> Folder:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if checkpoint_root is None and not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(checkpoint_root or tempfile.mkdtemp(prefix="airshed-"))
    return Folder(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, label: str) -> WorkFolder:
    """Create an empty folder on shared storage, inside the current :func:`scratch_scope` if any."""
    return WorkFolder(
        _scope.get() or get_shared_folder(spark), f"{label}-{uuid4().hex}"
    )


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[WorkFolder]:
    """Yield a folder from :func:`create_scratch_folder` and delete it on exit."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        folder.remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders and tables that this thread created within the block.

    Data that must outlive the block has to be written to a folder created before entering it.
    """
    with temporary_folder(spark, "scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. The result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder (scratch storage by default) and read them back.

    The result survives executor loss. Spark gets accurate size statistics, so it only broadcasts
    small results and can split skewed join keys. Prefer this in loops: a checkpoint retains the
    plan's size estimate, whose digit count multiplies with each join until query planning stalls.
    """
    folder = folder or create_scratch_folder(rows.sparkSession, "table") / "rows"
    rows.write.parquet(folder.path, compression="zstd")
    return folder.spark.read.schema(rows.schema).parquet(folder.path)
