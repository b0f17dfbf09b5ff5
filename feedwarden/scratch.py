"""Intermediate tables in the cluster's shared directory, `spark.checkpoint.dir`.

A materialized table survives executor loss, truncates the lineage of iterative jobs, allows column
pruning for each consumer, and gives the optimizer an actual size instead of an estimate.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from feedwarden.errors import FeedError
from feedwarden.sources import hadoop

_transient_folders: ContextVar[list[str] | None] = ContextVar(
    "transient_folders", default=None
)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise FeedError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedwarden-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared scratch directory, deleted on application or `transient_scratch` exit."""
    folder = hadoop.qualify_location(
        spark, f"{_get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    file_system, path = hadoop.get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    tracked_folders = _transient_folders.get()
    if tracked_folders is None:
        file_system.deleteOnExit(path)
    else:
        tracked_folders.append(folder)
    return folder


@contextmanager
def transient_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in the block on exit. Intended for long-running jobs."""
    tracked_folders: list[str] = []
    token = _transient_folders.set(tracked_folders)
    try:
        yield
    finally:
        _transient_folders.reset(token)
        for folder in tracked_folders:
            file_system, path = hadoop.get_filesystem_and_path(spark, folder)
            file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, so it is computed only once."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "stage")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
