"""Tune Spark SQL settings for each micro-batch based on its input size.

Adaptive query execution runs every shuffle and broadcast as a separate job, and whole-stage codegen
compiles every stage. Both pay off on large batches, but their overhead dominates small ones.
Settings are changed only in the stream's own session and never affect results.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from feedwarden.sources import hadoop

SMALL_INPUT_BYTES = 1 << 20

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SMALL_INPUT_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.wholeStage": "false",
}


@dataclass
class _BatchContext:
    session: SparkSession
    usual: dict[str, str]
    is_small: bool = False

    def configure(self, settings: dict[str, str]) -> None:
        for key, value in settings.items():
            self.session.conf.set(key, value)


_current_batch: ContextVar[_BatchContext | None] = ContextVar("batch", default=None)


@contextmanager
def batch_scope(spark: SparkSession, stream_session: SparkSession) -> Iterator[None]:
    """Run a batch in `stream_session`, using the settings of `spark` until the batch is tuned."""
    base_conf, previous_conf = (
        {
            key: session.conf.get(key)
            for key in (*_SMALL_INPUT_CONF, _SHUFFLE_PARTITIONS_KEY)
        }
        for session in (spark, stream_session)
    )
    batch = _BatchContext(stream_session, base_conf)
    batch.configure(base_conf)
    token = _current_batch.set(batch)
    try:
        yield
    finally:
        _current_batch.reset(token)
        batch.configure(previous_conf)


def get_batch_session(spark: SparkSession) -> SparkSession:
    """Return the active batch's session, or `spark` if no batch is active."""
    batch = _current_batch.get()
    return batch.session if batch else spark


def _tune_for_bytes(size_bytes: int) -> None:
    if batch := _current_batch.get():
        cores = batch.session.sparkContext.defaultParallelism
        small_conf = _SMALL_INPUT_CONF | {
            _SHUFFLE_PARTITIONS_KEY: str(
                min(cores // 8 + 1, int(batch.usual[_SHUFFLE_PARTITIONS_KEY]))
            )
        }
        batch.is_small = size_bytes <= SMALL_INPUT_BYTES
        batch.configure(small_conf if batch.is_small else batch.usual)


def tune_for_tables(*tables: DataFrame) -> None:
    """Tune the rest of the active batch, if any, for the total on-disk size of `tables`."""
    if batch := _current_batch.get():
        folders = {
            file.rpartition("/")[0] for table in tables for file in table.inputFiles()
        }
        _tune_for_bytes(
            sum(hadoop.get_size_bytes(batch.session, folder) for folder in folders)
        )


def tune_for_files(files_df: DataFrame) -> None:
    """Like `tune_for_tables`, but estimate the input size from a file listing's `size_bytes`."""
    if _current_batch.get():
        _tune_for_bytes(
            files_df.agg(F.sum(greatest("size_bytes", lit(1024)))).first()[0] or 0
        )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `keys_df` if the active batch is small.

    `keys_df` must be derived from the tables passed to `tune_for_tables`.
    """
    batch = _current_batch.get()
    return keys_df.hint("broadcast") if batch and batch.is_small else keys_df
