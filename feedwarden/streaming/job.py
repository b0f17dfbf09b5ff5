"""Base classes for streaming jobs with idempotent batches and one checkpoint and table folder."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedwarden.batch_planning import batch_scope
from feedwarden.scratch import create_scratch_folder, transient_scratch
from feedwarden.session import setting
from feedwarden.sinks.versioned import VersionedTable


class Job:
    """A long-running job that keeps all its state in tables under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        clustered_by: str | None = None,
    ) -> VersionedTable:
        """Return the versioned table `name` under the job's folder."""
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, key, clustered_by
        )

    def _keep_polling(self, poll: Callable[[], object], every: str) -> StreamingQuery:
        """Start a rate stream that calls `poll` on each trigger, for input with no Spark source."""

        def on_trigger(batch: DataFrame, _batch_id: int) -> None:
            with transient_scratch(self.spark), batch_scope(
                self.spark, batch.sparkSession
            ):
                poll()

        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = ticks.writeStream.option(
            "checkpointLocation", create_scratch_folder(self.spark, "ticks")
        )
        return writer.foreachBatch(on_trigger).trigger(processingTime=every).start()

    def _poll_until_idle(self, poll: Callable[[], bool]) -> None:
        """Run `_keep_polling` until `poll` returns False to signal that no work is left."""
        idle = threading.Event()
        query = self._keep_polling(
            lambda: idle.is_set() or poll() or idle.set(), "50 milliseconds"
        )
        try:
            while not idle.is_set() and not query.awaitTermination(0.05):
                continue
        finally:
            query.stop()


class StreamJob(Job, ABC):
    """A streaming job that updates tables under `folder` and resumes from its checkpoint there.

    Batch n reads the table snapshots preceding version n and writes version n. Replaying a batch
    after a failure is therefore idempotent, and no data is lost or duplicated.
    """

    output_mode = "append"

    # Partition count for jobs with a state store, where every partition commits files in every
    # batch. It is fixed at the first start, and adaptive query execution cannot reduce it.
    state_partitions: int | None = None

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Apply a micro-batch to the tables. Jobs with downstream consumers return changed rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, such as '10 seconds'.

        If `every` is None, process all available input and stop.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with transient_scratch(self.spark), batch_scope(
                self.spark, batch.sparkSession
            ):
                self.apply(batch, batch_id)

        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        if self.state_partitions is None:
            return writer.start()
        with setting(
            self.spark, "spark.sql.shuffle.partitions", str(self.state_partitions)
        ):
            return writer.start()
