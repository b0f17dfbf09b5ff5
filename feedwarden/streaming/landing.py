"""Jobs that ingest files as they arrive in a landing folder."""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from feedwarden.batch_planning import tune_for_tables, tune_for_files, get_batch_session
from feedwarden.functions.paths import is_top_level_csv
from feedwarden.functions.times import add_seconds, time_literal, utc_now
from feedwarden.operators.file_tasks import map_files
from feedwarden.operators.running import with_global_row_number
from feedwarden.plans.landing.archive import Archive
from feedwarden.plans.landing.cleaning import clean_files, add_output_metrics
from feedwarden.plans.runs.ledger import OUTPUT_PATHS, RunLedger, generate_base_run_id
from feedwarden.scratch import materialize
from feedwarden.sources.folder import resolve_folder
from feedwarden.sources.landing import MAX_FILE_BYTES, MIN_AGE_SECONDS, read_content
from feedwarden.sources.listing import list_files
from feedwarden.streaming.job import Job

FILES_PER_BATCH = 50_000

OUTCOME_SCHEMA = (
    "size_bytes bigint, sha256 string, status string, failure string, output_rows bigint, "
    f"invalid_rows bigint, archived_source_file string, {' string, '.join(OUTPUT_PATHS)} string"
)
_QUEUE_SCHEMA = (
    "queue_no bigint, file_path string, modified_at timestamp_ntz, problem string"
)


class _ArchivingJob(Job, ABC):
    """Selects files and moves them to an archive on the same file system, with timestamped names.

    The folder listing is persisted as a queue sorted by file name, and is refreshed only once the
    queue is drained. A file that cannot be moved is reported once, then skipped until it is
    modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        landing_dir: str,
        archive_dir: str,
        outcome: str,
    ):
        super().__init__(spark, folder)
        self.landing_dir = landing_dir
        self.archive = Archive(
            resolve_folder(spark, landing_dir), resolve_folder(spark, archive_dir)
        )
        listing_schema = f"{_QUEUE_SCHEMA}, size_bytes bigint"
        self.queue = self.table("queue", listing_schema, clustered_by="queue_no")
        self.picked = self.table(
            "picked",
            f"{listing_schema}, run_id bigint, picked_at timestamp_ntz, archived_name string",
        )
        self.finished = self.table(
            "finished", f"{_QUEUE_SCHEMA}, {outcome}", clustered_by="problem"
        )

    @abstractmethod
    def _wanted(self) -> Column:
        """Return a predicate on `file_path` that selects the files to process."""

    @abstractmethod
    def _process(self, picked: DataFrame) -> DataFrame:
        """Archive the selected files and return their rows for the `finished` table."""

    def watch(
        self,
        min_age_seconds: float = MIN_AGE_SECONDS,
        every: str = "1 second",
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Poll for existing and new files, processing each once it is `min_age_seconds` old."""
        return self._keep_polling(
            partial(self._poll, min_age_seconds, files_per_batch), every
        )

    def drain(
        self,
        min_age_seconds: float = MIN_AGE_SECONDS,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> None:
        """Process files like `watch`, but stop once none are ready."""
        self._poll_until_idle(partial(self._poll, min_age_seconds, files_per_batch))

    def _ready_files(self, min_age_seconds: float) -> DataFrame:
        is_old_enough = add_seconds(
            col("modified_at"), min_age_seconds
        ) <= time_literal(utc_now())
        unmovable = self.finished.read().where(
            "problem IN ('illegible_name', 'unmovable')"
        )
        listing = list_files(get_batch_session(self.spark), self.archive.landing)
        ready = listing.where(self._wanted() & is_old_enough)
        return materialize(
            ready.join(unmovable, ["file_path", "modified_at"], "left_anti")
        )

    def _pick(
        self, version: int, min_age_seconds: float, files: int
    ) -> DataFrame | None:
        """Select the next batch of files, or return None if none are ready.

        The files and their archive names are persisted before any move, so a replay can find them.
        """
        offset = (
            self.picked.change(version - 1).agg(F.max("queue_no")).first()[0]
            if version
            else 0
        )
        in_next_batch = col("queue_no").between(offset + 1, offset + files)
        queue = self.queue.change(self.queue.next_version() - 1)
        if queue is None or queue.where(in_next_batch).isEmpty():
            if (ready := self._ready_files(min_age_seconds)).isEmpty():
                return None
            tune_for_tables(ready)
            numbered = with_global_row_number(
                ready, ["file_path"], "queue_no", first=offset + 1
            )
            queue = self.queue.write(self.queue.next_version(), numbered)
        run_id = col("queue_no") + (generate_base_run_id() - offset)
        runs = queue.where(in_next_batch).withColumn("run_id", run_id)
        return self.picked.write(version, self.archive.choose_names(runs))

    def _poll(self, min_age_seconds: float, files_per_batch: int) -> bool:
        version = self.finished.next_version()
        picked = self.picked.change(version)
        if picked is None:
            picked = self._pick(version, min_age_seconds, files_per_batch)
        if picked is not None:
            tune_for_files(picked)
            self.finished.write(version, self._process(picked))
        return picked is not None


class BacklogArchiver(_ArchivingJob):
    """Archives pending `.csv` files, numbering them in name order and recording their checksums."""

    def __init__(
        self, spark: SparkSession, folder: str, landing_dir: str, archive_dir: str
    ):
        outcome_schema = "archived_name string, size_bytes bigint, sha256 string"
        super().__init__(spark, folder, landing_dir, archive_dir, outcome_schema)

    def _wanted(self) -> Column:
        return col("file_path").endswith(".csv")

    def _process(self, picked: DataFrame) -> DataFrame:
        return self.archive.take(picked, max_bytes=0)

    def read(self) -> DataFrame:
        """Return one row per file. `problem` gives the reason for any archive or read failure."""
        return self.finished.read().drop("modified_at")


class LandingWatcher(_ArchivingJob):
    """Runs the admissions job on each arriving CSV file, and records the runs in `ledger`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        landing_dir: str,
        archive_dir: str,
        output_dir: str,
        error_dir: str,
        mirror_dir: str | None = None,
        max_bytes: int = MAX_FILE_BYTES,
    ):
        super().__init__(spark, folder, landing_dir, archive_dir, OUTCOME_SCHEMA)
        self.ledger = RunLedger(spark, f"{folder}/ledger")
        self._destinations = (output_dir, error_dir, mirror_dir)
        self._max_bytes = max_bytes

    def _wanted(self) -> Column:
        return is_top_level_csv("file_path")

    def _process(self, picked: DataFrame) -> DataFrame:
        return self._clean(self.archive.take(picked, self._max_bytes))

    def _clean(self, files: DataFrame) -> DataFrame:
        return clean_files(
            files, *self._destinations, self._max_bytes, self.ledger
        ).outcomes

    def read(self) -> DataFrame:
        """Return one run per selected file with its outcome, or status 'picked' if it has none."""
        outcomes = self.finished.read().drop("file_path", "modified_at", "problem")
        runs = (
            self.picked.read()
            .drop("problem", "size_bytes")
            .join(outcomes, "queue_no", "left")
        )
        return runs.fillna({"status": "picked"})

    def verify(self) -> DataFrame:
        """Return the runs with checksums and metrics recomputed from the stored files.

        `sha256` is recomputed from the archived file. The latest successful run per path is flagged
        `is_current` and gets `clean_rows`, `invalid_rows` and `clean_cost_eur` from the current
        output files.
        """
        runs = materialize(self.read().drop("sha256", "invalid_rows"))
        latest = runs.where("status = 'succeeded'").groupBy("file_path").max("queue_no")
        metrics = add_output_metrics(
            latest.toDF("file_path", "queue_no"), *self._destinations[:2]
        )
        archive = self.archive.folder

        def compute_checksum(run: dict) -> dict:
            return (
                read_content(archive, run["archived_name"], 0)
                if run["archived_name"]
                else {}
            )

        return (
            map_files(runs, ["queue_no"], compute_checksum, "sha256 string")
            .join(metrics, ["queue_no", "file_path"], "left")
            .withColumn("is_current", isnotnull("clean_rows"))
        )


class CatchUpWatcher(LandingWatcher):
    """A `LandingWatcher` for outage recovery that uses the same folders and ledger.

    Sites often resend all their files after an outage. If the exact same file version was already
    processed successfully, it is archived as 'already_done' without being cleaned again.
    """

    def _clean(self, files: DataFrame) -> DataFrame:
        dedup_keys = ["file_path", "modified_at", "size_bytes", "sha256"]
        files = materialize(files)
        succeeded = (
            self.ledger.states().where("status = 'succeeded'").select(*dedup_keys)
        )
        processed = materialize(succeeded.intersect(files.select(*dedup_keys)))
        files = files.join(processed.withColumn("done", lit(True)), dedup_keys, "left")
        skipped = (
            files.where("done")
            .drop("file_bytes")
            .withColumn("status", lit("already_done"))
        )
        outcomes = super()._clean(files.where("done IS NULL"))
        return outcomes.unionByName(skipped, allowMissingColumns=True)
