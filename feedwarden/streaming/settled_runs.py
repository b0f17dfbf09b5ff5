"""Execute a run for each watcher trigger: archive, clean, publish and record."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from feedwarden.batch_planning import tune_for_tables, tune_for_files, get_batch_session
from feedwarden.functions.paths import is_top_level_csv
from feedwarden.functions.times import time_literal, utc_now
from feedwarden.operators.groups import join_groups
from feedwarden.operators.running import (
    order_by_id,
    with_global_row_number,
    with_row_number,
)
from feedwarden.plans.landing.archive import Archive
from feedwarden.plans.landing.cleaning import clean_files
from feedwarden.plans.runs.ledger import OUTPUT_PATHS, RunLedger, generate_base_run_id
from feedwarden.scratch import materialize
from feedwarden.sources.folder import resolve_folder
from feedwarden.sources.landing import (
    MAX_FILE_BYTES,
    MIN_AGE_SECONDS,
    read_listed_files,
)
from feedwarden.sources.listing import list_files
from feedwarden.sources.tables import empty_table
from feedwarden.streaming.landing import OUTCOME_SCHEMA
from feedwarden.streaming.watcher import (
    PATH_CLUSTER_EXPR,
    FILE_EVENT_SCHEMA,
    DEBOUNCE_SECONDS,
    SUPPRESS_SECONDS,
    Triggers,
    create_heartbeat,
)

# An event may include the file contents, as notifications from a versioned store can.
DROP_SCHEMA = f"{FILE_EVENT_SCHEMA}, file_bytes binary"

_FILE_STATE_COLUMNS = ["file_path", "size_bytes", "modified_at"]


class TriggeredRunJob(Triggers):
    """Starts runs only for due triggers, one per trigger.

    Call `start` with a stream of `DROP_SCHEMA`, or `watch` to generate events by polling the
    landing folder. A run uses its event's file contents if present, and otherwise moves the file
    out of the landing folder. Suppressed duplicates remain in the landing folder.
    """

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
        quiet_seconds: float = DEBOUNCE_SECONDS,
        min_age_seconds: float = MIN_AGE_SECONDS,
        suppress_seconds: float = SUPPRESS_SECONDS,
    ):
        super().__init__(
            spark, folder, quiet_seconds, min_age_seconds, suppress_seconds
        )
        self.archive = Archive(
            resolve_folder(spark, landing_dir), resolve_folder(spark, archive_dir)
        )
        self.ledger = RunLedger(spark, f"{folder}/ledger")
        self._destinations = (output_dir, error_dir, mirror_dir)
        self._max_bytes = max_bytes
        event_schema = "event_id bigint, file_path string"
        self._contents = self.table(
            "contents",
            f"{event_schema}, file_bytes binary",
            clustered_by=PATH_CLUSTER_EXPR,
        )
        self._picked = self.table(
            "picked",
            f"{event_schema}, run_id bigint, modified_at timestamp_ntz, triggered_at timestamp_ntz, "
            "picked_at timestamp_ntz, archived_name string, problem string, size_bytes bigint",
            clustered_by=PATH_CLUSTER_EXPR,
        )
        self._finished = self.table("finished", f"run_id bigint, {OUTCOME_SCHEMA}")
        # Each version is a snapshot of the folder. New or modified files have an `event_id`.
        self._looks = self.table("looks", FILE_EVENT_SCHEMA)

    def _pick(self, triggers: DataFrame, version: int) -> DataFrame:
        """Assign run IDs in trigger order and persist each run's archive name."""
        if (recorded := self._picked.change(version)) is not None:
            return recorded
        tune_for_tables(triggers)
        started_runs = self._picked.lookup(
            triggers.select("event_id", "file_path"), before=version
        )
        new_triggers = triggers.join(started_runs, "event_id", "left_anti")
        runs = with_global_row_number(
            new_triggers, ["triggered_at", "event_id"], "run_id", generate_base_run_id()
        )
        runs = materialize(
            runs.selectExpr("*", "nvl2(sha256, NULL, 'unreadable') AS problem")
        )
        runs_per_path = runs.groupBy("file_path").agg(count("*").alias("editions"))
        numbered_runs = with_row_number(
            runs, ["file_path"], order_by_id("run_id"), "edition_no"
        )
        with_archive_names = self.archive.choose_names(
            join_groups(numbered_runs, runs_per_path, ["file_path"])
        )
        return self._picked.write(version, with_archive_names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        events = materialize(batch)
        payloads = events.where("file_bytes IS NOT NULL").selectExpr(
            "event_id",
            "if(event_type = 'moved', dest_path, src_path) AS file_path",
            "file_bytes",
        )
        self._contents.write(batch_id, payloads)
        picked = self._pick(
            super().apply(events.drop("file_bytes"), batch_id), batch_id
        )
        outcomes = empty_table(self.spark, self._finished.schema)
        if not picked.isEmpty():
            tune_for_files(picked)
            join_keys = ["event_id", "file_path"]
            contents = self._contents.lookup(picked.select(*join_keys)).dropDuplicates(
                join_keys
            )
            files = self.archive.take(
                picked.join(contents, join_keys, "left"), self._max_bytes
            )
            cleaned = clean_files(
                files, *self._destinations, self._max_bytes, self.ledger
            )
            outcomes = cleaned.outcomes
        self._finished.write(batch_id, outcomes)

    def _look(self, version: int, now: datetime) -> DataFrame | None:
        """Diff the folder against the last snapshot and write a new one.

        Return None without writing if nothing changed and no trigger is due.
        """
        previous = empty_table(self.spark, FILE_EVENT_SCHEMA)
        if version:
            archived_runs = self._finished.change(version - 1).where(
                "archived_source_file IS NOT NULL"
            )
            archived_files = self._picked.change(version - 1).join(
                archived_runs, "run_id", "left_semi"
            )
            previous = self._looks.change(version - 1)
            previous = previous.join(
                archived_files,
                previous["src_path"] == archived_files["file_path"],
                "left_anti",
            )
        previous = previous.dropna(subset="src_path").withColumnRenamed(
            "src_path", "file_path"
        )
        listing = materialize(
            list_files(get_batch_session(self.spark), self.archive.landing)
            .where(is_top_level_csv("file_path"))
            .withColumn("present", lit(True))
            .join(
                previous.select(*_FILE_STATE_COLUMNS, lit(True).alias("known")),
                _FILE_STATE_COLUMNS,
                "full",
            )
        )
        tune_for_tables(listing)
        changed_files = listing.where("known IS NULL OR present IS NULL")
        due_triggers = self.waiting().where(col("triggered_at") <= time_literal(now))
        if changed_files.isEmpty() and due_triggers.isEmpty():
            return None
        hashed_files = materialize(
            read_listed_files(changed_files.where("present"), self.archive.landing, 0)
        )
        events = with_global_row_number(
            hashed_files, ["file_path"], "event_id", generate_base_run_id()
        )
        event_columns = {"event_type": lit("modified"), "is_directory": lit(False)}
        snapshot = (
            events.unionByName(
                listing.where("known AND present"), allowMissingColumns=True
            )
            .withColumnRenamed("file_path", "src_path")
            .withColumns(event_columns | {"seen_at": time_literal(now)})
            .unionByName(create_heartbeat(self.spark, now), allowMissingColumns=True)
        )
        return self._looks.write(version, snapshot)

    def poll(self, now: datetime | None = None) -> bool:
        """Scan the folder once and run the triggers due at `now` (UTC). Return False if idle."""
        version = self._finished.next_version()
        snapshot = self._looks.change(version)
        if snapshot is None:
            snapshot = self._look(version, now or utc_now())
        if snapshot is not None:
            events = snapshot.where("event_id IS NOT NULL")
            self.apply(
                events.withColumn("file_bytes", lit(None).cast("binary")), version
            )
        return snapshot is not None

    def watch(self, interval: str = "1 second") -> StreamingQuery:
        """Poll the landing folder at the given `interval` until stopped."""
        return self._keep_polling(self.poll, interval)

    def account_for(self, events: DataFrame) -> DataFrame:
        """Add the `outcome` of each `event_id` and the details of its run, if any.

        The outcome is 'ignored' if the event is not a CSV arrival, 'overwritten' if the path
        changed before it was due, 'repeat' if it was suppressed as a duplicate, 'waiting' if its
        trigger is pending, and otherwise the status of its run.
        """
        run_paths = self.ledger.runs().select(
            "run_id", "archived_source_file", *OUTPUT_PATHS
        )
        runs = (
            self._picked.read()
            .select("event_id", "run_id", "triggered_at")
            .join(self._finished.read().drop(*run_paths.columns[1:]), "run_id", "left")
            .join(run_paths, "run_id", "left")
            .fillna({"status": "picked"})
        )
        stages = {
            "waiting": self.waiting(),
            "repeat": self.releases.read().where("released_at IS NOT NULL"),
            "overwritten": self.arrivals.read(),
        }
        enriched = events.join(runs, "event_id", "left")
        for name, stage_events in stages.items():
            labels = stage_events.select("event_id", lit(name).alias(name))
            enriched = enriched.join(labels, "event_id", "left")
        outcome = coalesce("status", *stages, lit("ignored"))
        return enriched.withColumn("outcome", outcome).drop("status", *stages)
