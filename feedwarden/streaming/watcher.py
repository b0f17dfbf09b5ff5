"""Convert raw folder watcher events into run triggers.

Each stage builds on the previous one: events are filtered to file arrivals, arrivals are debounced
into releases, and releases become triggers unless the same file version was triggered recently.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, isnotnull, lit, when

from feedwarden.batch_planning import tune_for_tables
from feedwarden.functions.paths import is_top_level_csv
from feedwarden.functions.times import add_seconds, time_literal
from feedwarden.operators.groups import keep_last
from feedwarden.operators.running import (
    order_by_time,
    running_max,
    with_preceding_aggregates,
    with_running_aggregates,
    running_min,
    total,
)
from feedwarden.operators.throttle import throttle
from feedwarden.scratch import materialize
from feedwarden.session import run_concurrently
from feedwarden.sinks.versioned import VersionedTable
from feedwarden.sources.landing import MIN_AGE_SECONDS
from feedwarden.sources.tables import empty_table
from feedwarden.streaming.job import StreamJob
from feedwarden.streaming.tails import TailRecomputation, read_tails

DEBOUNCE_SECONDS = 2
SUPPRESS_SECONDS = 30

# These jobs cluster their tables into hash buckets by file path.
PATH_CLUSTER_EXPR = "pmod(hash(file_path), 1024)"

_SNAPSHOT_SCHEMA = "size_bytes bigint, modified_at timestamp_ntz, sha256 string"
_EVENT_SCHEMA = "event_id bigint, file_path string, seen_at timestamp_ntz"
_FILE_VERSION_KEY = ("file_path", "modified_at", "size_bytes", "sha256")

FILE_EVENT_SCHEMA = (
    "event_id bigint, seen_at timestamp_ntz, event_type string, src_path string, "
    f"dest_path string, is_directory boolean, {_SNAPSHOT_SCHEMA}"
)


def create_heartbeat(spark: SparkSession, now: datetime) -> DataFrame:
    """Create an event with no file that advances an idle stream's event time to `now` (UTC)."""
    return spark.range(1, numPartitions=1).select(
        lit(-1).cast("long").alias("event_id"),
        time_literal(now).alias("seen_at"),
        lit("heartbeat").alias("event_type"),
    )


def filter_csv_arrivals(events: DataFrame) -> DataFrame:
    """Return the create, modify and move events for top-level CSV files in the landing folder."""
    return (
        events.where(
            "event_type IN ('created', 'modified', 'moved') AND NOT is_directory"
        )
        .withColumn("file_path", expr("if(event_type = 'moved', dest_path, src_path)"))
        .where(is_top_level_csv("file_path"))
        .select("event_id", "seen_at", "event_type", *_FILE_VERSION_KEY)
    )


def settle(
    arrivals: DataFrame, quiet_seconds: float, min_age_seconds: float
) -> DataFrame:
    """Debounce arrivals per path, waiting for both the quiet period and the minimum file age.

    Adds `released_at`, plus the count (`merged_events`) and earliest time (`waiting_since`) of the
    path's arrivals since its previous release. If the file no longer existed at a path's last
    arrival, that arrival is also returned, with a null `released_at`.
    """
    if quiet_seconds <= 0:
        raise ValueError("the quiet time must be positive")
    seen_at = col("seen_at")
    partition_keys = ["file_path"]
    order = order_by_time("seen_at")
    min_age_at = add_seconds(col("modified_at"), min_age_seconds)
    due_at = when(
        min_age_at.isNotNull(),
        greatest(min_age_at, add_seconds(seen_at, quiet_seconds)),
    )

    # When a path's arrivals share a timestamp, only the last one can be released.
    deduplicated = keep_last(
        arrivals, [*partition_keys, "seen_at"], ["event_id"], events=count("*")
    )
    prior_arrival_aggs = {
        "earlier": total(col("events")),
        "first_seen": running_min(seen_at),
    }
    debounced = materialize(
        with_running_aggregates(
            deduplicated,
            partition_keys,
            order,
            prior_arrival_aggs,
            later={"next_seen": running_min(seen_at)},
        )
        .withColumns({"released_at": due_at, "arrival_no": expr("earlier + events")})
        .where("next_seen IS NULL OR next_seen >= released_at")
    )
    prior_release_aggs = {
        "last_no": running_max(col("arrival_no")),
        "resumed": running_max(col("next_seen")),
    }
    return with_preceding_aggregates(
        debounced, partition_keys, order, **prior_release_aggs
    ).selectExpr(
        *arrivals.columns,
        "released_at",
        "arrival_no - coalesce(last_no, 0) AS merged_events",
        "coalesce(resumed, first_seen, seen_at) AS waiting_since",
    )


def _suppression(
    job: StreamJob,
    table_name: str,
    schema: str,
    events: VersionedTable,
    time_col: str,
    window_seconds: float,
) -> TailRecomputation:
    """Build a recomputation that throttles `events` per file version into the job's `table_name`."""

    def suppress_duplicates(df: DataFrame) -> DataFrame:
        return throttle(
            df.where("modified_at IS NOT NULL"),
            _FILE_VERSION_KEY,
            time_col,
            "event_id",
            window_seconds,
        )

    results = job.table(table_name, schema, ["event_id"], PATH_CLUSTER_EXPR)
    return TailRecomputation(
        events,
        results,
        _FILE_VERSION_KEY,
        time_col,
        time_col,
        time_col,
        suppress_duplicates,
        reach_seconds=window_seconds,
    )


def _filter_due_rows(df: DataFrame, time_col: str, as_of: datetime | None) -> DataFrame:
    return df.where(
        isnotnull(time_col) if as_of is None else col(time_col) <= time_literal(as_of)
    )


class Arrivals(StreamJob):
    """Appends CSV file arrivals to a table, deduplicating events that were logged more than once."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{_EVENT_SCHEMA}, event_type string, {_SNAPSHOT_SCHEMA}"
        self.arrivals = self.table("arrivals", schema, clustered_by=PATH_CLUSTER_EXPR)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_csv_arrivals(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return self.arrivals.write(batch_id, batch.dropDuplicates())
        incoming = materialize(batch.dropDuplicates())
        tune_for_tables(incoming)
        lower_bounds = incoming.selectExpr("file_path", "event_id", "seen_at AS since")
        existing = read_tails(self.arrivals, "seen_at", lower_bounds, before=batch_id)
        return self.arrivals.write(
            batch_id, incoming.join(existing, "event_id", "left_anti")
        )

    def read(self) -> DataFrame:
        return self.arrivals.read()


class DistinctArrivals(Arrivals):
    """Deduplicates arrivals of the same file version within the suppression window."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        suppress_seconds: float = SUPPRESS_SECONDS,
    ):
        super().__init__(spark, folder)
        schema = f"{_EVENT_SCHEMA}, {_SNAPSHOT_SCHEMA}, suppressed_events bigint"
        self._suppression = _suppression(
            self, "accepted", schema, self.arrivals, "seen_at", suppress_seconds
        )

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return self._suppression.apply(super().apply(batch, batch_id), batch_id)

    def read(self) -> DataFrame:
        return self._suppression.results.read()


class Releases(Arrivals):
    """Debounces arrivals. Pending paths are stored with their scheduled release time."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        quiet_seconds: float = DEBOUNCE_SECONDS,
        min_age_seconds: float = MIN_AGE_SECONDS,
    ):
        super().__init__(spark, folder)
        schema = (
            f"{_EVENT_SCHEMA}, waiting_since timestamp_ntz, released_at timestamp_ntz, {_SNAPSHOT_SCHEMA}, "
            "merged_events bigint"
        )
        self.releases = self.table("releases", schema, ["event_id"], PATH_CLUSTER_EXPR)
        self._settling = TailRecomputation(
            self.arrivals,
            self.releases,
            keys=["file_path"],
            time="seen_at",
            span_start="waiting_since",
            span_end="released_at",
            compute=partial(
                settle, quiet_seconds=quiet_seconds, min_age_seconds=min_age_seconds
            ),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return self._settling.apply(super().apply(batch, batch_id), batch_id)

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Return the releases due by `as_of` (UTC). If it is None, include pending releases."""
        return _filter_due_rows(self.releases.read(), "released_at", as_of).drop(
            "seen_at", "waiting_since"
        )


class Triggers(Releases):
    """Runs the full watcher pipeline, emitting one trigger with the file's snapshot per run.

    A trigger is appended to `triggers` once the watermark, the maximum `seen_at` of all events,
    reaches its trigger time. Until then it is pending (see `waiting`) and may be cancelled. Only a
    late event, one that arrives behind the watermark, can retract an emitted trigger.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        quiet_seconds: float = DEBOUNCE_SECONDS,
        min_age_seconds: float = MIN_AGE_SECONDS,
        suppress_seconds: float = SUPPRESS_SECONDS,
    ):
        super().__init__(spark, folder, quiet_seconds, min_age_seconds)
        schema = f"event_id bigint, file_path string, released_at timestamp_ntz, {_SNAPSHOT_SCHEMA}"
        self._suppression = _suppression(
            self, "planned", schema, self.releases, "released_at", suppress_seconds
        )
        schema = schema.replace("released_at", "triggered_at")
        self.triggers = self.table("triggers", schema, ["event_id"], PATH_CLUSTER_EXPR)
        # Each version holds all triggers pending after that batch, plus a watermark (`clock`) row.
        self._waiting = self.table("waiting", f"{schema}, clock timestamp_ntz")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def _left_by(self, version: int) -> DataFrame:
        state = self._waiting.change(version)
        return empty_table(self.spark, self._waiting.schema) if state is None else state

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Process a micro-batch and return the triggers that became due."""
        self._suppression.apply(
            super().apply(filter_csv_arrivals(batch), batch_id), batch_id
        )
        planned, cancelled = (
            self._suppression.results.change(batch_id, live).toDF(
                *self.triggers.columns
            )
            for live in (True, False)
        )
        previous_state = self._left_by(batch_id - 1)
        tune_for_tables(planned, previous_state)
        event_times = previous_state.select("clock", "clock").union(
            batch.selectExpr("seen_at", "NULL")
        )
        max_times = (
            event_times.toDF("now", "before").agg(F.max("now"), F.max("before")).first()
        )
        watermark, previous_watermark = (
            time_literal(timestamp or datetime.min) for timestamp in max_times
        )
        changed_triggers = planned.union(cancelled)
        active = previous_state.dropna(subset="event_id").join(
            changed_triggers, "event_id", "left_anti"
        )
        active = active.drop("clock").union(planned)
        is_due = col("triggered_at") <= watermark
        watermark_df = self.spark.range(1, numPartitions=1).select(
            watermark.alias("clock")
        )
        next_state = active.where(~is_due).unionByName(
            watermark_df, allowMissingColumns=True
        )
        retracted = cancelled.where(col("triggered_at") <= previous_watermark)
        run_concurrently(
            self.spark,
            lambda: self.triggers.write(
                batch_id, active.where(is_due), replacing=retracted
            ),
            lambda: self._waiting.write(batch_id, next_state),
        )
        return self.triggers.change(batch_id, live=True)

    def _batches_done(self) -> int:
        return min(self.triggers.next_version(), self._waiting.next_version())

    def waiting(self) -> DataFrame:
        """Return the pending triggers, which the watermark has not reached yet."""
        return (
            self._left_by(self._batches_done() - 1)
            .dropna(subset="event_id")
            .drop("clock")
        )

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Return the triggers due by `as_of` (UTC). If it is None, include pending triggers."""
        emitted = self.triggers.read(before=self._batches_done())
        return _filter_due_rows(emitted.union(self.waiting()), "triggered_at", as_of)
