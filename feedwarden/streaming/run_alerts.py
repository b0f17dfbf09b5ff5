"""Alerts for runs that never started and runs that never finished."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from feedwarden.batch_planning import tune_for_tables
from feedwarden.functions.times import add_seconds
from feedwarden.operators.running import order_by_time, over_later, running_min
from feedwarden.plans.runs.ledger import first_saved_at, parse_states
from feedwarden.scratch import materialize
from feedwarden.session import run_concurrently
from feedwarden.streaming.job import StreamJob
from feedwarden.streaming.tails import read_tails
from feedwarden.streaming.watcher import PATH_CLUSTER_EXPR, Releases

RUN_STATE_SCHEMA = (
    "state_id bigint, run_id bigint, saved_at timestamp_ntz, state_json string"
)

_CONTENT_KEY = ("file_path", "sha256")


def match_releases_to_runs(
    releases: DataFrame, picks: DataFrame, patience_seconds: float
) -> DataFrame:
    """As-of join each release to the first run that picked its file before the timeout."""
    pick = struct("saved_at", "state_id", "run_id")
    picks_by_timestamp = picks.groupBy(*_CONTENT_KEY, col("saved_at").alias("seen_at"))
    first_picks = picks_by_timestamp.agg(F.min(pick).alias("pick"))
    timeline = releases.unionByName(first_picks, allowMissingColumns=True)
    # Release rows have a null `pick`, so they sort before, and match, a pick with the same timestamp.
    order = order_by_time("seen_at", "pick")
    with_next_pick = over_later(
        timeline, _CONTENT_KEY, order, first=running_min(col("pick"))
    )
    within_timeout = col("first.saved_at") <= add_seconds(
        col("released_at"), patience_seconds
    )
    return (
        with_next_pick.where("pick IS NULL")
        .withColumn("answer", when(within_timeout, col("first")))
        .selectExpr(
            "event_id",
            "file_path",
            "released_at",
            "answer.run_id",
            "answer.saved_at AS picked_at",
            "answer IS NULL AS missed",
        )
    )


class MissedArrivals(StreamJob):
    """Matches debounced file arrivals to run states to detect files that no run picked in time.

    Start it with the file event stream and the run state stream, in that order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, patience_seconds: float = 3600
    ):
        super().__init__(spark, folder)
        self.patience_seconds = patience_seconds
        self._watcher = Releases(spark, folder)
        self._picks = self.table(
            "picks",
            "state_id bigint, run_id bigint, saved_at timestamp_ntz, file_path string, "
            "sha256 string",
            clustered_by=PATH_CLUSTER_EXPR,
        )
        self._answers = self.table(
            "answers",
            "event_id bigint, file_path string, released_at timestamp_ntz, run_id bigint, "
            "picked_at timestamp_ntz, missed boolean",
            ["event_id"],
        )

    def prepare(self, events: DataFrame, states: DataFrame) -> DataFrame:
        arrivals = self._watcher.prepare(events).select(struct("*").alias("arrival"))
        picks = (
            parse_states(states)
            .where("status = 'picked'")
            .dropna(subset=list(_CONTENT_KEY))
        )
        picks = picks.select(struct("*").alias("pick"))
        return arrivals.unionByName(picks, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        arrivals = batch.where("arrival IS NOT NULL").select("arrival.*")
        picks = batch.where("pick IS NOT NULL").select("pick.*")
        changed_releases, new_picks = run_concurrently(
            self.spark,
            lambda: self._watcher.apply(arrivals, batch_id),
            lambda: self._picks.write(batch_id, picks),
        )

        tune_for_tables(changed_releases, new_picks)
        changes = changed_releases.select(*_CONTENT_KEY, "released_at").union(
            new_picks.select(*_CONTENT_KEY, "saved_at")
        )
        lookback_start = add_seconds(col("released_at"), -self.patience_seconds).alias(
            "since"
        )
        releases = self._watcher.releases
        release_bounds = changes.select(*_CONTENT_KEY, lookback_start)
        affected_releases = materialize(
            read_tails(releases, "released_at", release_bounds, batch_id + 1).dropna(
                subset="released_at"
            )
        )
        tune_for_tables(changed_releases, affected_releases)
        pick_bounds = affected_releases.selectExpr(*_CONTENT_KEY, "seen_at AS since")
        candidate_picks = read_tails(self._picks, "saved_at", pick_bounds, batch_id + 1)
        matches = match_releases_to_runs(
            affected_releases, candidate_picks, self.patience_seconds
        )
        self._answers.write(
            batch_id, matches, replacing=changed_releases.select("event_id")
        )

    def read(self) -> DataFrame:
        return self._answers.read()


class StalledRuns(StreamJob):
    """Maintains an alert for each run that did not succeed by its deadline, in event time.

    A late-arriving success event retracts the alert if its timestamp meets the deadline.
    """

    def __init__(self, spark: SparkSession, folder: str, allowed_seconds: float = 1800):
        super().__init__(spark, folder)
        self.allowed_seconds = allowed_seconds
        run_schema = (
            "run_id bigint, picked_at timestamp_ntz, succeeded_at timestamp_ntz"
        )
        self._runs = self.table(
            "runs", run_schema, ["run_id"], clustered_by="shiftright(run_id, 12)"
        )
        # Each version is a snapshot of the runs whose deadline had not passed after that batch.
        self._open = self.table("open_runs", run_schema)
        self._clock = self.table("clock", "latest timestamp_ntz")
        self._alerts = self.table(
            "alerts",
            "run_id bigint, picked_at timestamp_ntz, deadline timestamp_ntz, "
            "succeeded_at timestamp_ntz, outcome string",
            ["run_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_states(stream).select("run_id", "saved_at", "status")

    def _not_on_time(self, runs: DataFrame) -> DataFrame:
        with_deadline = runs.withColumn(
            "deadline", add_seconds(col("picked_at"), self.allowed_seconds)
        )
        return with_deadline.where(
            "deadline IS NOT NULL AND (succeeded_at <= deadline) IS NOT TRUE"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_runs = materialize(
            batch.groupBy("run_id").agg(
                first_saved_at("picked").alias("picked_at"),
                first_saved_at("succeeded").alias("succeeded_at"),
                F.max("saved_at").alias("latest"),
            )
        )
        existing_runs = self._runs.lookup(batch_runs.select("run_id"), before=batch_id)
        min_timestamps = (
            F.min(time_col).alias(time_col)
            for time_col in ("picked_at", "succeeded_at")
        )
        merged_runs = (
            existing_runs.union(batch_runs.drop("latest"))
            .groupBy("run_id")
            .agg(*min_timestamps)
        )
        updated_runs, _ = run_concurrently(
            self.spark,
            lambda: self._runs.write(batch_id, merged_runs),
            lambda: self._clock.write(
                batch_id, batch_runs.agg(F.max("latest").alias("latest"))
            ),
        )

        previously_open = (
            self._open.change(batch_id - 1) if batch_id else updated_runs.limit(0)
        )
        candidates = self._not_on_time(
            updated_runs.union(
                previously_open.join(updated_runs, "run_id", "left_anti")
            )
        )
        max_event_time = (
            self._clock.read(before=batch_id + 1).agg(F.max("latest")).scalar()
        )
        candidates = materialize(
            candidates.withColumn("overdue", col("deadline") < max_event_time)
        )
        alerts = candidates.where("overdue").selectExpr(
            "*",
            "if(succeeded_at IS NULL, 'never_finished', 'finished_late') AS outcome",
        )
        run_concurrently(
            self.spark,
            lambda: self._alerts.write(
                batch_id, alerts, replacing=self._not_on_time(existing_runs)
            ),
            lambda: self._open.write(batch_id, candidates.where("NOT overdue")),
        )

    def read(self) -> DataFrame:
        return self._alerts.read()
