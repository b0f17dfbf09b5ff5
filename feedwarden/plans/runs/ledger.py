"""Track run status from the JSON state documents saved during each run."""

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, greatest, lit, when
from pyspark.sql.types import StructType

from feedwarden.functions.times import (
    from_epoch_nanos,
    seconds_between,
    time_literal,
    utc_now,
)
from feedwarden.operators.columns import evaluate_once
from feedwarden.operators.groups import keep_last
from feedwarden.operators.quantiles import nearest_rank, order_statistics
from feedwarden.scratch import materialize
from feedwarden.sources.tables import read_parquet

STATE_SCHEMA = (
    "state_id bigint, run_id bigint, saved_at timestamp_ntz, status string, file_path string, "
    "size_bytes bigint, modified_at timestamp_ntz, sha256 string, archived_source_file string, "
    "processed_csv_path string, invalid_csv_path string, summary_json_path string, failure string"
)
OUTPUT_PATHS = ("processed_csv_path", "invalid_csv_path", "summary_json_path")
_TEXT_FIELDS = ("archived_source_file", *OUTPUT_PATHS, "failure")
DETAIL_COLUMNS = ("file_path", "size_bytes", "modified_at", "sha256", *_TEXT_FIELDS)

# Variants preserve each value's JSON type; string and numeric types would silently coerce values.
_DOCUMENT_SCHEMA = f"""struct<status variant, {", ".join(f"{name} variant" for name in _TEXT_FIELDS)},
    source_snapshot struct<
        path variant, size_bytes variant, modified_at_ns variant, sha256 variant
    >,
    closes bigint>"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _extract_typed_field(field: str, data_type: str) -> Column:
    field_path = f"document.{field}"
    return expr(
        f"if(schema_of_variant({field_path}) = '{data_type}', try_cast({field_path} AS {data_type}), NULL)"
    )


def parse_states(states: DataFrame) -> DataFrame:
    """Parse state documents into columns. `status` and all details are null for corrupt ones."""
    # The JSON parser stops after one value, so wrap the document in an array with a sentinel.
    # The sentinel is only reached if the document is complete and has no trailing content.
    wrapped_json = expr(
        """concat('[', state_json, ',{"closes":', xxhash64(state_json), '}]')"""
    )
    is_valid = """size(parsed) = 2 AND get(parsed, 1).closes = xxhash64(state_json)
        AND try_cast(get(parsed, 0).status AS string) IN ('picked', 'succeeded')"""
    parsed_states = (
        states.withColumn(
            "parsed",
            from_json(wrapped_json, f"array<{_DOCUMENT_SCHEMA}>", _STRICT_JSON_OPTIONS),
        )
        .withColumn("document", expr(f"if({is_valid}, get(parsed, 0), NULL)"))
        .withColumns(
            {
                "status": _extract_typed_field("status", "STRING"),
                "file_path": _extract_typed_field("source_snapshot.path", "STRING"),
                "size_bytes": _extract_typed_field(
                    "source_snapshot.size_bytes", "BIGINT"
                ),
                "modified_at": from_epoch_nanos(
                    _extract_typed_field("source_snapshot.modified_at_ns", "BIGINT")
                ),
                "sha256": _extract_typed_field("source_snapshot.sha256", "STRING"),
                **{name: _extract_typed_field(name, "STRING") for name in _TEXT_FIELDS},
            }
        )
    )
    return evaluate_once(
        parsed_states.select(
            "state_id", "run_id", "saved_at", "status", *DETAIL_COLUMNS
        )
    )


def first_saved_at(status: str) -> Column:
    """Return an aggregate for the earliest time a run saved a valid state with `status`."""
    return F.min(when(col("status") == status, col("saved_at")))


def get_current_runs(parsed_states: DataFrame) -> DataFrame:
    """Return one row per run from its latest valid state. Duplicate states have no effect."""
    flagged_states = parsed_states.selectExpr(
        "*", "isnotnull(status) AS readable", "status <> 'picked' AS done"
    )
    latest_states = keep_last(
        flagged_states,
        ["run_id"],
        ["readable", "saved_at", "done", "state_id"],
        picked_at=first_saved_at("picked"),
        succeeded_at=first_saved_at("succeeded"),
        corrupt_states=expr("count(DISTINCT if(readable, NULL, state_id))"),
    )
    return latest_states.selectExpr(
        "run_id",
        "coalesce(status, 'unknown') AS status",
        *DETAIL_COLUMNS,
        "picked_at",
        "succeeded_at",
        "corrupt_states",
    )


def generate_base_run_id() -> int:
    """Return a starting ID for new runs, using epoch microseconds to avoid reading run history."""
    return time.time_ns() // 1000


@dataclass(frozen=True)
class RunLedger:
    """An append-only table of parsed run states that tolerates duplicate appends."""

    spark: SparkSession
    location: str

    def append(self, parsed_states: DataFrame) -> None:
        """Append states in the `parse_states` schema, filling missing columns with null."""
        parsed_states.to(StructType.fromDDL(STATE_SCHEMA)).write.mode("append").parquet(
            self.location
        )

    def record_new(self, runs: DataFrame) -> None:
        """Save the `status` of runs that this process started, without reading the ledger."""
        self.append(runs.withColumn("saved_at", time_literal(utc_now())))

    def record(self, runs: DataFrame, status: str) -> None:
        """Save a new latest state for each run. `saved_at` never decreases, despite clock skew."""
        last_saved = (
            self.states().groupBy("run_id").agg(F.max("saved_at").alias("saved_at"))
        )
        saved_at = greatest("saved_at", time_literal(utc_now()))
        state_columns = {"saved_at": saved_at, "status": lit(status)}
        self.append(runs.join(last_saved, "run_id", "left").withColumns(state_columns))

    def states(self) -> DataFrame:
        """Return all states in the ledger."""
        return read_parquet(self.spark, self.location, STATE_SCHEMA)

    def runs(self) -> DataFrame:
        """Return the current state of every run."""
        return get_current_runs(self.states())


def compute_daily_health(runs: DataFrame) -> DataFrame:
    """Compute daily counts of started and unfinished runs, and durations of successful runs."""
    started_runs = materialize(
        runs.where("picked_at IS NOT NULL").select(
            col("picked_at").cast("date").alias("run_date"),
            "size_bytes",
            seconds_between(col("picked_at"), col("succeeded_at")).alias("seconds"),
        )
    )
    agg_exprs = (
        "count(*) AS runs",
        "count(seconds) AS succeeded_runs",
        "count(*) - count(seconds) AS unfinished_runs",
        "coalesce(sum(size_bytes), 0) AS bytes_picked",
    )
    duration_stats = order_statistics(
        started_runs,
        ["run_date"],
        "seconds",
        median_seconds=nearest_rank(1, 2),
        p95_seconds=nearest_rank(19, 20),
        max_seconds=nearest_rank(1, 1),
    )
    totals = started_runs.groupBy("run_date").agg(*map(expr, agg_exprs))
    return totals.join(duration_stats.drop("value_count"), "run_date", "left")
