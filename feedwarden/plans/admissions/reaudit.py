"""Re-audit of processed stays: recomputes the derived columns and blocks publication on failure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, nanvl, struct

from feedwarden.operators.columns import nans_to_nulls
from feedwarden.operators.groups import join_groups
from feedwarden.operators.rules import (
    Predicate,
    as_column,
    explode_names,
    first_matching_name,
    all_matching_names,
)
from feedwarden.plans.admissions.records import (
    AGE_GROUPS,
    DERIVED_COLUMNS,
    STAY_DEDUP_KEY,
    cost_per_day,
)

MAX_STAY_DAYS = 365

# Listed in order of precedence for choosing a run's first failure.
ROW_CHECKS = (
    "null_critical",
    "stay_mismatch",
    "cost_per_day_mismatch",
    "invalid_age_group",
    "invalid_readmission_type",
    "stay_out_of_bounds",
    "negative_cost_per_day",
    "negative_cost",
    "remaining_duplicates",
)
COUNTERS = tuple(
    f"backup_{name}"
    for name in ("checked_rows", "row_count_expected", "row_count_actual", *ROW_CHECKS)
)


def _parse_date_sql(field: str) -> str:
    return rf"try_cast(regexp_substr({field}, r'\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z') AS date)"


def _build_violation_predicates(stays: DataFrame) -> dict[str, Predicate]:
    """Build violation predicates for the checks that can be evaluated on a single row."""
    expected_days = f"datediff({_parse_date_sql('discharge_date')}, {_parse_date_sql('admission_date')})"
    cost_diff = nanvl(F.abs(col("cost_per_day") - cost_per_day()), lit(0.0))
    is_boolean = dict(stays.dtypes)["readmission"] == "boolean"
    allowed_flags = "(true, false)" if is_boolean else "('True', 'False')"
    return {
        "null_critical": " OR ".join(
            f"{field} IS NULL"
            for field in (*STAY_DEDUP_KEY, "cost_eur", *DERIVED_COLUMNS)
        ),
        "stay_mismatch": f"(length_of_stay_days = {expected_days}) IS NOT TRUE",
        "cost_per_day_mismatch": cost_diff > 0.01,
        "invalid_age_group": f"(age_group IN {tuple(AGE_GROUPS)}) IS NOT TRUE",
        "invalid_readmission_type": f"(readmission IN {allowed_flags}) IS NOT TRUE",
        "stay_out_of_bounds": f"length_of_stay_days NOT BETWEEN 0 AND {MAX_STAY_DAYS}",
        "negative_cost_per_day": "cost_per_day < 0",
        "negative_cost": "cost_eur < 0",
    }


def list_violations(stays: DataFrame, run_col: str, row_id_col: str) -> DataFrame:
    """Return one row per stay and failed `check_name`."""
    failed_check = explode_names(
        all_matching_names(_build_violation_predicates(stays))
    ).alias("check_name")
    duplicate_keys = (
        stays.groupBy(run_col, *STAY_DEDUP_KEY)
        .agg(F.min(row_id_col).alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = join_groups(stays, duplicate_keys, [run_col, *STAY_DEDUP_KEY]).where(
        col(row_id_col) > col("first_id")
    )
    return (
        nans_to_nulls(stays)
        .select(row_id_col, failed_check, run_col)
        .union(duplicates.select(row_id_col, lit("remaining_duplicates"), run_col))
    )


def count_violations(stays: DataFrame, run_col: str) -> DataFrame:
    """Return `backup_checked_rows` and a violation count per row check for each run with stays."""
    counts = {
        name: count_if(as_column(predicate))
        for name, predicate in _build_violation_predicates(stays).items()
    }
    counts["checked_rows"] = F.count("*")
    counts["remaining_duplicates"] = F.count("*") - count_distinct(
        struct(*STAY_DEDUP_KEY)
    )
    return (
        nans_to_nulls(stays)
        .groupBy(run_col)
        .agg(*(count.alias(f"backup_{name}") for name, count in counts.items()))
    )


def find_failing_runs(stays: DataFrame, run_col: str) -> DataFrame:
    """Return the runs in which at least one stay fails a check."""
    has_violations = " OR ".join(f"backup_{name} > 0" for name in ROW_CHECKS)
    return count_violations(stays, run_col).where(has_violations).select(run_col)


def report(runs: DataFrame, stays: DataFrame, run_col: str) -> DataFrame:
    """Add the twelve counters and `first_failure` to `runs`.

    `runs` holds the values reported by upstream stages: `valid_rows`, `duplicates_removed` and the
    `column_names` of their output.
    """
    required_columns = ", ".join(
        f"'{name}'" for name in (*DERIVED_COLUMNS, "readmission")
    )
    row_check_failures = {name: f"backup_{name} > 0" for name in ROW_CHECKS}
    failures = {
        "no_rows": "backup_checked_rows = 0",
        "missing_columns": f"size(array_except(array({required_columns}), column_names)) > 0",
        "null_critical": row_check_failures.pop("null_critical"),
        "row_count": "backup_row_count_expected IS DISTINCT FROM backup_row_count_actual",
        **row_check_failures,
    }
    violation_counts = count_violations(stays, run_col)
    return (
        runs.join(violation_counts, run_col, "left")
        .fillna(0, violation_counts.drop(run_col).columns)
        .selectExpr(
            "*",
            "try_subtract(valid_rows, duplicates_removed) AS backup_row_count_expected",
            "backup_checked_rows AS backup_row_count_actual",
        )
        .withColumn("first_failure", first_matching_name(failures))
    )
