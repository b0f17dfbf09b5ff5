"""Verify and resume runs that were interrupted after staging their processed stays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, count, exists, lit

from feedwarden.functions.csv import is_formula
from feedwarden.operators.columns import text_columns
from feedwarden.plans.admissions import reaudit
from feedwarden.plans.admissions.deliveries import SUMMARY_COUNTERS
from feedwarden.plans.admissions.outputs import SUFFIXES
from feedwarden.plans.admissions.records import DERIVED_COLUMNS, FIELDS
from feedwarden.plans.runs.ledger import RunLedger
from feedwarden.scratch import materialize
from feedwarden.sinks.named_files import write_csv_outputs, write_json_documents


def verify_staged(runs: DataFrame, stays: DataFrame) -> DataFrame:
    """Re-audit each staged run against its staged metrics."""
    return reaudit.report(
        runs.select("*", "metrics.*").drop("metrics"), stays, "run_id"
    )


def _publish(runs: DataFrame, stays: DataFrame, output_dir: str) -> None:
    outputs = runs.selectExpr("run_id", "name", "output_rows AS row_count")
    write_csv_outputs(
        outputs, stays, "run_id", "staged_id", [*FIELDS, *DERIVED_COLUMNS], output_dir
    )
    # Rejected records were not staged, so they cannot be written on resume.
    summaries = runs.selectExpr(
        "*",
        "try_subtract(total_rows, valid_rows) AS invalid_rows",
        "output_rows AS processed_rows",
        "0 AS invalid_rows_written",
    )
    file_name = concat("run_id", lit(SUFFIXES["summary"]))
    write_json_documents(summaries, file_name, SUMMARY_COUNTERS, output_dir)


def resume_staged(
    runs: DataFrame, stays: DataFrame, ledger: RunLedger, output_dir: str
) -> DataFrame:
    """Publish unfinished runs whose staged output passes the re-audit; return every run's outcome.

    Success is recorded after the files are written, so a retry publishes only the runs that the
    previous attempt did not complete.
    """
    has_formula = exists(
        array(*text_columns(stays.select(*FIELDS, *DERIVED_COLUMNS))), is_formula
    )
    escaped_counts = (
        stays.where(has_formula).groupBy("run_id").agg(count("*").alias("escapes"))
    )
    run_outcomes = materialize(
        verify_staged(runs, stays)
        .join(ledger.runs(), "run_id", "left")
        .join(escaped_counts, "run_id", "left")
        .selectExpr(
            "*",
            """CASE WHEN status = 'succeeded' THEN 'already_done'
                    WHEN first_failure IS NOT NULL THEN 'failed'
                    ELSE 'published' END AS outcome""",
            "if(outcome = 'published', backup_checked_rows, 0) AS output_rows",
            f"concat(run_id, '{SUFFIXES['clean']}') AS name",
        )
    )
    runs_to_publish = run_outcomes.where("outcome = 'published'")
    _publish(runs_to_publish, stays, output_dir)
    path_columns = {
        column: concat(lit(f"{output_dir}/"), "run_id", lit(SUFFIXES[output_type]))
        for column, output_type in (
            ("processed_csv_path", "clean"),
            ("summary_json_path", "summary"),
        )
    }
    ledger.record(
        runs_to_publish.withColumns(path_columns).drop("failure"), "succeeded"
    )
    return run_outcomes.selectExpr(
        "run_id",
        "source_file",
        "outcome",
        "if(outcome = 'failed', first_failure, NULL) AS first_failure",
        "output_rows",
        "if(outcome = 'published', coalesce(escapes, 0), 0) AS escaped_rows",
    )
