"""Run-tracking jobs exposed as queries over a folder of tables. Writes go to scratch folders."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.plans.admissions import reaudit
from feedwarden.plans.runs.ledger import (
    RunLedger,
    get_current_runs,
    compute_daily_health,
    parse_states,
)
from feedwarden.plans.runs.staged import resume_staged, verify_staged
from feedwarden.scratch import create_scratch_folder
from feedwarden.sources.tables import load_table


def _build_ledger(spark: SparkSession, data_dir: str) -> RunLedger:
    ledger = RunLedger(spark, create_scratch_folder(spark, "ledger"))
    ledger.append(parse_states(load_table(spark, data_dir, "run_states")))
    return ledger


def _load_staged_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "staged_runs"), load_table(
        spark, data_dir, "staged_stays"
    )


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ledger from the state documents and return the current state of every run."""
    return (
        _build_ledger(spark, data_dir)
        .runs()
        .drop("invalid_csv_path", "summary_json_path", "failure")
    )


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of started and unfinished runs, with duration statistics."""
    return compute_daily_health(
        get_current_runs(parse_states(load_table(spark, data_dir, "run_states")))
    )


def staged_verify_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per staged stay and failed re-audit check."""
    return reaudit.list_violations(
        load_table(spark, data_dir, "staged_stays"), "run_id", "staged_id"
    )


def staged_verify_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve re-audit counters and the first failure for each staged run."""
    return verify_staged(*_load_staged_tables(spark, data_dir)).selectExpr(
        "run_id", "first_failure IS NULL AS passed", "first_failure", *reaudit.COUNTERS
    )


def staged_resume_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume unfinished runs and return the outcome of every staged run."""
    output_dir = create_scratch_folder(spark, "resumed")
    return resume_staged(
        *_load_staged_tables(spark, data_dir),
        _build_ledger(spark, data_dir),
        output_dir
    )
