"""Monthly load job: audit each file, publish those that pass, and report failures."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, expr, lit, when, zeroifnull

from feedwarden.errors import PublishError
from feedwarden.operators.rules import ERROR, Check
from feedwarden.plans.trips import audit, layout
from feedwarden.plans.trips.enrich import enrich
from feedwarden.plans.trips.failure_reports import write_failure_reports
from feedwarden.plans.trips.feed import TripFeed, select_periods
from feedwarden.scratch import materialize
from feedwarden.session import run_concurrently
from feedwarden.sinks.partitions import replace_partitions
from feedwarden.sinks.reports import append_report
from feedwarden.sinks.versioned import VersionedTable
from feedwarden.sources.tables import read_parquet

log = logging.getLogger(__name__)

_INVALID_NAME_FINDING = f"""named_struct('severity', '{ERROR}', 'check_name', 'file_name_check',
    'column_name', '', 'detail', 'Not the name of a monthly file', 'affected_rows', bigint(NULL))"""

_JOURNAL_SCHEMA = (
    "source_file string, status string, rows_read bigint, finished_in_run int"
)


@dataclass(frozen=True)
class LoadResult:
    """Per-file statuses (`outcomes`), audit findings (`verdicts`) and the full published table."""

    outcomes: DataFrame
    verdicts: DataFrame
    published: DataFrame


def _prepare_for_publishing(trips: DataFrame) -> DataFrame:
    return enrich(trips).select(
        layout.extract_period("source_file").alias("period"), "*"
    )


def _audit_feed(feed: TripFeed, extra_checks: Sequence[Check]) -> DataFrame:
    findings = when(
        layout.is_valid_file_name("source_file"), col("findings")
    ).otherwise(array_append("findings", expr(_INVALID_NAME_FINDING)))
    audited_files = audit.audit_files(feed, extra_checks).withColumn(
        "findings", findings
    )
    return audit.judge_files(audited_files).withColumn(
        "period", layout.try_extract_period("source_file")
    )


def _check_written(published: DataFrame, expected_counts: dict[str, int]) -> None:
    counts = (
        published.where(col("period").isin(list(expected_counts)))
        .groupBy("period")
        .count()
    )
    written_counts = dict(counts.collect())
    if written_counts != expected_counts:
        raise PublishError(
            f"rows read per period were {expected_counts}, but rows written are {written_counts}"
        )


def load_months(
    feed: TripFeed,
    output_dir: str,
    error_dir: str,
    periods: Sequence[str] | None = None,
    extra_checks: Sequence[Check] = (),
) -> LoadResult:
    """Publish each file that passes the audit by overwriting its period partition in `output_dir`.

    A failed file leaves its partition unchanged, so the same job can also load reissued files.
    Error reports go to `{error_dir}/errors` and warning counts to `{error_dir}/warnings`.
    The trips are scanned twice, once to audit and once to write, and never shuffled.
    """
    spark = feed.rows.sparkSession
    if periods is not None:
        feed = select_periods(feed, periods)
    audit_results = materialize(_audit_feed(feed, extra_checks))
    # Only files with valid names pass, so this collects at most one row per calendar month.
    expected_counts = dict(
        audit_results.where("passed").select("period", "rows_read").collect()
    )
    valid_trips = _prepare_for_publishing(
        feed.only_files(
            [layout.file_name_for_period(period) for period in expected_counts]
        ).rows
    )

    warnings = audit.list_findings(audit_results, "warnings")
    run_concurrently(
        spark,
        lambda: replace_partitions(valid_trips, output_dir, "period"),
        lambda: append_report(audit.error_report(audit_results), f"{error_dir}/errors"),
        lambda: append_report(warnings, f"{error_dir}/warnings"),
    )
    published = read_parquet(spark, output_dir, valid_trips.schema)
    _check_written(published, expected_counts)
    log.info(
        "published %d trips in periods %s",
        sum(expected_counts.values()),
        sorted(expected_counts),
    )

    outcomes = audit_results.selectExpr(
        "source_file",
        """CASE WHEN period IS NULL THEN 'bad_name'
                WHEN passed THEN 'published'
                ELSE 'failed' END AS status""",
        "rows_read",
        "error_categories",
        "warning_categories",
        "warning_rows",
    )
    return LoadResult(outcomes, audit_results, published)


def backfill(
    feed: TripFeed,
    output_dir: str,
    error_dir: str,
    journal_dir: str,
    period_range: tuple[str, str] | None = None,
    files_per_step: int = 12,
    max_steps: int | None = None,
) -> DataFrame:
    """Load all files not yet recorded in the journal, in batches of `files_per_step`.

    Outcomes are recorded only after their partitions are written and row counts verified. A run
    that fails or reaches `max_steps` therefore resumes at the first incomplete batch and overwrites
    any partial output from that batch. Returns the journal with each file's `rows_published`.
    """
    spark = feed.rows.sparkSession
    if period_range is not None:
        periods = layout.periods_between(*period_range)
        feed = feed.only_files(
            [layout.file_name_for_period(period) for period in periods]
        )
    journal = VersionedTable(spark, journal_dir, _JOURNAL_SCHEMA)
    processed_files = journal.read()
    run_number = (
        processed_files.agg(zeroifnull(F.max("finished_in_run"))).first()[0] + 1
    )
    pending_files = (
        feed.rows.select("source_file")
        .distinct()
        .join(processed_files, "source_file", "left_anti")
    )
    # Safe to collect: one name per monthly file, regardless of the number of trips.
    file_names = sorted(row.source_file for row in pending_files.collect())

    for start in range(0, len(file_names), files_per_step)[:max_steps]:
        batch = feed.only_files(file_names[start : start + files_per_step])
        result = load_months(batch, output_dir, error_dir)
        write_failure_reports(result.verdicts, error_dir).announce()
        outcomes = result.outcomes.withColumn("finished_in_run", lit(run_number))
        journal.write(journal.next_version(), outcomes)

    written_counts = (
        read_parquet(spark, output_dir, "source_file string")
        .groupBy("source_file")
        .count()
    )
    return (
        journal.read()
        .join(written_counts, "source_file", "left")
        .selectExpr(
            "source_file",
            "status",
            "rows_read",
            "coalesce(count, 0) AS rows_published",
            "finished_in_run",
        )
    )
