"""Trip jobs exposed as queries over a directory of tables. Output goes to scratch directories."""

import logging
import math
import posixpath
from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from feedwarden.operators.rules import WARNING
from feedwarden.plans.trips import (
    load,
    matching,
    models,
    monitoring,
    profiling,
    salvage,
)
from feedwarden.plans.trips.checks import ERROR_CHECKS
from feedwarden.plans.trips.enrich import enrich
from feedwarden.plans.trips.feed import (
    TripFeed,
    describe_gaps,
    load_feed_from_tables,
    scan_files,
)
from feedwarden.plans.trips.rule_table import audit_by_rule_table
from feedwarden.scratch import materialize, create_scratch_folder
from feedwarden.sinks.reports import append_report
from feedwarden.sinks.snapshots import (
    NothingToPublishError,
    publish_area,
    take_snapshot,
)
from feedwarden.sources.tables import empty_table, load_table, read_parquet

log = logging.getLogger(__name__)

SNAPSHOT_PREFIX = "trips"
FARES_SCORED_FROM = datetime(2026, 1, 1)
DURATIONS_HELD_OUT_FROM = datetime(2025, 12, 1)


def _load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "trips")


def _collect_file_names(trips: DataFrame) -> list[str]:
    """Collect the sorted source file names. The result has one entry per file, not per trip."""
    return sorted(
        row.source_file for row in trips.select("source_file").distinct().collect()
    )


def _load_editions(spark: SparkSession, data_dir: str) -> list[TripFeed]:
    """Load the original and reissued feeds, each tagged with an `edition` column."""
    feeds = {
        "original": load_feed_from_tables(spark, data_dir),
        "reissued": TripFeed(load_table(spark, data_dir, "trips_reissued")),
    }
    return [
        replace(feed, rows=feed.rows.withColumn("edition", lit(edition)))
        for edition, feed in feeds.items()
    ]


def trip_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each monthly file is present, correctly named, readable and non-empty."""
    feed = load_feed_from_tables(spark, data_dir)
    scan = materialize(
        scan_files(feed.files, feed.rows, load_table(spark, data_dir, "trips_text"))
    )
    if gaps := describe_gaps(scan):
        log.warning(gaps)
    return scan


def trips_rule_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file against every rule in the `audit_rules` table."""
    return audit_by_rule_table(
        _load_trips(spark, data_dir), load_table(spark, data_dir, "audit_rules")
    )


def trips_audit_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each file's warning rates from a sample of about 2,000 trips."""
    return monitoring.estimate_warning_rates(_load_trips(spark, data_dir))


def trips_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich trips with duration, speed, date parts, revenue per mile and categories."""
    return enrich(_load_trips(spark, data_dir))


def trips_text_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich trips delivered as text; unparseable values become null."""
    return enrich(load_table(spark, data_dir, "trips_text"))


def trips_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly load and return the enriched trips from files that pass validation."""
    scratch_dir = create_scratch_folder(spark, "trip-load")
    feed = load_feed_from_tables(spark, data_dir)
    return load.load_months(
        feed, f"{scratch_dir}/output", f"{scratch_dir}/error"
    ).published


def trips_month_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published trips after valid reissued files have overwritten the originals."""
    scratch_dir = create_scratch_folder(spark, "trip-replace")
    for feed in _load_editions(spark, data_dir):
        published = load.load_months(
            feed, f"{scratch_dir}/output", f"{scratch_dir}/error"
        ).published
    return published.selectExpr("edition", "* EXCEPT (edition)")


def trips_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill halfway, resume it, and return each file's outcome."""
    scratch_dir = create_scratch_folder(spark, "trip-backfill")
    feed = load_feed_from_tables(spark, data_dir)
    folders = (
        f"{scratch_dir}/output",
        f"{scratch_dir}/error",
        f"{scratch_dir}/journal",
    )
    batch_size = max(math.ceil(len(_collect_file_names(feed.rows)) / 2), 1)
    load.backfill(feed, *folders, files_per_step=batch_size, max_steps=1)
    return load.backfill(feed, *folders, files_per_step=batch_size)


def trips_publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each period in snapshots taken before and after loading the reissued files."""
    scratch_dir = create_scratch_folder(spark, "trip-snapshots")
    processed_dir = f"{scratch_dir}/processed"
    output_dir = f"{scratch_dir}/output"
    schema = "trip_id bigint, period string"
    snapshot_rows = empty_table(
        spark, f"{schema}, snapshot_no int, snapshot_folder string"
    )
    for snapshot_no, feed in enumerate(_load_editions(spark, data_dir), start=1):
        load.load_months(feed, processed_dir, f"{scratch_dir}/error")
        with suppress(NothingToPublishError):
            publish_area(spark, processed_dir, output_dir, "period")
            snapshot_dir = take_snapshot(
                spark, output_dir, f"{scratch_dir}/store", SNAPSHOT_PREFIX
            )
            labels = (lit(snapshot_no), lit(posixpath.basename(snapshot_dir)))
            snapshot_rows = snapshot_rows.union(
                read_parquet(spark, snapshot_dir, schema).select("*", *labels)
            )
    return snapshot_rows.groupBy("snapshot_no", "period").agg(
        count("*").alias("row_count"),
        F.min("trip_id").alias("min_trip_id"),
        F.max("trip_id").alias("max_trip_id"),
        F.max("snapshot_folder").alias("snapshot_folder"),
    )


def trips_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows instead of whole files and return each trip's destination."""
    scratch_dir = create_scratch_folder(spark, "trip-salvage")
    return salvage.quarantine_rows(
        _load_trips(spark, data_dir), f"{scratch_dir}/output", f"{scratch_dir}/error"
    )


def trips_late_rows_refile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table partitioned by pickup month in two batches and summarize lateness per file."""
    table_path = create_scratch_folder(spark, "trips-by-pickup")
    trips = _load_trips(spark, data_dir)
    file_names = _collect_file_names(trips)
    for batch in (
        file_names[: len(file_names) // 2],
        file_names[len(file_names) // 2 :],
    ):
        partitioned_trips = salvage.write_by_pickup_month(
            trips.where(col("source_file").isin(batch)), table_path
        )
    return salvage.summarize_lateness(partitioned_trips)


def trips_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated trips and read them back with their occurrence and file counts."""
    table_path = create_scratch_folder(spark, "distinct-trips")
    deduplicated = matching.deduplicate_trips(_load_trips(spark, data_dir))
    deduplicated.write.mode("append").parquet(table_path, compression="snappy")
    stored = read_parquet(spark, table_path, deduplicated.schema)
    return stored.select("trip_id", "source_file", "copies", "file_count")


def trips_reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips added and removed by each reissued file."""
    reissued = load_table(spark, data_dir, "trips_reissued")
    return matching.diff_file_versions(_load_trips(spark, data_dir), reissued)


def trips_refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each negative fare to the charge it reverses, if any."""
    return matching.match_refunds(_load_trips(spark, data_dir))


def trips_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-file statistics for every numeric column."""
    return profiling.profile_columns(_load_trips(spark, data_dir))


def trips_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of duration, speed and revenue per mile for each pickup zone."""
    return profiling.estimate_percentiles(_load_trips(spark, data_dir))


def trips_route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fares that are outliers for their route."""
    return profiling.find_route_fare_outliers(_load_trips(spark, data_dir))


def trips_clipped_speed_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed bounds per pickup zone, excluding outliers from the calculation."""
    return profiling.compute_clipped_speed_bounds(_load_trips(spark, data_dir))


def trips_quality_by_vendor_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vendor's daily warning rate with its rate over the preceding four weeks."""
    return monitoring.compute_daily_vendor_quality(_load_trips(spark, data_dir))


def trips_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count totals that differ from the sum of their components, per file and vendor."""
    return monitoring.reconcile_amounts(_load_trips(spark, data_dir))


def trips_daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day of every monthly file as empty, thin (low volume) or ok."""
    return monitoring.compute_daily_completeness(_load_trips(spark, data_dir))


def trips_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in category distributions."""
    return monitoring.compute_category_drift(_load_trips(spark, data_dir))


def trips_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate published trips into a cube over month and categories."""
    return monitoring.build_category_cube(load_feed_from_tables(spark, data_dir))


def trips_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fares for new trips using a saved model trained on earlier trips."""
    training_trips, scoring_trips = models.split_by_cutoff(
        _load_trips(spark, data_dir), FARES_SCORED_FROM
    )
    model_path = f"{create_scratch_folder(spark, 'fare-model')}/model"
    models.train_fare_model(training_trips).save(model_path)
    return models.score_fares(scoring_trips, models.load_fare_model(spark, model_path))


def trips_duration_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid durations, and score holdout trips for evaluation."""
    return models.repair_durations(
        _load_trips(spark, data_dir), DURATIONS_HELD_OUT_FROM
    )
