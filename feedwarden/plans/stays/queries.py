"""Hospital stay jobs exposed as queries over a folder of tables. Writes go to scratch folders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedwarden.plans.admissions.deliveries import split_into_two_loads
from feedwarden.plans.admissions.records import DERIVED_COLUMNS
from feedwarden.plans.stays import models, reports, timeline
from feedwarden.plans.stays.current import (
    StayTable,
    build_change_history,
    current_stays,
)
from feedwarden.scratch import create_scratch_folder
from feedwarden.sources.tables import load_table, read_parquet

HELD_OUT_FROM = date(2025, 11, 1)


def _load_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "admissions")


def _stays(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return current_stays(_load_admissions(spark, data_dir), columns)


def stays_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries in two batches and return the resulting table of current stays."""
    table = StayTable(spark, create_scratch_folder(spark, "stays"))
    for records in split_into_two_loads(_load_admissions(spark, data_dir)):
        table.merge(records)
    return table.read()


def stays_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the change history: each version of a stay with its validity interval."""
    history_path = create_scratch_folder(spark, "stay-history")
    history = build_change_history(_load_admissions(spark, data_dir))
    history.write.mode("append").parquet(history_path)
    return read_parquet(spark, history_path, history.schema)


def stays_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's overlapping stays into episodes to expose near-duplicates."""
    return timeline.build_episodes(_stays(spark, data_dir, "length_of_stay_days"))


def stays_readmission_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each readmission flag against the patient's previous discharges."""
    return timeline.check_readmissions(_stays(spark, data_dir, "readmission"))


def stays_ward_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupied beds, admissions and cost per ward and day."""
    return reports.compute_ward_census(
        _stays(spark, data_dir, "ward", *DERIVED_COLUMNS)
    )


def stays_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stays, patients, cost and readmissions by site, ward and age group."""
    return reports.compute_cost_rollup(
        _stays(spark, data_dir, "ward", "cost_eur", "readmission", *DERIVED_COLUMNS)
    )


def stays_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's reporting delays, which indicate when a month's data is reliable."""
    return reports.compute_reporting_delays(_stays(spark, data_dir))


def admissions_cost_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate costs for records that failed only the cost rule, and for holdout stays."""
    records = _load_admissions(spark, data_dir)
    return models.impute_costs(current_stays(records), records, HELD_OUT_FROM)


def stays_readmission_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted readmission probability and reported flag for each holdout stay."""
    return models.predict_readmissions(
        current_stays(_load_admissions(spark, data_dir)), HELD_OUT_FROM
    )
