"""Patient timelines: episodes and readmission checks.

Stays are aggregated to one row per patient and day before any window function, so window partition
size is bounded by the number of dates, even for heavily skewed patient IDs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from feedwarden.operators.groups import join_groups
from feedwarden.plans.admissions.records import IS_IDENTIFIED
from feedwarden.scratch import materialize

_PATIENT_KEY = ("site_id", "patient_id")


def _select_stay_dates(stays: DataFrame, *columns: str) -> DataFrame:
    return stays.where(IS_IDENTIFIED).selectExpr(
        *_PATIENT_KEY,
        "date(admission_date) AS admitted",
        "date(discharge_date) AS discharged",
        *columns,
    )


def build_episodes(stays: DataFrame) -> DataFrame:
    """Merge a patient's overlapping or contiguous stays into episodes, with double-counted days."""
    patient_window = Window.partitionBy(*_PATIENT_KEY).orderBy("admitted")
    max_prior_discharge = F.max("discharged").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_episode_start = when(col("admitted") <= max_prior_discharge, None).otherwise(
        col("admitted")
    )
    agg_exprs = [
        F.max("discharged").alias("discharged"),
        F.sum("stays").alias("stays"),
        F.sum("days").alias("days"),
    ]
    return (
        _select_stay_dates(stays, "length_of_stay_days AS days", "1 AS stays")
        .groupBy(*_PATIENT_KEY, "admitted")
        .agg(*agg_exprs)
        .withColumn("opening", new_episode_start)
        .withColumn("episode_start", F.max("opening").over(patient_window))
        .groupBy(*_PATIENT_KEY, "episode_start")
        .agg(*agg_exprs)
        .selectExpr(
            *_PATIENT_KEY,
            "episode_start",
            "discharged AS episode_end",
            "stays",
            "days - datediff(discharged, episode_start) AS double_counted_days",
        )
    )


def check_readmissions(stays: DataFrame, within_days: int = 30) -> DataFrame:
    """Check each stay's readmission flag against the patient's most recent prior discharge."""
    stay_dates = materialize(_select_stay_dates(stays, "record_id", "readmission"))
    # A discharge applies from its discharge date on, except to stays with the same admission date.
    events = stay_dates.selectExpr(
        *_PATIENT_KEY,
        """stack(2, greatest(discharged, date_add(admitted, 1)), discharged,
                    admitted, date(NULL)) AS (day, discharged)""",
    )
    patient_window = Window.partitionBy(*_PATIENT_KEY).orderBy("admitted")
    previous_discharges = (
        events.groupBy(*_PATIENT_KEY, col("day").alias("admitted"))
        .agg(
            F.max("discharged").alias("latest"),
            expr("bool_or(discharged IS NULL) AS asked"),
        )
        .withColumn("previous_discharge", F.max("latest").over(patient_window))
        .where("asked AND previous_discharge IS NOT NULL")
    )
    return join_groups(
        stay_dates, previous_discharges, [*_PATIENT_KEY, "admitted"], "left"
    ).selectExpr(
        "record_id",
        *_PATIENT_KEY,
        "readmission",
        "previous_discharge",
        "datediff(admitted, previous_discharge) AS days_since",
        f"(days_since <= {within_days:d}) IS TRUE AS within_{within_days}_days",
        f"within_{within_days}_days = readmission AS flag_agrees",
    )
