"""Occupancy, cost and timeliness reports for current stays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, expr

from feedwarden.operators.groups import join_groups
from feedwarden.operators.quantiles import (
    median_by_group,
    nearest_rank,
    order_statistics,
)
from feedwarden.plans.admissions.records import IS_IDENTIFIED
from feedwarden.scratch import materialize

_ROLLUP_COLUMNS = ("site_id", "ward", "age_group")


def compute_ward_census(stays: DataFrame) -> DataFrame:
    """Compute occupied beds, admissions and cost per ward and day.

    Stays are repartitioned by ward and year before being exploded into days, so daily rows are
    never shuffled. Stays with the same dates are pre-aggregated. Since the re-audit rejects stays
    longer than a year, this bounds the row count per ward and year, even for high-volume wards.
    """
    years_expr = (
        "sequence(year(admission_date), year(date_add(admission_date, last_day)))"
    )
    day_offsets_expr = """sequence(
        greatest(datediff(make_date(year, 1, 1), admission_date), 0),
        least(datediff(make_date(year, 12, 31), admission_date), last_day))"""
    agg_exprs = (
        "sum(beds) AS occupied_beds",
        "sum(if(day = 0, beds, 0)) AS admitted",
        "sum(cost) AS day_cost_eur",
    )
    return (
        stays.groupBy("site_id", "ward", "admission_date", "length_of_stay_days")
        .agg(count("*").alias("beds"), F.sum("cost_per_day").alias("cost"))
        .withColumn("admission_date", col("admission_date").cast("date"))
        .withColumn("last_day", expr("greatest(int(length_of_stay_days), 1) - 1"))
        .selectExpr("*", f"explode_outer({years_expr}) AS year")
        .repartition("site_id", "ward", "year")
        .selectExpr("*", f"explode({day_offsets_expr}) AS day")
        .groupBy(
            "site_id",
            "ward",
            "year",
            expr("date_add(admission_date, day) AS census_date"),
        )
        .agg(*map(expr, agg_exprs))
        .drop("year")
    )


def compute_cost_rollup(stays: DataFrame) -> DataFrame:
    """Roll up stays, patients, cost and readmissions by site, ward and age group."""
    measures = ("cost_eur", "length_of_stay_days", "cost_per_day", "readmission")
    patient_key_expr = (
        f"if({IS_IDENTIFIED}, struct(site_id, patient_id), NULL) AS patient"
    )
    projected = materialize(
        stays.selectExpr(*_ROLLUP_COLUMNS, *measures, patient_key_expr)
    )

    # Expand the grouping sets instead of using `rollup`: the exact median needs them as rows too.
    group_keys = ["depth", *_ROLLUP_COLUMNS]
    expanded = projected.selectExpr(
        "*", f"explode(sequence(0, {len(_ROLLUP_COLUMNS)})) AS depth"
    ).withColumns(
        {
            name: expr(f"if(depth > {level}, {name}, NULL)")
            for level, name in enumerate(_ROLLUP_COLUMNS)
        }
    )
    totals = expanded.groupBy(*group_keys).agg(
        count("*").alias("stays"),
        count_distinct("patient").alias("patients"),
        F.sum("cost_eur").alias("total_cost_eur"),
        avg("length_of_stay_days").alias("mean_stay_days"),
        expr("count_if(readmission) / count(*) AS readmission_share"),
    )
    medians = median_by_group(
        expanded, group_keys, "cost_per_day", "median_cost_per_day"
    )
    return join_groups(totals, medians, group_keys).selectExpr(
        "* EXCEPT (readmission_share)", "readmission_share"
    )


def compute_reporting_delays(stays: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Summarize the days from discharge to first delivery, per site and discharge month."""
    group_keys = ["site_id", "discharge_month"]
    delays = materialize(
        stays.selectExpr(
            "site_id",
            "left(discharge_date, 7) AS discharge_month",
            "datediff(date(first_received_at), date(discharge_date)) AS days",
        )
    )
    is_late = col("days") > late_after_days
    late_counts = delays.groupBy(*group_keys).agg(count_if(is_late).alias("late_stays"))
    delay_stats = order_statistics(
        delays,
        group_keys,
        "days",
        median_days=nearest_rank(1, 2),
        p95_days=nearest_rank(19, 20),
    )
    return delay_stats.withColumnRenamed("value_count", "stays").join(
        late_counts, group_keys
    )
