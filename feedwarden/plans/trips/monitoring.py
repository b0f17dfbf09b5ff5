"""Data quality and distribution reports for trips. Each reduces the data in its first stage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    concat,
    expr,
    isnotnull,
    lag,
    lit,
    ln,
    median,
    unix_date,
    when,
    zeroifnull,
    zip_with,
)

from feedwarden.operators.columns import nans_to_nulls
from feedwarden.operators.rules import ERROR, any_violation
from feedwarden.operators.sampling import sample_approx_per_group
from feedwarden.plans.trips import checks, layout
from feedwarden.plans.trips.audit import check_schemas
from feedwarden.plans.trips.enrich import CATEGORIES, add_derived_columns
from feedwarden.plans.trips.feed import TripFeed

_BAD_DURATION = f"{checks.NEGATIVE_DURATION} OR {checks.ZERO_DURATION}"

PREVIEWED_FINDINGS = {
    "bad_duration": _BAD_DURATION,
    "negative_fare": checks.NEGATIVE_FARE,
    "unknown_payment": checks.UNKNOWN_PAYMENT,
    "missing_surcharge": "congestion_surcharge IS NULL",
}

# Larger amounts are meter errors and would dominate or overflow a sum in cents.
MAX_COUNTED_AMOUNT = 1e9


def estimate_warning_rates(
    trips: DataFrame, sample_size: int = 2000, seed: int = 0
) -> DataFrame:
    """Estimate each file's warning rates from a uniform sample of its trips."""
    sample = sample_approx_per_group(
        nans_to_nulls(trips), ["source_file"], "trip_id", sample_size, seed
    )
    rate_exprs = [
        expr(f"count_if({condition}) / count(*) AS {finding}")
        for finding, condition in PREVIEWED_FINDINGS.items()
    ]
    return (
        sample.groupBy("source_file", col("group_rows").alias("file_rows"))
        .agg(F.count("*").alias("sample_rows"), *rate_exprs)
        .unpivot(
            ["source_file", "file_rows", "sample_rows"],
            None,
            "finding",
            "estimated_share",
        )
        .select("source_file", "finding", "file_rows", "sample_rows", "estimated_share")
    )


def compute_daily_vendor_quality(
    trips: DataFrame, baseline_days: int = 28
) -> DataFrame:
    """Compute each vendor's daily rate of duration or fare warnings, with a trailing baseline."""
    warning_condition = (
        f"{_BAD_DURATION} OR {checks.NEGATIVE_FARE} OR {checks.TOTAL_BELOW_FARE}"
    )
    vendor_window = Window.partitionBy("vendorid").orderBy(unix_date("pickup_date"))
    baseline_window = vendor_window.rangeBetween(-baseline_days, -1)
    baseline = F.sum("flagged_trips").over(baseline_window) / F.sum("trip_count").over(
        baseline_window
    )
    return (
        nans_to_nulls(trips.where(isnotnull(layout.PICKUP)))
        .groupBy("vendorid", col(layout.PICKUP).cast("date").alias("pickup_date"))
        .agg(
            F.count("*").alias("trip_count"),
            expr(f"count_if({warning_condition}) AS flagged_trips"),
        )
        .withColumn("flagged_share", expr("flagged_trips / trip_count"))
        .withColumn("baseline_share", baseline)
    )


def reconcile_amounts(trips: DataFrame, tolerance_cents: int = 1) -> DataFrame:
    """Count and sum discrepancies between trip totals and fare plus fees, per file and vendor.

    Null fees count as zero, so a fee column that a vendor stopped populating shows as a
    discrepancy. All discrepancies are counted, however large. Those that are infinite or too large
    to sum exactly are reported in `unsummable_trips` and excluded only from `net_gap_cents`.
    """
    fees = " + ".join(f"coalesce({fee}, 0)" for fee in layout.FEE_COLUMNS)
    agg_exprs = (
        "count(cents) AS checked_trips",
        f"count_if(cents > {tolerance_cents:d}) AS overstated_trips",
        f"count_if(-cents > {tolerance_cents:d}) AS understated_trips",
        "count(cents) - count(whole_cents) AS unsummable_trips",
        f"""sum(CAST(if(abs(whole_cents) > {tolerance_cents:d}, whole_cents, 0) AS decimal(28, 0)))
            AS net_gap_cents""",
    )
    return (
        nans_to_nulls(trips)
        .selectExpr(
            "source_file",
            "vendorid",
            f"nanvl(rint((total_amount - (fare_amount + {fees})) * 100), NULL) AS cents",
            "bigint(if(abs(cents) < 9e18, cents, NULL)) AS whole_cents",
        )
        .groupBy("source_file", "vendorid")
        .agg(*map(expr, agg_exprs))
    )


def compute_daily_completeness(trips: DataFrame) -> DataFrame:
    """Count trips for each day of each file's month, flagging empty and low-volume days."""
    first_day = concat(layout.try_extract_period("source_file"), lit("-01")).cast(
        "date"
    )
    # Null out pickups outside the month; filtering would drop files that have only such pickups.
    in_month_entry = "if(trunc(day, 'month') = first_day, struct(day, count), NULL)"
    return (
        trips.groupBy("source_file", col(layout.PICKUP).cast("date").alias("day"))
        .count()
        .withColumn("first_day", first_day)
        .groupBy("source_file", "first_day")
        .agg(expr(f"map_from_entries(collect_list({in_month_entry})) AS by_day"))
        .selectExpr("*", "explode(sequence(0, day(last_day(first_day)) - 1)) AS offset")
        .selectExpr(
            "source_file",
            "date_add(first_day, offset) AS pickup_date",
            "coalesce(by_day[pickup_date], 0) AS trip_count",
        )
        .withColumn(
            "median_count", median("trip_count").over(Window.partitionBy("source_file"))
        )
        .selectExpr(
            "*",
            """CASE WHEN trip_count = 0 THEN 'empty'
                    WHEN trip_count < median_count / 2 THEN 'thin'
                    ELSE 'ok' END AS status""",
        )
    )


def compute_category_drift(trips: DataFrame) -> DataFrame:
    """Compute each category's population stability index against the previous available month."""

    def compute_proportions(column: str):
        """Compute class proportions; add-one smoothing keeps PSI finite if a class is missing."""
        classes = [*CATEGORIES[column], None]
        class_counts = [
            F.sum(when(col(column).eqNullSafe(label), col("count")))
            for label in classes
        ]
        return array(
            *(
                (zeroifnull(count) + 1) / (F.sum("count") + len(classes))
                for count in class_counts
            )
        )

    period_window = Window.partitionBy("column_name").orderBy("period")
    psi_terms = zip_with("shares", "previous", lambda p, q: (p - q) * ln(p / q))
    return (
        add_derived_columns(trips)
        .groupBy("source_file", *CATEGORIES)
        .count()
        .groupBy("source_file")
        .agg(*(compute_proportions(column).alias(column) for column in CATEGORIES))
        .where(layout.is_valid_file_name("source_file"))
        .select(layout.extract_period("source_file").alias("period"), *CATEGORIES)
        .unpivot("period", None, "column_name", "shares")
        .withColumn("previous_period", lag("period").over(period_window))
        .withColumn("previous", lag("shares").over(period_window))
        .where("previous_period IS NOT NULL")
        .withColumn(
            "drift", aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
        )
        .select("period", "column_name", "previous_period", "drift")
    )


def build_category_cube(feed: TripFeed) -> DataFrame:
    """Aggregate publishable trips over every combination of period and categories.

    A single scan pre-aggregates at the finest grain and checks for errors. File validation and the
    sixteen grouping sets then operate on those partial aggregates, at most eighty rows per file.
    """
    amount = f"if(abs(total_amount) <= {MAX_COUNTED_AMOUNT}, total_amount, 0)"
    speed = "float(average_speed_mph)"
    minutes = "if(trip_duration_minutes > 0, float(trip_duration_minutes), NULL)"
    partial_agg_exprs = (
        "count(*) AS trips",
        f"sum(bigint(rint({amount} * 100))) AS cents",
        f"sum({speed}) AS speed",
        f"count({speed}) AS speeds",
        f"sum({minutes}) AS minutes",
        f"count({minutes}) AS durations",
    )
    has_errors = bool_or(any_violation(checks.ERROR_CHECKS)).alias("has_errors")
    pre_aggregated = (
        add_derived_columns(feed.rows)
        .groupBy("source_file", *CATEGORIES)
        .agg(has_errors, *map(expr, partial_agg_exprs))
        .withColumn(
            "withheld", bool_or("has_errors").over(Window.partitionBy("source_file"))
        )
        .withColumn(
            "period", when(~col("withheld"), layout.try_extract_period("source_file"))
        )
        .where("period IS NOT NULL")
    )
    if feed.files is not None:
        schema_errors = check_schemas(feed.files).where(col("severity") == ERROR)
        pre_aggregated = pre_aggregated.join(schema_errors, "source_file", "left_anti")

    dimensions = ["period", *CATEGORIES]
    labels = [
        f"if(grouping({name}) = 1, 'ALL', {name}) AS {name}" for name in dimensions
    ]
    final_agg_exprs = (
        "sum(trips) AS trip_count",
        "sum(cents) AS revenue_cents",
        "try_divide(sum(speed), sum(speeds)) AS mean_speed_mph",
        "try_divide(sum(minutes), sum(durations)) AS mean_minutes",
    )
    row_struct = expr(f"struct({', '.join([*labels, *final_agg_exprs])}) AS row")
    return pre_aggregated.cube(*dimensions).agg(row_struct).select("row.*")
