"""Content-based deduplication, file diffs and refund matching, as the feed has no primary key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    lit,
    min_by,
    signum,
    struct,
)

from feedwarden.operators.columns import nans_to_nulls
from feedwarden.operators.groups import join_groups
from feedwarden.operators.running import order_by_id, with_row_number
from feedwarden.plans.trips.layout import (
    LINEAGE_COLUMNS,
    PICKUP,
    TIME_COLUMNS,
    ZONE_COLUMNS,
)
from feedwarden.scratch import materialize


def _get_content_columns(trips: DataFrame) -> list[str]:
    return [name for name in trips.columns if name not in LINEAGE_COLUMNS]


def _collect_file_names(trips: DataFrame) -> list[str]:
    """Collect the distinct source file names, one per monthly file."""
    return [
        row.source_file
        for row in trips.select("source_file").dropna().distinct().collect()
    ]


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Keep the first row of each distinct trip, with its row count (`copies`) and `file_count`.

    Source files are aggregated as indexes and bitmasks. These fixed-width values let Spark use
    hash aggregation; a string or set aggregate would force a sort on all grouping columns.
    """
    file_names = _collect_file_names(trips)
    file_name_array = lit(file_names).cast("array<string>")
    bit_counts = (
        expr(
            f"bit_count(bit_or(if(_file div 64 = {mask_index}, shiftleft(1L, _file % 64), 0L)))"
        )
        for mask_index in range(len(file_names) // 64 + 1)
    )
    return (
        nans_to_nulls(trips)
        .withColumn(
            "_file", array_position(file_name_array, col("source_file")).cast("int") - 1
        )
        .groupBy(*_get_content_columns(trips))
        .agg(
            F.min("trip_id").alias("trip_id"),
            file_name_array[min_by("_file", "trip_id")].alias("source_file"),
            count("*").alias("copies"),
            sum(bit_counts).cast("long").alias("file_count"),
        )
        .select(*trips.columns, "copies", "file_count")
    )


def diff_file_versions(original: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return the rows added or removed in each reissued file, counting duplicates individually."""
    key_columns = ["source_file", *_get_content_columns(original)]
    report_columns = [*LINEAGE_COLUMNS, PICKUP, "total_amount"]
    # Filter on literal file names so that predicate pushdown can skip all other months.
    original_rows = original.where(
        col("source_file").isin(_collect_file_names(reissued))
    )
    rows = nans_to_nulls(
        original_rows.withColumn("side", lit(-1)).unionByName(
            reissued.withColumn("side", lit(1))
        )
    )

    count_diff = F.sum("side")
    changed_groups = materialize(
        rows.groupBy(*key_columns)
        .agg(
            signum(count_diff).cast("int").alias("side"),
            F.abs(count_diff).alias("surplus"),
            expr("least(count_if(side < 0), count_if(side > 0)) AS matched"),
            expr("""if(sum(side) > 0, max(if(side > 0, trip_id, NULL)),
                                     max(if(side < 0, trip_id, NULL))) AS last_id"""),
        )
        .where("surplus > 0")
    )
    # A single unmatched row is its version's last duplicate. Only larger diffs need row numbers.
    single_row_changes = changed_groups.where("surplus = 1").withColumnRenamed(
        "last_id", "trip_id"
    )
    multi_row_groups = materialize(changed_groups.where("surplus > 1"))
    duplicates = join_groups(rows, multi_row_groups, [*key_columns, "side"])
    duplicates = materialize(
        duplicates.select(*report_columns, "side", "last_id", "matched")
    )
    numbered = with_row_number(
        duplicates, ["side", "last_id"], order_by_id("trip_id"), "copy_no"
    )
    multi_row_changes = numbered.where("copy_no > matched")
    output_exprs = ["if(side > 0, 'added', 'removed') AS change_kind", *report_columns]
    return single_row_changes.selectExpr(*output_exprs).unionByName(
        multi_row_changes.selectExpr(*output_exprs)
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Match the n-th refund of a ride to its n-th charge, keeping unmatched refunds."""
    ride_key = struct(
        "vendorid", *TIME_COLUMNS, *ZONE_COLUMNS, F.abs("fare_amount").alias("fare")
    )
    fares = nans_to_nulls(trips).select(
        *LINEAGE_COLUMNS,
        "fare_amount",
        ride_key.alias("ride"),
        expr("fare_amount < 0 AS is_refund"),
    )
    refunds = materialize(fares.where("fare_amount < 0"))
    refunded_rides = refunds.select("ride").distinct()
    charges = materialize(
        join_groups(
            fares.where("fare_amount > 0"), refunded_rides, ["ride"], "left_semi"
        )
    )
    transactions = refunds.unionByName(charges)
    return (
        with_row_number(
            transactions, ["ride", "is_refund"], order_by_id("trip_id"), "turn"
        )
        .groupBy("ride", "turn")
        .agg(
            expr(
                "max(if(is_refund, struct(trip_id, source_file, fare_amount), NULL)) AS refund"
            ),
            expr("max(if(is_refund, NULL, trip_id)) AS charge_trip_id"),
        )
        .where("refund IS NOT NULL")
        .selectExpr(
            "refund.trip_id AS refund_trip_id",
            "refund.source_file",
            "refund.fare_amount",
            "charge_trip_id",
        )
    )
