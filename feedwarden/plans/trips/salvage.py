"""Row-level publishing: quarantine invalid trips, or route late arrivals to their pickup month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct

from feedwarden.errors import PublishError
from feedwarden.functions.paths import to_safe_file_name
from feedwarden.functions.times import format_month
from feedwarden.operators.columns import nans_to_nulls
from feedwarden.operators.rules import any_violation, all_matching_names
from feedwarden.plans.trips import layout
from feedwarden.plans.trips.checks import ERROR_CHECKS
from feedwarden.plans.trips.enrich import enrich
from feedwarden.session import run_concurrently
from feedwarden.sinks.partitions import replace_owned_partitions
from feedwarden.sources.tables import read_parquet

_FILE_PARTITION_COLUMN = "from_file"


def _add_file_partition(trips: DataFrame) -> DataFrame:
    """Add a partition column from `source_file`, sanitized for use as a directory name."""
    return trips.withColumn(_FILE_PARTITION_COLUMN, to_safe_file_name("source_file"))


def _get_file_partitions(trips: DataFrame) -> DataFrame:
    return _add_file_partition(trips.select("source_file").distinct())


def _replace_file_partitions(
    df: DataFrame, trips: DataFrame, table_path: str, *parent_columns: str
) -> DataFrame:
    """Overwrite all partitions of the source files in `trips` with `df`; return the full table."""
    replace_owned_partitions(
        _add_file_partition(df),
        table_path,
        _get_file_partitions(trips).select(_FILE_PARTITION_COLUMN),
        *parent_columns,
        _FILE_PARTITION_COLUMN,
    )
    return read_parquet(trips.sparkSession, table_path, df.schema)


def add_bad_columns(trips: DataFrame) -> DataFrame:
    """Add `bad_columns`, listing each trip's columns with audit errors. Values are unchanged."""
    error_conditions = {
        column: any_violation(
            check for check in ERROR_CHECKS if check.column_name == column
        )
        for column in sorted(layout.MANDATORY_COLUMNS)
    }
    normalized = nans_to_nulls(trips.withColumn("_raw", struct("*")))
    return normalized.select(
        "_raw.*", all_matching_names(error_conditions).alias("bad_columns")
    )


def quarantine_rows(trips: DataFrame, output_dir: str, error_dir: str) -> DataFrame:
    """Enrich and publish valid trips, quarantine invalid ones, and return each trip's destination.

    Reloading a file overwrites its partitions in both outputs, even if an output receives no rows.
    """
    spark = trips.sparkSession
    audited_trips = add_bad_columns(trips)

    def write(df: DataFrame, table_path: str) -> DataFrame:
        return _replace_file_partitions(df, trips, table_path).join(
            _get_file_partitions(trips), "source_file", "left_semi"
        )

    valid_trips = enrich(audited_trips.where("bad_columns = ''").drop("bad_columns"))
    published, quarantined, rows_read = run_concurrently(
        spark,
        lambda: write(valid_trips, output_dir),
        lambda: write(audited_trips.where("bad_columns <> ''"), error_dir),
        trips.count,
    )
    destinations = published.selectExpr(
        *layout.LINEAGE_COLUMNS, "'published' AS destination", "'' AS bad_columns"
    ).union(
        quarantined.selectExpr(*layout.LINEAGE_COLUMNS, "'quarantine'", "bad_columns")
    )
    if (rows_written := destinations.count()) != rows_read:
        raise PublishError(f"read {rows_read} trips but wrote {rows_written}")
    return destinations


def write_by_pickup_month(trips: DataFrame, table_path: str) -> DataFrame:
    """Write enriched trips partitioned by pickup month and return the full table.

    Each month is subpartitioned by source file, so late-arriving trips are added without rewriting
    the month, and reloading a file overwrites that file's partitions in every month.
    """
    enriched_trips = enrich(trips).withColumn(
        "pickup_period", coalesce(format_month(col(layout.PICKUP)), lit("unknown"))
    )
    return _replace_file_partitions(enriched_trips, trips, table_path, "pickup_period")


def summarize_lateness(partitioned_trips: DataFrame) -> DataFrame:
    """Return the row count and arrival delay in months for each pickup month and source file."""
    file_month = layout.month_number(layout.try_extract_period("source_file"))
    return (
        partitioned_trips.groupBy("pickup_period", "source_file")
        .agg(count("*").alias("row_count"))
        .withColumn("months_late", file_month - layout.month_number("pickup_period"))
    )
