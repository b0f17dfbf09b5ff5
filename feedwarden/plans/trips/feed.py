"""Load the trip feed from tables or raw files and check for missing monthly files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    sequence,
)

from feedwarden.errors import MissingInputError
from feedwarden.plans.trips import layout
from feedwarden.plans.trips.raw_files import TYPED, RawReader, without_audit_columns
from feedwarden.scratch import materialize
from feedwarden.sources.folder import resolve_folder
from feedwarden.sources.listing import list_files
from feedwarden.sources.parquet_files import read_footers
from feedwarden.sources.tables import load_table

# Allows a trillion rows per file in a `trip_id` prefixed with the file's yyyyMM.
_IDS_PER_FILE = 10**12


@dataclass(frozen=True)
class TripFeed:
    """Trip rows with a unified schema, plus metadata about their source files.

    `files` lists each file's schema (`source_file`, `footer`); if None, schema checks are skipped.
    `as_text` holds an unparsed copy of the rows from files that store numbers or times as strings.
    """

    rows: DataFrame
    files: DataFrame | None = None
    as_text: DataFrame | None = None

    def where(self, file_condition: Column) -> "TripFeed":
        """Filter the feed by a condition on `source_file`."""
        tables = {name: df for name, df in vars(self).items() if df is not None}
        return replace(
            self, **{name: df.where(file_condition) for name, df in tables.items()}
        )

    def only_files(self, file_names: Sequence[str]) -> "TripFeed":
        """Filter the feed to the given source files."""
        return self.where(col("source_file").isin(list(file_names)))


@dataclass(frozen=True)
class _RawFeed(TripFeed):
    """A feed backed by raw files. Filtering prunes files, so only matching ones are opened."""

    part: Callable[[Column], TripFeed] | None = None

    def where(self, file_condition: Column) -> TripFeed:
        return self.part(file_condition)


def load_feed_from_tables(spark: SparkSession, data_dir: str) -> TripFeed:
    """Load the feed from the existing `trips` and `trip_files` tables."""
    return TripFeed(
        load_table(spark, data_dir, "trips"), load_table(spark, data_dir, "trip_files")
    )


def _merge_unknown_columns(unknown_columns: DataFrame) -> list[tuple[str, str]]:
    """Return one (name, type) pair per unknown column, using string when types conflict."""
    merged_type = expr(
        "if(min(column_type) = max(column_type), min(column_type), 'string')"
    )
    columns = unknown_columns.where(~col("column_name").isin(*layout.LINEAGE_COLUMNS))
    return sorted(map(tuple, columns.groupBy("column_name").agg(merged_type).collect()))


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _build_raw_feed(
    reader: RawReader, files: DataFrame, file_filter: Column, unknown_columns: list
) -> TripFeed:
    """Build a feed that lists all `files` but reads rows only from those matching `file_filter`."""
    source_file = col("file_path").alias("source_file")
    footer = reader.known_columns()
    trip_id = (col("month").cast("long") * _IDS_PER_FILE + col("row_no")).alias(
        "trip_id"
    )
    rows = without_audit_columns(
        reader.read(files.where(file_filter), unknown_columns, ["month"])
    )
    typed_fields = F.filter(footer, lambda field: field.column_name.isin(*TYPED))
    files_with_text = files.where(
        file_filter & array_contains(typed_fields["column_type"], "string")
    )
    text_columns = (col(f"{name}_text").alias(name) for name in TYPED)
    return _RawFeed(
        rows=rows.select(trip_id, source_file, "*").drop(
            "file_path", "month", "row_no"
        ),
        files=files.select("source_file", footer.alias("footer")),
        as_text=(
            None
            if files_with_text.isEmpty()
            else reader.read(files_with_text).select(source_file, *text_columns)
        ),
        part=lambda condition: _build_raw_feed(
            reader, files.where(condition), file_filter, unknown_columns
        ),
    )


def load_feed_from_folder(
    spark: SparkSession, raw_dir: str, periods: Sequence[str] | None = None
) -> TripFeed:
    """Load the feed from a folder of raw monthly Parquet files, reading each with its own schema.

    All files are listed, but if `periods` is given, only rows for those periods are read. Numeric
    columns are read as doubles so that the audit sees the original values.
    """
    reader = RawReader(resolve_folder(spark, raw_dir), strict=False)
    file_name = col("file_path")
    month = coalesce(
        F.replace(layout.try_extract_period(file_name), lit("-")), lit("0")
    )
    visible_files = list_files(spark, reader.folder).where(~file_name.rlike("^[._]"))
    files_with_month = visible_files.withColumns(
        {"source_file": file_name, "month": month}
    )
    files = materialize(read_footers(files_with_month, reader.folder))
    file_filter = (
        lit(True)
        if periods is None
        else file_name.isin([layout.file_name_for_period(period) for period in periods])
    )
    unknown_columns = files.where(file_filter).select(inline(reader.unknown_columns()))
    return _build_raw_feed(
        reader, files, file_filter, _merge_unknown_columns(unknown_columns)
    )


def scan_files(files: DataFrame, *tables: DataFrame) -> DataFrame:
    """Return `period`, `row_count` and `status` for each file and any month missing in between."""
    month = layout.month_number(layout.try_extract_period("source_file"))
    expected_files = (
        files.agg(sequence(F.min(month), F.max(month)).alias("months"))
        .select(explode("months").alias("month"))
        .select(layout.file_name_for_month(col("month")).alias("source_file"))
    )
    listed_files = files.select("source_file", isnotnull("footer").alias("readable"))
    rows = _union_by_name([table.select("source_file") for table in tables])
    row_counts = rows.groupBy("source_file").count()
    return (
        listed_files.join(expected_files, "source_file", "full")
        .join(row_counts, "source_file", "left")
        .withColumn("period", layout.try_extract_period("source_file"))
        .selectExpr(
            "source_file",
            "period",
            "coalesce(count, 0) AS row_count",
            """CASE WHEN period IS NULL THEN 'bad_name'
                    WHEN readable IS NULL THEN 'missing'
                    WHEN NOT readable THEN 'unreadable'
                    WHEN count IS NULL THEN 'no_rows'
                    ELSE 'ok' END AS status""",
        )
    )


def describe_gaps(scan: DataFrame, periods: Sequence[str] | None = None) -> str | None:
    """Return a message listing unloadable periods and available files, or None if all can load."""
    # Safe to collect: one row per calendar month, regardless of file size.
    status_by_period = dict(
        scan.where("period IS NOT NULL").select("period", "status").collect()
    )
    requested = {
        period: status_by_period.get(period, "missing")
        for period in periods or sorted(status_by_period)
    }
    gaps = [
        f"{period} ({status})" for period, status in requested.items() if status != "ok"
    ]
    if not gaps:
        return None
    available = [
        layout.file_name_for_period(period)
        for period, status in sorted(status_by_period.items())
        if status != "missing"
    ]
    return f"cannot load {', '.join(gaps)}; available files: {', '.join(available) or 'none'}"


def select_periods(feed: TripFeed, periods: Sequence[str]) -> TripFeed:
    """Filter the feed to `periods`; raise if any of their files is missing, unreadable or empty."""
    selected_feed = feed.only_files(
        [layout.file_name_for_period(period) for period in periods]
    )
    files = feed.files
    if files is None:
        files = feed.rows.select("source_file").distinct().withColumn("footer", array())
    gap_message = describe_gaps(scan_files(files, selected_feed.rows), periods)
    if gap_message:
        raise MissingInputError(gap_message)
    return selected_feed
