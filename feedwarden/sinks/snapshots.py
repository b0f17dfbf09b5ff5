"""Incremental publishing and full snapshots of Parquet datasets."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, regexp_replace, to_json, xxhash64

from feedwarden.errors import PublishError
from feedwarden.functions.times import TIMESTAMP_FORMAT, utc_now
from feedwarden.scratch import materialize
from feedwarden.session import run_concurrently
from feedwarden.sinks.named_files import copy_files
from feedwarden.sinks.partitions import (
    mark_partitions,
    replace_partitions,
    find_unmarked_partitions,
)
from feedwarden.sources import hadoop
from feedwarden.sources.folder import resolve_folder
from feedwarden.sources.listing import list_files
from feedwarden.sources.parquet_files import read_footers
from feedwarden.sources.tables import read_parquet


class NothingToPublishError(PublishError):
    """Raised when the source dataset has no rows."""


def _require_rows(spark: SparkSession, location: str) -> None:
    if read_parquet(spark, location, "any_column int").isEmpty():
        raise NothingToPublishError(f"{location} holds no rows")


def _list_parquet_files(spark: SparkSession, location: str) -> DataFrame:
    """List the data files under `location` by relative path, without reading their contents."""
    is_hidden = col("file_path").rlike(r"(?:\A|/)[._]")
    listing = list_files(spark, resolve_folder(spark, location), recursive=True)
    return listing.where(col("file_path").endswith(".parquet") & ~is_hidden)


def _copy_partitions(
    partitions: DataFrame, processed: str, output: str, columns: tuple[str, ...]
) -> None:
    """Copy partitions that share a schema, preserving their exact directory names."""
    spark = partitions.sparkSession
    partition_names = partitions.select("partition").collect()
    paths = [hadoop.escape_glob(f"{processed}/{name}") for (name,) in partition_names]
    schema = spark.read.parquet(paths[0]).schema
    for name in columns:
        schema.add(name, "string")
    df = spark.read.schema(schema).option("basePath", processed).parquet(*paths)
    replace_partitions(df, output, *columns)


def publish_area(
    spark: SparkSession, processed: str, output: str, *partition_columns: str
) -> None:
    """Copy new and changed partitions from `processed` to `output`, if the locations differ.

    Every write generates new file names, so a change in file names indicates a changed partition.
    """
    _require_rows(spark, processed)
    if hadoop.qualify_location(spark, processed) == hadoop.qualify_location(
        spark, output
    ):
        return
    partitions = (
        _list_parquet_files(spark, processed)
        .groupBy(
            regexp_replace("file_path", r"/[^/]*+\z", "").alias("partition"), "problem"
        )
        .agg(
            F.hex(bit_xor(xxhash64("file_path", "size_bytes"))).alias("origin"),
            F.min("file_path").alias("file_path"),
        )
    )
    changed = read_footers(
        find_unmarked_partitions(partitions, output), resolve_folder(spark, processed)
    )
    changed = materialize(
        changed.select("partition", "origin", to_json("footer").alias("shape"))
    )
    copy_actions = (
        partial(
            _copy_partitions,
            changed.where(col("shape") == schema_json),
            processed,
            output,
            partition_columns,
        )
        for (schema_json,) in changed.select("shape").distinct().collect()
    )
    run_concurrently(spark, *copy_actions)
    mark_partitions(changed, output)


def take_snapshot(
    spark: SparkSession, source_dir: str, snapshot_root: str | None, prefix: str
) -> str | None:
    """Copy `source_dir` to a new `{snapshot_root}/{prefix}/{UTC timestamp}` and return that path.

    Returns None without copying if `snapshot_root` is None. A snapshot is complete once it contains
    `_SUCCESS`, and later runs never modify it.
    """
    if snapshot_root is None:
        return None
    source_dir = hadoop.qualify_location(spark, source_dir)
    _require_rows(spark, source_dir)
    taken_at = utc_now()
    while hadoop.exists(
        spark, snapshot_dir := f"{snapshot_root}/{prefix}/{taken_at:{TIMESTAMP_FORMAT}}"
    ):
        taken_at += timedelta(seconds=1)

    source_uri = resolve_folder(spark, source_dir).uri
    files = _list_parquet_files(spark, source_dir).withColumn(
        "source_folder", lit(source_uri)
    )
    copy_manifest = files.selectExpr(
        "source_folder", "file_path AS name", "file_path AS target_name"
    )
    failure = copy_files(copy_manifest, snapshot_dir).where("error IS NOT NULL").first()
    if failure:
        raise PublishError(
            f"could not copy {failure.name} to {snapshot_dir}: {failure.error}"
        )
    resolve_folder(spark, snapshot_dir).write("_SUCCESS", b"")
    return snapshot_dir
