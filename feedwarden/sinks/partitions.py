"""Partitioned Parquet output."""

import posixpath
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name

from feedwarden.operators.file_tasks import map_files
from feedwarden.scratch import materialize
from feedwarden.sources.folder import resolve_folder
from feedwarden.sources.tables import read_parquet

# Marker file that identifies a partition's source data. Overwriting the partition removes it.
_ORIGIN_MARKER = "_ORIGIN"


def replace_partitions(df: DataFrame, table_path: str, *partition_columns: str) -> None:
    """Overwrite the partitions present in `df`, leaving all others untouched.

    Spark stages the new files and commits them only after every task has succeeded, so a failed
    write preserves the existing output.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
        .parquet(table_path, compression="snappy")
    )


def replace_owned_partitions(
    df: DataFrame, table_path: str, owner_keys: DataFrame, *partition_columns: str
) -> None:
    """Run `replace_partitions`, then truncate partitions of `owner_keys` that received no rows.

    `owner_keys` holds values of one partition column, such as the source files being loaded.
    """

    def list_owned_files() -> DataFrame:
        stored = read_parquet(df.sparkSession, table_path, df.schema)
        files = stored.select(
            *owner_keys.columns, input_file_name().alias("file")
        ).distinct()
        return files.join(owner_keys, owner_keys.columns, "left_semi").select("file")

    previous_files = materialize(list_owned_files())
    replace_partitions(df, table_path, *partition_columns)
    if previous_files.isEmpty():
        return
    empty_df = df.drop(*partition_columns).limit(0)
    stale_files = previous_files.intersect(list_owned_files()).collect()
    for partition in {posixpath.dirname(unquote(file)) for (file,) in stale_files}:
        empty_df.write.mode("overwrite").parquet(partition)


def find_unmarked_partitions(partitions: DataFrame, table_path: str) -> DataFrame:
    """Return rows whose `partition` directory in `table_path` has no marker matching `origin`."""
    folder = resolve_folder(partitions.sparkSession, table_path)

    def check_marker(row: dict) -> dict:
        marker_path = f"{row['partition']}/{_ORIGIN_MARKER}"
        stored_origin = (
            folder.exists(marker_path) and folder.map(marker_path).to_pybytes().decode()
        )
        return {"is_marked": stored_origin == row["origin"]}

    marker_status = map_files(
        partitions, ["partition"], check_marker, "is_marked boolean"
    )
    return materialize(marker_status.where("NOT is_marked").drop("is_marked"))


def mark_partitions(partitions: DataFrame, table_path: str) -> None:
    """Write a marker file recording the `origin` of each newly written `partition`."""
    folder = resolve_folder(partitions.sparkSession, table_path)

    def write_marker(row: dict) -> dict:
        folder.write(f"{row['partition']}/{_ORIGIN_MARKER}", row["origin"].encode())
        return {"is_marked": True}

    markers = partitions.select("partition", "origin")
    materialize(map_files(markers, ["partition"], write_marker, "is_marked boolean"))
