"""Batch and streaming readers for Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from feedwarden.sources import hadoop


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the table at `{data_dir}/{name}.parquet`, which may be a file or a folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty, so it can eliminate joins."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_parquet(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table with columns in `schema` order; empty if `location` does not exist."""
    empty_df = empty_table(spark, schema)
    if not hadoop.exists(spark, location):
        return empty_df
    return spark.read.schema(empty_df.schema).parquet(location).to(empty_df.schema)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in `folder` or its subfolders."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)
