"""DataFrame and column helpers shared by the corpus operators."""

import posixpath
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    inline,
    lit,
    octet_length,
    transform,
)

from feedwarden.operators.columns import quoted
from feedwarden.scratch import materialize
from feedwarden.session import setting
from feedwarden.sources import hadoop


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(F.col(quoted(name)).cast("string"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it at every reference, and for every element inside a lambda.
    """
    return transform(array(value), lambda x: body(x))[0]


def total(numbers: Column, data_type: str = "long") -> Column:
    """Sum a numeric array column, returning 0 for an empty array."""
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct`, evaluated once per row, replacing columns with the same names."""
    fields = inline(array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted(col) for col in df.columns if col.lower() not in field_names), fields
    )


@contextmanager
def _materialize_settings(spark: SparkSession) -> Iterator[None]:
    with (
        setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true"),
        setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
    ):
        yield


def materialize_with_cleanup(df: DataFrame) -> DataFrame:
    """Materialize `df` with skew join optimization, cleaning up shuffle files after the write."""
    with _materialize_settings(df.sparkSession):
        return materialize(df)


def load_or_compute(
    spark: SparkSession, location: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a previous run's output from `location`, or call `compute` and save its result there.

    Each attempt writes to its own subdirectory, which is valid once Spark writes `_SUCCESS`.
    """
    if markers := hadoop.glob(spark, location, "attempt-*/_SUCCESS"):
        return spark.read.parquet(hadoop.escape_glob(posixpath.dirname(markers[0])))
    df = compute()
    attempt_dir = f"{location}/attempt-{time.time_ns()}"
    with _materialize_settings(spark):
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(attempt_dir)
    return spark.read.parquet(hadoop.escape_glob(attempt_dir))


def corpus_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes, plus one terminator byte per text."""
    return docs.agg(F.sum(octet_length(text_or_empty()) + 1)).first()[0] or 0
