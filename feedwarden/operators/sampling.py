"""Stratified samples that depend on a seed and on row ids, never on row order or partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from feedwarden.operators.groups import join_groups
from feedwarden.scratch import materialize


def _group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("group_rows"))


def sample_approx_per_group(
    df: DataFrame, keys: Sequence[str], id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample about `size` rows per group and add the exact group size as `group_rows`.

    Smaller groups are returned in full. Uses Bernoulli sampling, so no sort is needed.
    """
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), id_col), 11) / float(2**53)
    with_sizes_df = join_groups(df, materialize(_group_sizes(df, keys)), keys)
    return with_sizes_df.where(uniform_hash * col("group_rows") < size)


def sample_exact_per_group(
    df: DataFrame, keys: Sequence[str], id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample `size` rows per group (all rows if there are fewer), with `draw_no` and `group_rows`.

    Intended for a `size` of up to 1,000, where Spark also applies the limit before the shuffle.
    """
    sample_window = Window.partitionBy(*keys).orderBy(
        xxhash64(lit(seed), *keys, id_col), id_col
    )
    sampled_df = df.withColumn("draw_no", row_number().over(sample_window)).where(
        f"draw_no <= {size:d}"
    )
    return join_groups(sampled_df, _group_sizes(df, keys), keys)
