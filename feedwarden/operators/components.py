"""Connected components by alternating large-star and small-star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
is logarithmic in component size and the edge count never grows. A node's neighbours are only ever
aggregated to their minimum, so high-degree nodes do not cause task skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from feedwarden.operators.groups import join_groups
from feedwarden.scratch import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_groups(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_groups(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, as_node, as_root)"
    )
    role_counts = endpoints.groupBy("id").agg(
        expr("sum(as_node) + max(as_root) AS roles")
    )
    return role_counts.where("roles > 1").isEmpty()


def connected_components(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component."""
    edges = pairs.select(
        greatest(left, right).alias("node"), least(left, right).alias("root")
    )
    edges = materialize(edges.where("node <> root").distinct())
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges
