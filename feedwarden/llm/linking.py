"""Verify candidates in MinHash buckets without enumerating every pair in a bucket.

First, each set is compared with one *anchor*, the most central set in any of its buckets. This
resolves a cluster of close duplicates of any size with one comparison per member. The sets that
match an anchor form one group (the `camp` column), and those that do not form another.

Each set then probes the larger groups it shares a bucket with, and its own group if that is not
yet connected. A group and its probes are partitioned into tiles of bounded size. Within a tile, a
probe is compared with every member it shares a bucket with, unless the two are already connected.
The links therefore yield the same connected components as all similar pairs that share a bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from feedwarden.llm.arrays import offsets, concat_ranges
from feedwarden.llm.frames import materialize_with_cleanup
from feedwarden.llm.weighted_sets import (
    ENTRY_DTYPE,
    SimilarityConfig,
    weighted_intersection,
)
from feedwarden.operators.components import connected_components
from feedwarden.operators.groups import join_groups

TILE_BYTES = 2 << 20
_LINKS_PER_TASK = 1_000_000


def _assign_anchors(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign an `anchor` to each set that shares `buckets`; `linked` marks whether they match."""
    node_buckets = sets.select("node", "centrality", explode("buckets").alias("bucket"))
    leaders = (
        node_buckets.groupBy("bucket")
        .agg(
            F.max(struct("centrality", "node")).alias("leader"),
            count("*").alias("sets"),
        )
        .where("sets > 1")
    )
    anchored = (
        join_groups(node_buckets, leaders, ["bucket"])
        .groupBy("node")
        .agg(
            F.max("leader")["node"].alias("anchor"),
            collect_list("bucket").alias("buckets"),
        )
    )

    @arrow_udf("double")
    def compute_intersection(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left, right)
        return pa.array(
            [weighted_intersection(a.as_py(), b.as_py()) for a, b in pairs],
            pa.float64(),
        )

    node_entries = sets.select("node", "entries", "total")
    pairs = anchored.join(node_entries, "node").join(
        node_entries.toDF("anchor", "theirs", "their_total"), "anchor"
    )
    union = col("total") + col("their_total") - col("common")
    return pairs.withColumn("common", compute_intersection("entries", "theirs")).select(
        "node",
        "buckets",
        "anchor",
        length("entries").alias("bytes"),
        similarity.reached(col("common"), union).alias("linked"),
    )


def _assign_tiles(anchored: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign sets to tiles keyed by (`host`, `row`, `column`), as group members or as probes."""
    group_bytes = anchored.groupBy("anchor", "linked").agg(F.sum("bytes").alias("load"))
    grouped_nodes = materialize_with_cleanup(
        join_groups(anchored, group_bytes, ["anchor", "linked"]).selectExpr(
            "node",
            "bytes",
            "buckets",
            "if(linked, anchor, node) AS known_root",
            "struct(load, anchor, linked) AS camp",
        )
    )
    node_buckets = grouped_nodes.withColumn("bucket", explode("buckets"))
    bucket_groups = node_buckets.selectExpr("bucket", "camp AS host").distinct()
    probe_targets = materialize_with_cleanup(
        join_groups(node_buckets, bucket_groups, ["bucket"])
        .where("host > camp OR (host = camp AND NOT camp.linked)")
        .select("node", "bytes", "known_root", "host")
        .distinct()
    )
    probe_bytes = probe_targets.groupBy("host").agg(F.sum("bytes").alias("demand"))
    members = grouped_nodes.selectExpr(
        "node", "known_root", "camp AS host", "true AS is_member"
    )
    probes = probe_targets.selectExpr(
        "node", "known_root", "host", "false AS is_member"
    )

    def assign_blocks(size_col: str, is_partitioned: Column) -> Column:
        num_blocks = ceil(col(size_col) / tile_bytes)
        hashed_block = array(pmod(xxhash64("node"), num_blocks))
        return explode(
            when(is_partitioned, hashed_block).otherwise(
                sequence(lit(0), num_blocks - 1)
            )
        )

    return (
        join_groups(members.union(probes), probe_bytes, ["host"])
        .withColumn("row", assign_blocks("host.load", col("is_member")))
        .withColumn("column", assign_blocks("demand", ~col("is_member")))
    )


def _find_tile_links(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield enough links to connect every similar probe-member pair in a tile."""
    nodes, totals, is_member = (
        tile[name].to_numpy() for name in ("node", "total", "is_member")
    )
    roots = tile["known_root"].to_numpy().copy()
    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    packed_sets = tile["entries"].to_pylist()
    entries = np.frombuffer(b"".join(packed_sets), ENTRY_DTYPE)
    sizes = np.array([len(packed) // ENTRY_DTYPE.itemsize for packed in packed_sets])
    bounds = offsets(sizes)
    weights = entries["weight"].copy()
    unique_keys, shingle_ids = np.unique(entries["key"], return_inverse=True)
    shared_weights = np.add.reduceat(weights, bounds[:-1], dtype=np.float64)
    members = np.flatnonzero(is_member)
    probe_weights = np.zeros(len(unique_keys), np.float32)
    member_buckets = buckets[members]

    for probe in np.flatnonzero(~is_member):
        candidates = members[(member_buckets == buckets[probe]).any(axis=1)]
        upper_bound = np.minimum(shared_weights[candidates], shared_weights[probe])
        candidates = candidates[
            similarity.reached(
                upper_bound, totals[candidates] + totals[probe] - upper_bound
            )
        ]
        probe_slice = slice(bounds[probe], bounds[probe + 1])
        batch_size = 16
        probe_weights[shingle_ids[probe_slice]] = weights[probe_slice]
        # Compare in growing batches, since an early match often makes the rest unnecessary.
        while len(candidates := candidates[roots[candidates] != roots[probe]]):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            entry_idx = concat_ranges(bounds[batch], sizes[batch])
            min_weights = np.minimum(
                probe_weights[shingle_ids[entry_idx]], weights[entry_idx]
            )
            intersection = np.add.reduceat(
                min_weights, offsets(sizes[batch])[:-1], dtype=np.float64
            )
            union = totals[batch] + totals[probe] - intersection
            for match in batch[similarity.reached(intersection, union)]:
                if roots[match] != roots[probe]:
                    roots[roots == roots[match]] = roots[probe]
                    yield nodes[probe], nodes[match]
        probe_weights[shingle_ids[probe_slice]] = 0


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's links with one from each node to the lowest node in its component."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_idx = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
    links = node_idx.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (links := links[:, links[0] != links[1]]).size:
        np.minimum.at(roots, links.max(axis=0), links.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        links = roots[links]
    yield pa.record_batch({"node": nodes, "other": nodes[roots]})


def find_similar_components(
    sets: DataFrame, similarity: SimilarityConfig, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return each non-root `node` of the materialized `sets` with the `root` of its component."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        pairs = np.fromiter(_find_tile_links(tile, similarity), np.dtype((np.int64, 2)))
        return pa.table({"node": pairs[:, 0], "other": pairs[:, 1]})

    anchored = materialize_with_cleanup(_assign_anchors(sets, similarity))
    schema = "node long, other long"
    tile_links = (
        _assign_tiles(anchored, tile_bytes)
        .join(sets.select("node", "entries", "total", "buckets"), "node")
        .groupBy("host", "row", "column")
        .applyInArrow(compare_tile, schema)
    )
    anchor_links = anchored.where("linked AND node <> anchor").select("node", "anchor")
    links = materialize_with_cleanup(tile_links.union(anchor_links))
    # Contract within each partition first to save iterations of the distributed algorithm.
    num_partitions = links.count() // _LINKS_PER_TASK + 1
    contracted = links.repartition(num_partitions).mapInArrow(_contract_links, schema)
    return connected_components(contracted, "node", "other")
