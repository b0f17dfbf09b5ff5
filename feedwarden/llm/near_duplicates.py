"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Document frequencies are computed over the whole corpus. Identical texts are deduplicated into one
weighted set, each set is sampled and banded, and candidates are verified by their exact weighted
Jaccard similarity. A cluster is a connected component of the verified pairs.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
)

from feedwarden.llm.frames import materialize_with_cleanup, text_or_empty
from feedwarden.llm.frequencies import map_frequent_keys
from feedwarden.llm.linking import TILE_BYTES, find_similar_components
from feedwarden.llm.parcels import estimate_shard_count
from feedwarden.llm.weighted_sets import WEIGHTED_SETS_SCHEMA, SimilarityConfig
from feedwarden.operators.groups import join_groups


def _identity_columns() -> list[Column]:
    fingerprint = unhex(substring(sha2(text_or_empty(), 256), 1, 32))
    return [
        col("doc_id").cast("long").alias("doc_id"),
        fingerprint.alias("fingerprint"),
    ]


def _build_weighted_sets(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build a set with a `node` ID and `buckets` for each distinct text that may have a match."""
    num_docs, text_bytes = members.agg(count("*"), F.sum("bytes")).first()
    weighted_sets = materialize_with_cleanup(
        map_frequent_keys(
            docs.select(*_identity_columns(), text_or_empty().alias("text")).drop(
                "doc_id"
            ),
            similarity.shingles,
            partial(similarity.weigh, num_docs),
            WEIGHTED_SETS_SCHEMA,
            min_frequency=2,
            shards=estimate_shard_count(text_bytes or 0),
        )
    )

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(*batch.select(["entries", "total", "fingerprint"]).columns)
            buckets = [
                similarity.buckets(*(field.as_py() for field in fields))
                for fields in sets
            ]
            yield batch.append_column(
                "buckets", pa.array(buckets, pa.list_(pa.int64()))
            )

    distinct_sets = weighted_sets.dropDuplicates(["fingerprint"])
    schema = distinct_sets.withColumn("buckets", lit(None).cast("array<long>")).schema
    banded_sets = distinct_sets.mapInArrow(add_buckets, schema)
    return materialize_with_cleanup(
        banded_sets.withColumn("node", monotonically_increasing_id())
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, tile_bytes: int
) -> tuple[DataFrame, ...]:
    """Return `doc_id` and `fingerprint` per row, and `keeper` and `class_size` per fingerprint."""
    members = materialize_with_cleanup(
        docs.select(*_identity_columns(), octet_length(text_or_empty()).alias("bytes"))
    )
    sets = _build_weighted_sets(docs, members, similarity)
    roots = sets.join(
        find_similar_components(sets, similarity, tile_bytes), "node", "left"
    )
    texts = materialize_with_cleanup(
        members.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .join(
            roots.selectExpr("fingerprint", "nvl(root, node) AS root"),
            "fingerprint",
            "left",
        )
    )
    representative_expr = "struct(doc_id, fingerprint)"
    singletons = texts.where("root IS NULL")
    clustered = texts.where("root IS NOT NULL")
    cluster_stats = clustered.groupBy("root").agg(
        expr(
            f"min_by({representative_expr}, struct(doc_id IS NULL, doc_id, fingerprint)) AS keeper"
        ),
        F.sum("copies").alias("class_size"),
    )
    clusters = join_groups(clustered, cluster_stats, ["root"]).select(
        "fingerprint", "keeper", "class_size"
    )
    return members, clusters.union(
        singletons.selectExpr("fingerprint", representative_expr, "copies")
    )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (its cluster's lowest `doc_id`) and `class_size`.

    A document with no duplicates forms its own cluster. Identical texts always share a cluster.
    Null text is treated as empty, and a text with no words matches only identical texts. Texts are
    never truncated, and the similarity threshold is inclusive. Duplicate rows are each returned
    and counted. A row with a null `doc_id` is clustered like any other, and a cluster of only such
    rows has a null ID. Empty input produces empty output, and other input columns are ignored.
    `tile_bytes` limits how much data a task compares at once and does not affect the result.
    """
    members, clusters = _cluster_documents(docs, similarity, tile_bytes)
    assignments = join_groups(members, clusters, ["fingerprint"])
    return assignments.selectExpr("doc_id", "keeper.doc_id AS class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the lowest `doc_id` in each cluster from `cluster_near_duplicates`.

    A null `doc_id` sorts last. Among rows with equal `doc_id` and text, an arbitrary one is kept.
    """
    _, clusters = _cluster_documents(docs, similarity, TILE_BYTES)
    representatives = clusters.where("fingerprint = keeper.fingerprint").select(
        "keeper"
    )
    keyed_docs = docs.select(
        struct(*_identity_columns()).alias("keeper"), struct("*").alias("doc")
    )
    return (
        keyed_docs.join(representatives, "keeper", "left_semi")
        .dropDuplicates(["keeper"])
        .select("doc.*")
    )
