"""Similarity search within each leaf for lines that voting assigned no recurring template.

Lines with the same frequent fields form one variant, which is compared once. Each leaf is split
into tiles of bounded size, and within a tile a variant's search stops as soon as it matches enough
distinct texts. This avoids sending a cluster of near duplicates to a single task or enumerating
all of its pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    collect_set,
    count,
    explode,
    isnull,
    length,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from feedwarden.llm.arrays import offsets
from feedwarden.llm.frames import materialize_with_cleanup
from feedwarden.operators.groups import join_groups

# Target size of each side (queries and candidates) of a tile.
TILE_BYTES = 2 << 20
# Fixed per-line overhead, so that tiles of very short lines are also bounded.
_LINE_BYTES = 256
_PRIORITY_COLUMNS = ("unsettled", "doc_id", "template_id")
_MATCHES_SCHEMA = (
    "unsettled boolean, doc_id long, template_id long, text_key long, variant long"
)


def _find_matching_lines(
    query_mask: np.ndarray, fields: np.ndarray, bounds: np.ndarray, needed: int
) -> Iterator[int]:
    """Yield the indices of lines with at least `needed` fields set in `query_mask`.

    `bounds` holds the offsets of the lines in `fields`.
    """
    start, stop = 0, 32
    while len(block := bounds[start : stop + 1]) > 1:
        hits = query_mask[fields[block[0] : block[-1]]]
        overlap = np.add.reduceat(hits, block[:-1] - block[0], dtype=np.int64)
        yield from (start + np.flatnonzero(overlap >= needed)).tolist()
        start, stop = stop, 4 * stop


def _match_tile(tile: pa.Table, min_documents: int) -> pa.Table:
    """Return the highest-priority matches for each query variant (rows where `asks` is true).

    Each query gets one match per distinct text, up to `min_documents`.
    """
    tile = tile.sort_by([(name, "ascending") for name in ("asks", *_PRIORITY_COLUMNS)])
    packed = tile["fields"].to_pylist()
    keys, fields = np.unique(np.frombuffer(b"".join(packed), "u8"), return_inverse=True)
    bounds = offsets([len(buf) // 8 for buf in packed])
    query_mask = np.zeros(len(keys), bool)
    text_keys = tile["text_key"].to_pylist()
    needed = tile["needed"][0].as_py()
    n_candidates = tile["asks"].to_pylist().count(False)
    pairs = []
    for query in range(n_candidates, len(tile)):
        query_fields, match_by_text = fields[bounds[query] : bounds[query + 1]], {}
        query_mask[query_fields] = True
        for candidate in _find_matching_lines(
            query_mask, fields, bounds[: n_candidates + 1], needed
        ):
            match_by_text.setdefault(text_keys[candidate], candidate)
            if len(match_by_text) >= min_documents:
                break
        query_mask[query_fields] = False
        pairs += [(query, candidate) for candidate in match_by_text.values()]
    query_indices, match_indices = np.array(pairs, np.int64).reshape(-1, 2).T
    matches = tile.select([*_PRIORITY_COLUMNS, "text_key"]).take(match_indices)
    return matches.append_column("variant", tile["variant"].take(query_indices))


def _replicate_to_tiles(lines: DataFrame, min_documents: int) -> DataFrame:
    """Replicate `lines` so each unresolved variant shares one tile with every line in its leaf."""
    is_query = col("unsettled") & (col("rank") == 1)
    size = length("fields") + _LINE_BYTES
    grids = (
        lines.groupBy("leaf")
        .agg(
            ceil(F.sum(when(is_query, size)) / TILE_BYTES).alias("height"),
            ceil(F.sum(size) / TILE_BYTES).alias("width"),
            count("*").alias("lines"),
        )
        .where((col("height") > 0) & (col("lines") >= min_documents))
    )
    lines = join_groups(lines, materialize_with_cleanup(grids), ["leaf"])

    def hash_bucket(count_column: str) -> Column:
        return pmod(xxhash64("variant", "text_key"), col(count_column))

    def explode_buckets(count_column: str) -> Column:
        return explode(sequence(lit(0), col(count_column) - 1))

    queries = lines.where(is_query).withColumns(
        {"asks": lit(True), "y": hash_bucket("height")}
    )
    candidates = lines.withColumns({"asks": lit(False), "x": hash_bucket("width")})
    candidates = candidates.withColumn("y", explode_buckets("height"))
    return queries.withColumn("x", explode_buckets("width")).unionByName(candidates)


def find_similar_variants(
    lines: DataFrame, recurring: DataFrame, min_documents: int
) -> DataFrame:
    """Find variants with no `recurring` template that match lines in at least `min_documents` texts.

    Two lines in a `leaf` match if they share at least `needed` of their `fields`. Each `variant`
    takes the `template_id` of a matching line, preferring recurring templates and then the lowest
    `doc_id`.
    """
    # Keep at most `min_documents` texts per variant; more cannot affect the threshold check.
    variant_window = Window.partitionBy("variant").orderBy(
        asc_nulls_last("doc_id"), "text_key"
    )
    samples = (
        lines.groupBy("leaf", "needed", "fields", "variant", "template_id", "text_key")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("rank", row_number().over(variant_window))
        .where(col("rank") <= min_documents)
    )
    resolved = recurring.withColumn("unsettled", lit(False))
    samples = join_groups(samples, resolved, ["template_id"], "left").fillna(
        {"unsettled": True}
    )
    priority = struct("unsettled", isnull("doc_id"), "doc_id", "template_id")
    return (
        _replicate_to_tiles(materialize_with_cleanup(samples), min_documents)
        .groupBy("leaf", "x", "y")
        .applyInArrow(lambda tile: _match_tile(tile, min_documents), _MATCHES_SCHEMA)
        .groupBy("variant")
        .agg(
            min_by("template_id", priority).alias("template_id"),
            F.size(collect_set("text_key")).alias("documents"),
        )
        .where(col("documents") >= min_documents)
        .drop("documents")
    )
