"""Compute document frequencies for bags of hashed keys, such as the shingles of each text.

This is a count by key joined back to its input, without shuffling the texts. Each chunk of texts
sends one request per distinct key, so even a hot key in a third of all documents costs at most
one record per chunk. The postings that map keys to bags bypass the count as passthrough blocks.
"""

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from feedwarden.llm.arrays import mix64, segment_ids, concat_ranges, find_run_starts
from feedwarden.llm.batches import arrow_schema, rechunk_batches
from feedwarden.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShuffleRouter,
    select_passthrough_blocks,
    serialize_records,
    sort_by_key,
    deserialize_records,
)


class KeyBags(NamedTuple):
    """One bag of keys per row of `rows`; `keys[i]` belongs to row `bag[i]`. Keys may repeat."""

    rows: pa.RecordBatch
    bag: np.ndarray
    keys: np.ndarray


class FrequentKeys(NamedTuple):
    """The distinct frequent keys of each bag, sorted by bag and then by key.

    `repeats` is the key's count in its bag, and `frequency` is the number of bags in the whole
    corpus that contain it.
    """

    rows: pa.RecordBatch
    bag: np.ndarray
    keys: np.ndarray
    repeats: np.ndarray
    frequency: np.ndarray


def _build_inverted_index(bags: KeyBags) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Return a chunk's distinct keys, their bag counts, and serialized postings by key index."""
    keys, bag = sort_by_key([bags.keys, bags.bag])
    key_starts = find_run_starts(keys)
    pairs = np.sort(segment_ids(np.diff(key_starts, append=len(keys))) << 32 | bag)
    pair_starts = find_run_starts(pairs)
    key_idx = pairs[pair_starts] >> 32
    repeats = np.diff(pair_starts, append=len(pairs))
    postings = serialize_records(
        [key_idx.astype("u8"), pairs[pair_starts].astype("u4"), repeats.astype("u4")]
    )
    return keys[key_starts], np.bincount(key_idx).astype("u4"), postings


def _lookup_frequent_keys(
    postings: bytes, key_indices, keys, frequency
) -> list[np.ndarray]:
    """Join a chunk's postings with its frequency responses to build the `FrequentKeys` arrays."""
    posting_key_indices, bag, repeats = deserialize_records(postings, ("u4", "u4"))
    key_indices, keys, frequency = sort_by_key([key_indices, keys, frequency])
    bounds = np.append(find_run_starts(posting_key_indices), len(posting_key_indices))
    bag_counts = bounds[key_indices + 1] - bounds[key_indices]
    posting_idx = concat_ranges(bounds[key_indices], bag_counts)
    response_idx = segment_ids(bag_counts)
    order = np.argsort(bag[posting_idx], kind="stable")
    posting_idx = posting_idx[order]
    response_idx = response_idx[order]
    return [
        bag[posting_idx].astype(np.int64),
        keys[response_idx],
        repeats[posting_idx],
        frequency[response_idx],
    ]


def map_frequent_keys(
    texts: DataFrame,
    extract_bags: Callable[[pa.RecordBatch], KeyBags],
    build_columns: Callable[[FrequentKeys], dict],
    schema: str,
    *,
    min_frequency: int,
    shards: int,
    fan_out: int = ShuffleRouter.fan_out,
) -> DataFrame:
    """Apply `build_columns` to the keys that occur in at least `min_frequency` bags.

    `extract_bags` receives the rows of `texts` in chunks, and `build_columns` runs once per chunk.
    """
    request_router = ShuffleRouter(("u8", "u4", "u4"), shards, fan_out)
    response_router = ShuffleRouter(("u4", "u8", "i8"), shards, fan_out)
    output_schema = arrow_schema(schema)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for chunk_idx, chunk in enumerate(rechunk_batches(batches)):
            (chunk_id,) = mix64(np.array([partition_id << 32 | chunk_idx]))
            bags = extract_bags(chunk)
            keys, bag_counts, postings = _build_inverted_index(bags)
            records = [
                keys,
                np.full(len(keys), chunk_id),
                np.arange(len(keys), dtype="u4"),
                bag_counts,
            ]
            yield from request_router.send(records, int(chunk_id)).to_batches()
            payload = (chunk_id, bags.rows.schema, bags.rows.serialize(), postings)
            yield from response_router.enclose(
                chunk_id, pickle.dumps(payload)
            ).to_batches()

    def count_keys(shard: int, blocks: pa.Table) -> pa.Table:
        keys, chunk_ids, key_indices, bag_counts = request_router.receive(blocks)
        starts = find_run_starts(keys)
        totals = np.add.reduceat(bag_counts, starts, dtype=np.int64)
        frequency = np.repeat(totals, np.diff(starts, append=len(keys)))
        frequent_idx = np.flatnonzero(frequency >= min_frequency)
        records = sort_by_key(
            [
                column[frequent_idx]
                for column in (chunk_ids, key_indices, keys, frequency)
            ]
        )
        return pa.concat_tables(
            [response_router.send(records, shard), select_passthrough_blocks(blocks)]
        )

    def join_responses(_: int, blocks: pa.Table) -> pa.Table:
        chunk_ids, *responses = response_router.receive(blocks)
        output_batches = []
        for payload in blocks["enclosure"].drop_null():
            chunk_id, row_schema, rows, postings = pickle.loads(payload.as_py())
            chunk_mask = chunk_ids == chunk_id
            arrays = _lookup_frequent_keys(
                postings, *(column[chunk_mask] for column in responses)
            )
            columns = build_columns(
                FrequentKeys(pa.ipc.read_record_batch(rows, row_schema), *arrays)
            )
            output_batches.append(pa.RecordBatch.from_pydict(columns, output_schema))
        return pa.Table.from_batches(output_batches, output_schema)

    # Sort deterministically so that a retried task produces the same chunks as the lost attempt.
    requests_df = texts.sortWithinPartitions(xxhash64(*texts.columns)).mapInArrow(
        emit_requests, SHUFFLE_BLOCK_SCHEMA
    )
    return response_router.deliver(
        request_router.deliver(requests_df, count_keys, SHUFFLE_BLOCK_SCHEMA),
        join_responses,
        schema,
    )
