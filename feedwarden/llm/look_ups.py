"""Two equivalent strategies for count table lookups over chunks of texts.

In the first, every task memory-maps the full tables. This avoids a shuffle, but they must fit in
each machine's page cache. In the second, each chunk sends its distinct keys to the task that owns
their hash range and gets a subset back. The tables are read only once, so they can be any size.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from feedwarden.llm.arrays import mix64, offsets, segment_ids, find_run_starts
from feedwarden.llm.batches import CHUNK_BYTES, rechunk_batches
from feedwarden.llm.count_tables import CountTable
from feedwarden.llm.frames import corpus_bytes
from feedwarden.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShuffleRouter,
    select_passthrough_blocks,
    estimate_shard_count,
    sort_by_key,
)


class CountTableSubset(NamedTuple):
    """A `CountTable` substitute limited to the sorted `keys`, with one row of `counts` per key."""

    keys: np.ndarray
    counts: np.ndarray

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the same counts for `keys` as the full table would."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return self.counts.take(
            np.searchsorted(self.keys, unique_keys)[inverse], axis=0
        ).T


LookupTables = Sequence[CountTable | CountTableSubset]
# Maps a chunk and the tables to rows. The first argument is a sender ID for `ShuffleRouter.send`.
ChunkMapper = Callable[[int, pa.RecordBatch, LookupTables], pa.Table]


def map_with_tables(
    texts: DataFrame, tables: Sequence[CountTable], map_chunk: ChunkMapper, schema: str
) -> DataFrame:
    """Apply `map_chunk` to each chunk of `texts`, passing it the full `tables`."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            yield from map_chunk(
                TaskContext.get().partitionId(), chunk, tables
            ).to_batches()

    return texts.mapInArrow(map_partition, schema)


def map_with_table_subsets(
    texts: DataFrame,
    tables: Sequence[CountTable],
    extract_keys: Callable[[pa.RecordBatch], list[np.ndarray]],
    map_chunk: ChunkMapper,
    schema: str,
) -> DataFrame:
    """Like `map_with_tables`, but limit lookups to the keys `extract_keys` returns per table."""
    num_shards = len(tables) * estimate_shard_count(corpus_bytes(texts))
    request_router = ShuffleRouter(("u8", "u1", "u4"), num_shards)
    response_router = ShuffleRouter(("u4", "i8"), num_shards)
    widths = np.array([len(table.types) for table in tables])

    def get_distinct_keys(chunk: pa.RecordBatch) -> list[np.ndarray]:
        return [
            keys[find_run_starts(keys)] for keys in map(np.sort, extract_keys(chunk))
        ]

    # A chunk's requested counts form one flat array; each response record fills one cell of it.
    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for chunk_idx, chunk in enumerate(
            rechunk_batches(batches, CHUNK_BYTES // len(tables))
        ):
            (chunk_id,) = mix64(np.array([partition_id << 32 | chunk_idx]))
            keys = get_distinct_keys(chunk)
            table_ids = segment_ids([len(table_keys) for table_keys in keys]).astype(
                "u1"
            )
            cell_offsets = offsets(widths[table_ids])[:-1].astype("u4")
            records = [
                np.concatenate(keys),
                np.full(len(table_ids), chunk_id),
                table_ids,
                cell_offsets,
            ]
            yield from request_router.send(
                sort_by_key(records), int(chunk_id)
            ).to_batches()
            payload = pickle.dumps((chunk_id, chunk.schema, chunk.serialize()))
            yield from response_router.enclose(
                chunk_id, zstandard.compress(payload, 1)
            ).to_batches()

    def handle_requests(shard: int, blocks: pa.Table) -> pa.Table:
        keys, chunk_ids, table_ids, cell_offsets = request_router.receive(blocks)
        matches = []
        for table_id, table in enumerate(tables):
            request_idx = np.flatnonzero(table_ids == table_id)
            counts = table.look_up(keys[request_idx]).T
            row, field = np.nonzero(counts)
            cells = (cell_offsets[request_idx[row]] + field).astype("u4")
            matches.append([chunk_ids[request_idx[row]], cells, counts[row, field]])
        records = [np.concatenate(column) for column in zip(*matches)]
        # A stable sort keeps each chunk's cell indices ascending, so they compress well.
        order = np.argsort(records[0], kind="stable")
        responses = response_router.send([column[order] for column in records], shard)
        return pa.concat_tables([responses, select_passthrough_blocks(blocks)])

    def handle_responses(_: int, blocks: pa.Table) -> pa.Table:
        chunk_ids, cells, counts = response_router.receive(blocks)
        results = []
        for payload in blocks["enclosure"].drop_null():
            chunk_id, chunk_schema, serialized_chunk = pickle.loads(
                zstandard.decompress(payload.as_py())
            )
            chunk = pa.ipc.read_record_batch(serialized_chunk, chunk_schema)
            chunk_mask = chunk_ids == chunk_id
            keys = get_distinct_keys(chunk)
            bounds = offsets(widths * [len(table_keys) for table_keys in keys])
            flat_counts = np.zeros(bounds[-1], np.int64)
            flat_counts[cells[chunk_mask]] = counts[chunk_mask]
            parts = zip(keys, np.split(flat_counts, bounds[1:-1]), widths)
            subsets = [
                CountTableSubset(table_keys, part.reshape(-1, width))
                for table_keys, part, width in parts
            ]
            results.append(map_chunk(int(chunk_id), chunk, subsets))
        return pa.concat_tables(results) if results else pa.table({})

    # Sort deterministically so a retried task produces the same chunks as the failed attempt.
    requests = texts.sortWithinPartitions(xxhash64(*texts.columns)).mapInArrow(
        send_requests, SHUFFLE_BLOCK_SCHEMA
    )
    return response_router.deliver(
        request_router.deliver(requests, handle_requests, SHUFFLE_BLOCK_SCHEMA),
        handle_responses,
        schema,
    )
