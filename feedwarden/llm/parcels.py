"""Shuffle hashed records in compressed blocks instead of one row per record.

A corpus has about as many n-grams as words, and storing each as a Spark row would take several
times the size of the source text. A shuffle block is a single row holding all of a task's records
for one hash range in columnar form, which takes about six bytes per record.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from feedwarden.llm.arrays import find_run_starts

# Columnar records, one array per field. The first array holds the keys, which are 64-bit hashes.
Columns = list[np.ndarray]

SHUFFLE_BLOCK_SCHEMA = "address long, records binary, enclosure binary"
# Bytes of source text per shard. A task holds a whole shard in memory.
SHARD_TEXT_BYTES = 6 << 20
# About 1 GB of shuffle blocks, which a task sorts and then processes one shard at a time.
SHARDS_PER_TASK = 128


def serialize_records(columns: Columns) -> bytes:
    """Serialize and compress records that are already sorted by key."""
    keys, *value_columns = columns
    fields = [np.diff(keys, prepend=np.uint64(0)), *value_columns]
    byte_planes = (
        field.view(np.uint8).reshape(-1, field.itemsize).T.tobytes() for field in fields
    )
    return zstandard.compress(b"".join(byte_planes), 1)


def deserialize_records(data: bytes, value_types: Sequence[str]) -> Columns:
    """Decode `serialize_records` output; `value_types` are the dtypes of the non-key fields."""
    dtypes = [np.dtype(dtype) for dtype in ("u8", *value_types)]
    bounds = np.cumsum([0, *(dtype.itemsize for dtype in dtypes)])
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
        bounds[-1], -1
    )
    key_deltas, *value_columns = (
        np.stack(byte_planes[low:high], axis=1).view(dtype).ravel()
        for dtype, (low, high) in zip(dtypes, pairwise(bounds))
    )
    return [np.cumsum(key_deltas), *value_columns]


def sort_by_key(columns: Columns) -> Columns:
    """Return the records sorted by key."""
    order = np.argsort(columns[0])
    return [column[order] for column in columns]


def estimate_shard_count(text_bytes: int) -> int:
    """Estimate the shards needed to hold one record per word for `text_bytes` of text."""
    return max(1, math.ceil(text_bytes / SHARD_TEXT_BYTES))


def split_key_ranges(
    keys: np.ndarray, shards: int, width: int = 1
) -> Iterator[tuple[int, slice]]:
    """Split sorted `keys` into ranges of `width` shards, yielding (first shard, row slice)."""
    range_ids = ((keys >> 32) * np.uint64(shards) >> 32) // np.uint64(width)
    for start, stop in pairwise([*find_run_starts(range_ids).tolist(), len(keys)]):
        yield int(range_ids[start]) * width, slice(start, stop)


def _build_block_table(addresses: list[int], records: list, payloads: list) -> pa.Table:
    return pa.table(
        {
            "address": pa.array(addresses, pa.int64()),
            "records": pa.array(records, pa.binary()),
            "enclosure": pa.array(payloads, pa.binary()),
        }
    )


def select_passthrough_blocks(blocks: pa.Table) -> pa.Table:
    """Select the blocks created by `ShuffleRouter.enclose`, which are forwarded unchanged."""
    return blocks.filter(blocks["enclosure"].is_valid()).cast(
        _build_block_table([], [], []).schema
    )


@dataclass(frozen=True)
class ShuffleRouter:
    """Route all records with the same key to the same one of `shards` groups.

    Each task splits its records into at most `fan_out` blocks, so blocks stay large regardless of
    the shard count. With more shards, routing takes multiple hops, as in a butterfly network: each
    hop narrows the shard range and distributes a range over as many groups as it has shards.
    `combine` can pre-aggregate the sorted records whenever blocks are merged.
    """

    types: Sequence[str]
    shards: int
    fan_out: int = 2048
    combine: Callable[[Columns], Columns] = list

    @property
    def _widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.shards:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def send(self, columns: Columns, sender: int, hop: int = 0) -> pa.Table:
        """Serialize sorted records into blocks. A retried task must pass the same `sender`."""
        width = self._widths[hop]
        addresses, records = [], []
        for first_shard, rows in split_key_ranges(columns[0], self.shards, width):
            addresses.append(
                first_shard + sender % min(width, self.shards - first_shard)
            )
            records.append(serialize_records([column[rows] for column in columns]))
        return _build_block_table(addresses, records, [None] * len(records))

    def enclose(self, key: np.uint64, payload: bytes) -> pa.Table:
        """Build a passthrough block that routes `payload` to the shard for `key`."""
        ((shard, _),) = split_key_ranges(np.array([key]), self.shards)
        return _build_block_table([shard], [None], [payload])

    def receive(self, blocks: pa.Table) -> Columns:
        """Deserialize, sort and combine the records in `blocks`."""
        empty_columns = [np.empty(0, dtype) for dtype in ("u8", *self.types)]
        decoded = (
            deserialize_records(data, self.types)
            for data in blocks["records"].drop_null().to_pylist()
        )
        return self.combine(
            sort_by_key(
                [np.concatenate(arrays) for arrays in zip(empty_columns, *decoded)]
            )
        )

    def deliver(
        self,
        blocks_df: DataFrame,
        handler: Callable[[int, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle blocks and apply `handler` to each shard's ID and blocks, even if it is empty."""
        for hop in range(1, len(self._widths)):
            blocks_df = self._by_address(
                blocks_df, self._forwarder(hop), SHUFFLE_BLOCK_SCHEMA
            )
        all_shards_df = blocks_df.sparkSession.range(self.shards, numPartitions=1).toDF(
            "address"
        )
        blocks_df = blocks_df.unionByName(all_shards_df, allowMissingColumns=True)
        return self._by_address(blocks_df, handler, schema)

    def _forwarder(self, hop: int) -> Callable[[int, pa.Table], pa.Table]:
        def forward(address: int, blocks: pa.Table) -> pa.Table:
            next_hop_blocks = self.send(self.receive(blocks), address, hop)
            return pa.concat_tables(
                [next_hop_blocks, select_passthrough_blocks(blocks)]
            )

        return forward

    def _by_address(
        self, blocks_df: DataFrame, handler: Callable, schema: str
    ) -> DataFrame:
        def process_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            return handler(key[0].as_py(), group)

        # Adaptive query execution coalesces groupBy partitions but never increases their number.
        num_partitions = self.shards // SHARDS_PER_TASK
        if num_partitions > int(
            blocks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            blocks_df = blocks_df.repartition(num_partitions, "address")
        return blocks_df.groupBy("address").applyInArrow(process_group, schema)
