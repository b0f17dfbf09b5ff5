"""Counts by hashed key, aggregated by Spark and stored as sorted arrays that tasks memory-map.

A table has one Arrow file per hash range. Each file holds the sorted keys and their counts, which
are dictionary-encoded because few distinct rows of counts exist. The full table is never
collected on a single machine.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from feedwarden.llm.arrays import (
    combine_hashes,
    interpolation_search,
    mix64,
    find_run_starts,
)
from feedwarden.llm.drafts import commit_temp_files, make_temp_name
from feedwarden.llm.frames import materialize_with_cleanup
from feedwarden.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    Columns,
    ShuffleRouter,
    split_key_ranges,
    sort_by_key,
)
from feedwarden.sources.folder import Folder

# Well below the OS limit on memory maps per process; additional files are mapped on demand.
_MMAP_CACHE_SIZE = 8192


def _sum_by_key(columns: Columns) -> Columns:
    keys, *counts = columns
    starts = find_run_starts(keys)
    group_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(keys)))
    return [
        keys[starts],
        *(np.bincount(group_ids, col).astype(col.dtype) for col in counts),
    ]


def _encode_counts(keys: np.ndarray, counts: list[np.ndarray]) -> pa.RecordBatch:
    hashes = mix64(counts[0])
    for column in counts[1:]:
        hashes = combine_hashes(hashes, column)
    encoded = pa.array(hashes).dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_indices = np.zeros(len(encoded.dictionary), np.int64)
    row_indices[codes] = np.arange(len(codes))
    distinct_rows = np.stack([column[row_indices] for column in counts], axis=1)
    values = pa.DictionaryArray.from_arrays(
        codes.astype(np.min_scalar_type(len(distinct_rows))),
        pa.FixedSizeListArray.from_arrays(distinct_rows.ravel(), len(counts)),
    )
    return pa.record_batch({"key": keys, "counts": values})


@dataclass
class CountTable:
    """A sharded table of counts, stored as `{name}-{shard}.arrow` files in `folder`.

    Each key has one count per entry in `types`, the dtypes used to sum partial counts. The final
    sums are integers.
    """

    folder: Folder
    name: str
    shards: int
    types: tuple[str, ...]
    _mapped: dict = field(default_factory=dict, repr=False, compare=False)

    def file(self, shard: int) -> str:
        """Return the file name for a shard."""
        return f"{self.name}-{shard:06d}.arrow"

    @property
    def route(self) -> ShuffleRouter:
        """The router that shuffles counts to their shards, summing them by key at each stage."""
        return ShuffleRouter(self.types, self.shards, combine=_sum_by_key)

    def send(self, records: Columns, sender: int) -> pa.Table:
        """Pre-aggregate unsorted keys and partial counts into shuffle blocks for `write_counts`."""
        return self.route.send(_sum_by_key(sort_by_key(records)), sender)

    def _arrays(self, shard: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if shard in self._mapped:
            return self._mapped[shard]
        keys, values = (
            pa.ipc.open_file(self.folder.map(self.file(shard))).get_batch(0).columns
        )
        rows = values.dictionary.flatten().to_numpy().reshape(-1, len(self.types))
        arrays = keys.to_numpy(), values.indices.to_numpy(), rows
        if self.folder.is_mounted and len(self._mapped) < _MMAP_CACHE_SIZE:
            self._mapped[shard] = arrays
        return arrays

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the counts for `keys`, one row per entry in `types`, with 0 for missing keys.

        The keys are sorted first, so each file is accessed once and read sequentially.
        """
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.zeros((len(unique_keys), len(self.types)), np.int64)
        for shard, span in split_key_ranges(unique_keys, self.shards):
            shard_keys, codes, rows = self._arrays(shard)
            if len(shard_keys):
                idx = interpolation_search(shard_keys, unique_keys[span])
                counts[span] = (
                    rows.take(codes[idx], axis=0)
                    * (shard_keys[idx] == unique_keys[span])[:, None]
                )
        return counts.take(inverse, axis=0).T


def write_counts(
    table: CountTable,
    blocks_df: DataFrame,
    compute_stats: Callable[[list[np.ndarray]], list[int]],
) -> list[int]:
    """Sum the shuffle blocks produced by `CountTable.send` by key and write them to `table`.

    Applies `compute_stats` to each shard's counts and returns the element-wise totals.
    """
    router = table.route

    def write_shard(shard: int, blocks: pa.Table) -> pa.Table:
        keys, *sums = router.receive(blocks)
        counts = [np.rint(column).astype(np.int64) for column in sums]
        batch = _encode_counts(keys, counts)
        with table.folder.create(temp_name := make_temp_name()) as stream:
            with pa.ipc.new_file(stream, batch.schema) as writer:
                writer.write_batch(batch)
        stats = np.array(compute_stats(counts), np.int64)
        return pa.table(
            {"draft": [temp_name], "name": [table.file(shard)], "figures": [stats]}
        )

    schema = "draft string, name string, figures array<long>"
    written_df = materialize_with_cleanup(
        router.deliver(blocks_df, write_shard, schema)
    )
    commit_temp_files(written_df, table.folder)
    totals = (
        written_df.select(posexplode("figures")).groupBy("pos").sum("col").collect()
    )
    return [total for _, total in sorted(totals)]
