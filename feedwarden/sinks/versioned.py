"""A versioned Parquet table with upserts and idempotent batch writes, without a table format."""

import posixpath
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, struct, when
from pyspark.sql.types import StructType

from feedwarden.batch_planning import broadcast_if_small, get_batch_session
from feedwarden.errors import PublishError
from feedwarden.operators.groups import join_groups, keep_last
from feedwarden.sources import hadoop
from feedwarden.sources.tables import empty_table

# Above this many clusters, pushing a lookup's cluster filter down to the scan is not worthwhile.
_MAX_LISTED_CLUSTERS = 2000


def _parse_version_span(folder: str) -> tuple[int, int]:
    """Parse the last version and the version count from a folder name."""
    last_version, _attempt, version_count = posixpath.basename(folder).split("-")[:3]
    return int(last_version), int(version_count)


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table of sequentially versioned folders, read as the latest row per key.

    A folder is committed once Spark writes its `_SUCCESS` marker and is immutable afterwards, so a
    partial write leaves the table unchanged. Rewriting a version supersedes the earlier attempt,
    which makes micro-batch replays idempotent. Without a key, the table is append-only.

    Compaction is tiered: every `merge_every` folders in a tier are merged into one, which keeps
    both the folder count and write amplification low. `clustered_by` is a SQL expression that must
    be constant per key and is stored as `_cluster`. Every file is sorted by it, and compacted
    folders are range-partitioned by it, which enables data skipping. Only a single writer is
    supported.
    """

    spark: SparkSession
    location: str
    schema: str
    key: Sequence[str] = ()
    clustered_by: str | None = None
    merge_every: int = 16

    def _complete(self, pattern: str, before: int | None = None) -> dict[int, str]:
        """Map each end version to its latest committed folder matching `pattern`."""
        markers = hadoop.glob(self.spark, self.location, f"{pattern}/_SUCCESS")
        latest = {
            _parse_version_span(folder)[0]: folder
            for folder in map(posixpath.dirname, markers)
        }
        return {
            version: folder
            for version, folder in latest.items()
            if before is None or version < before
        }

    def _folders(self, before: int | None = None) -> list[str]:
        """List the folders that together cover each version exactly once, newest first."""
        by_end_version = self._complete("*-merged", before)
        # Single-version folders only matter after the last compaction. List them in pages of 100.
        pages = count(max(by_end_version, default=0) // 100)
        for committed in takewhile(
            bool, (self._complete(f"{n:010d}??-*", before) for n in pages)
        ):
            by_end_version |= committed
        folders = []
        version = max(by_end_version, default=-1)
        while version >= 0:
            folders.append(by_end_version[version])
            version -= _parse_version_span(folders[-1])[1]
        return folders

    def _as_stored(self, rows: DataFrame, version: int, live: bool) -> DataFrame:
        return rows.to(self._declared).selectExpr(
            "*",
            f"{version}L AS _version",
            f"{live} AS _live",
            f"{self.clustered_by or 0} AS _cluster",
        )

    @cached_property
    def _declared(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        """The column names in `schema`."""
        return self._declared.names

    @cached_property
    def _stored_schema(self) -> StructType:
        return self._as_stored(
            empty_table(self.spark, self._declared), 0, True
        ).schema.toNullable()

    def _load(self, *folders: str, session: SparkSession | None = None) -> DataFrame:
        spark = session or get_batch_session(self.spark)
        if not folders:
            return empty_table(spark, self._stored_schema)
        reader = spark.read.schema(self._stored_schema)
        return reader.parquet(*map(hadoop.escape_glob, folders))

    def _save(self, df: DataFrame, last_version: int, suffix: str) -> str:
        folder = f"{self.location}/{last_version:012d}-{time.time_ns()}-{suffix}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(folder)
        return folder

    def _merge_before(self, version: int) -> None:
        span = 1
        while version and version % (span * self.merge_every) == 0:
            span *= self.merge_every
        folders = [
            path
            for path in self._folders(version)
            if _parse_version_span(path)[0] >= version - span
        ]
        if len(folders) > 1:
            rows = self._load(*folders, session=self.spark)
            latest_df = keep_last(rows, self.key, ["_version"]) if self.key else rows
            # The secondary sort keys only serve to let range partitioning split a large cluster.
            sorted_df = latest_df.orderBy("_cluster", "_version", self.columns[0])
            self._save(sorted_df, version - 1, f"{span}-merged")

    def next_version(self) -> int:
        """Return the version number that follows the last committed version."""
        return sum(_parse_version_span(folder)[1] for folder in self._folders())

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version `before`.

        `narrow` filters rows before deduplication, so excluded rows are not shuffled. It may only
        reference columns that are constant per key, such as `_cluster`.
        """
        folders = self._folders(before)
        rows = self._load(*folders)
        if folders and narrow:
            rows = narrow(rows).select(*self._stored_schema.names)
        if self.key and len(folders) > 1:
            rows = keep_last(rows, self.key, ["_version"])
        return rows.where("_live").select(*self.columns)

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return rows matching `keys_df`, which must include the columns used by `clustered_by`.

        Where possible, the scan is pruned to the clusters present in `keys_df`.
        """

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            if self.clustered_by:
                clusters_df = keys_df.selectExpr(self.clustered_by).distinct()
                clusters = [
                    value
                    for (value,) in clusters_df.coalesce(1).take(
                        _MAX_LISTED_CLUSTERS + 1
                    )
                ]
                if len(clusters) <= _MAX_LISTED_CLUSTERS and None not in clusters:
                    rows = rows.where(col("_cluster").isin(clusters))
            return join_groups(
                rows, broadcast_if_small(keys_df), keys_df.columns, "left_semi"
            )

        return self.read(before, narrow=filter_by_keys)

    def change(self, version: int, live: bool | None = None) -> DataFrame | None:
        """Return a version's change set, or None if the version does not exist.

        `live` selects upserts (True), tombstones (False) or both (None).
        """
        folder = self._complete(f"{version:012d}-*-1").get(version)
        if folder is None:
            return None
        rows = self._load(folder)
        return (rows if live is None else rows.where(f"_live = {live}")).select(
            self.columns
        )

    def write(
        self, version: int, rows: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `rows`, delete keys found only in `replacing`, and return the stored change set.

        Rows that are identical in both inputs are skipped. Only the latest or the next version can
        be written, which also prevents a stream that lost its checkpoint from restarting on top of
        its existing tables.
        """
        if not 0 <= self.next_version() - version <= 1:
            raise PublishError(
                f"version {version} neither repeats nor follows {self.location}"
            )
        self._merge_before(version)
        changes = self._as_stored(rows, version, live=True)
        if replacing is not None and version > 0:
            tombstones = self._as_stored(replacing, version, live=False)
            row = struct(*self.columns)
            old_row = first(when(~col("_live"), row), ignorenulls=True)
            changes = keep_last(
                changes.union(tombstones), self.key, ["_live"], _old=old_row
            )
            changes = changes.where(~(col("_live") & row.eqNullSafe(col("_old")))).drop(
                "_old"
            )
        if self.clustered_by:
            changes = changes.sortWithinPartitions("_cluster")
        self._save(changes, version, "1")
        return self.change(version)
