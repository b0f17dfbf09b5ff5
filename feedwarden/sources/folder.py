"""File-level operations that Spark's readers lack, for tasks that move, copy or rename files."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from feedwarden.sources import hadoop

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _epoch_nanos_to_utc(epoch_nanos: int | None) -> datetime:
    return datetime(1970, 1, 1) + timedelta(microseconds=(epoch_nanos or 0) // 1000)


class FolderEntry(NamedTuple):
    """Metadata for a file or subfolder. `modified_at` is a naive UTC datetime."""

    name: str
    size_bytes: int | None
    modified_at: datetime
    is_folder: bool


@dataclass
class Folder:
    """A folder on shared storage, serializable for Spark tasks. File names are relative to it."""

    uri: str

    @cached_property
    def _store(self) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = self.uri.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), os.path.normpath("/" + rest.lstrip("/"))
        return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")

    @property
    def _files(self) -> fs.FileSystem:
        return self._store[0]

    def _path(self, name: str) -> str:
        if name.startswith("/") or ".." in name.split("/"):
            raise ValueError(f"{name!r} lies outside {self.uri}")
        return posixpath.join(self._store[1], name)

    def _scan(self, subfolder: str, recursive: bool) -> Iterator[FolderEntry]:
        """Yield local entries. Unlike Arrow's listing, this is lazy and accepts non-UTF-8 names."""
        with suppress(FileNotFoundError), os.scandir(
            self._path(subfolder)
        ) as dir_entries:
            for entry in dir_entries:
                # Skip broken symlinks and entries that are removed during the listing.
                if os.path.isfile(entry) or entry.is_dir(follow_symlinks=False):
                    with suppress(FileNotFoundError):
                        name, stat = posixpath.join(subfolder, entry.name), entry.stat()
                        yield FolderEntry(
                            name,
                            stat.st_size,
                            _epoch_nanos_to_utc(stat.st_mtime_ns),
                            entry.is_dir(),
                        )
                        if recursive and entry.is_dir():
                            yield from self._scan(name, recursive)

    def entries(
        self, subfolder: str = "", recursive: bool = False
    ) -> Iterator[FolderEntry]:
        """List the folder or a subfolder in arbitrary order; empty if it does not exist."""
        if self.is_mounted:
            return self._scan(subfolder, recursive)
        root = self._path("")
        selector = fs.FileSelector(
            self._path(subfolder), allow_not_found=True, recursive=recursive
        )
        return (
            FolderEntry(
                info.path[len(root) :],
                info.size,
                _epoch_nanos_to_utc(info.mtime_ns),
                not info.is_file,
            )
            for info in self._files.get_file_info(selector)
        )

    def modified_at(self, name: str) -> datetime | None:
        """Return the modification time as a naive UTC datetime, or None if no such file exists."""
        info = self._files.get_file_info(self._path(name))
        return _epoch_nanos_to_utc(info.mtime_ns) if info.is_file else None

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.get_file_info(self._path(name)).type != fs.FileType.NotFound

    def open(self, name: str) -> pa.NativeFile:
        """Open a file as a raw byte stream, without decompression."""
        return self._files.open_input_stream(self._path(name), compression=None)

    def open_seekable(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._files.open_input_file(self._path(name))

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is mounted locally, so its files can be memory-mapped."""
        return isinstance(self._files, fs.LocalFileSystem)

    def map(self, name: str) -> pa.Buffer:
        """Return the whole file as a buffer: memory-mapped if mounted, otherwise downloaded."""
        with (
            pa.memory_map(self._path(name)) if self.is_mounted else self.open(name)
        ) as file:
            return file.read_buffer()

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Open an output stream that creates or replaces the file only once the write completes.

        Each attempt uses its own hidden temporary file, so retried and speculative tasks are safe.
        """
        path = self._path(name)
        parent = posixpath.dirname(path)
        temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
        self._files.create_dir(parent)
        try:
            with self._files.open_output_stream(temp_path, compression=None) as stream:
                yield stream
            self._files.move(temp_path, path)
        except BaseException:
            with suppress(OSError):
                self._files.delete_file(temp_path)
            raise

    def write(self, name: str, content: bytes) -> None:
        """Write in-memory `content` to a file using `create`."""
        with self.create(name) as stream:
            stream.write(content)

    def copy(self, name: str, target: "Folder", target_name: str) -> None:
        """Copy a file in chunks to `target`, which may be on a different file system."""
        with self.open(name) as source, target.create(target_name) as destination:
            while chunk := source.read(1 << 20):
                destination.write(chunk)

    def move(self, name: str, target: "Folder", target_name: str) -> None:
        """Move a file to `target`, which must be on the same file system."""
        path = target._path(target_name)
        self._files.create_dir(posixpath.dirname(path))
        self._files.move(self._path(name), path)


def resolve_folder(spark: SparkSession, location: str) -> Folder:
    """Resolve `location` to a `Folder` the same way Spark resolves paths."""
    uri = location if "://" in location else hadoop.qualify_location(spark, location)
    # ViewFS mount tables are defined in Spark's Hadoop configuration, which Arrow cannot access.
    return Folder(
        hadoop.resolve_mount(spark, uri) if uri.startswith("viewfs:") else uri
    )
