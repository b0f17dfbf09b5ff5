"""Path utilities backed by the same Hadoop file systems that Spark uses for I/O."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI that resolves identically on every node."""
    file_system, path = get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def resolve_mount(spark: SparkSession, location: str) -> str:
    """Resolve a `viewfs` location to its underlying URI. The location need not exist yet."""
    file_system, path = get_filesystem_and_path(spark, location)
    suffix = ""
    while not file_system.exists(path):
        suffix = f"/{path.getName()}{suffix}"
        path = path.getParent()
    return file_system.resolvePath(path).toString() + suffix


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def get_size_bytes(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of the file or folder at a percent-encoded `uri`."""
    file_system, path = get_filesystem_and_path(spark, unquote(uri))
    return file_system.getContentSummary(path).getLength()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that `location` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", str(location))


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match `pattern`. Use for small listings only."""
    file_system, path = get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )
