"""Read a landing folder as a DataFrame with one row per file.

Spark's file sources are unsuitable for a landing folder. They skip empty files, which must be
reported; they ignore files redelivered under the same name; and they cannot defer a file that is
still being written.
"""

import errno
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit, sha2

from feedwarden.operators.file_tasks import map_files
from feedwarden.sources.folder import Folder, resolve_folder
from feedwarden.sources.listing import list_files

# Larger files are rejected, which also bounds memory usage per task.
MAX_FILE_BYTES = 50 * 1024 * 1024

# A file modified more recently than this may still be being written.
MIN_AGE_SECONDS = 15

CONTENT_SCHEMA = "size_bytes bigint, sha256 string, file_bytes binary, problem string"

# Non-retryable errors that affect a single file. Any other error fails the task.
_FILE_ERRORS = (
    errno.EACCES,
    errno.EPERM,
    errno.ELOOP,
    errno.EISDIR,
    errno.ENAMETOOLONG,
)


def add_content_metadata(files: DataFrame) -> DataFrame:
    """Add the remaining `CONTENT_SCHEMA` columns to a DataFrame that has `file_bytes`."""
    return files.withColumns(
        {
            "size_bytes": length("file_bytes").cast("long"),
            "sha256": sha2("file_bytes", 256),
            "problem": lit(None).cast("string"),
        }
    )


def build_missing_content(problem: str) -> dict:
    """Build a `CONTENT_SCHEMA` record for a file whose content is unavailable."""
    return {"size_bytes": None, "sha256": None, "file_bytes": None, "problem": problem}


def read_content(folder: Folder, name: str, max_bytes: int = MAX_FILE_BYTES) -> dict:
    """Return a file's size and SHA-256 checksum, plus its content if within `max_bytes`.

    If the file is missing or cannot be read, `problem` is set to 'vanished' or 'unreadable'.
    """
    digest, size, chunks = hashlib.sha256(), 0, []
    try:
        with folder.open(name) as stream:
            while chunk := stream.read(1 << 16):
                digest.update(chunk)
                size += len(chunk)
                if size <= max_bytes:
                    chunks.append(chunk)
    except FileNotFoundError:
        return build_missing_content("vanished")
    except OSError as error:
        if error.errno not in _FILE_ERRORS or not folder.exists(name):
            raise
        return build_missing_content("unreadable")
    content = b"".join(chunks) if size <= max_bytes else None
    return {"size_bytes": size, "sha256": digest.hexdigest(), "file_bytes": content}


def read_listed_files(
    listing: DataFrame, folder: Folder, max_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Add `CONTENT_SCHEMA` columns to a `list_files` result, dropping files removed since then."""

    def read_file(file: dict) -> dict:
        return (
            {}
            if file["problem"]
            else read_content(folder, file["file_path"], max_bytes)
        )

    files = map_files(listing, ["file_path"], read_file, CONTENT_SCHEMA)
    return files.where("problem IS DISTINCT FROM 'vanished'")


def read_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    max_bytes: int = MAX_FILE_BYTES,
    recursive: bool = False,
) -> DataFrame:
    """Return one row per file with `file_path`, `modified_at` and the `CONTENT_SCHEMA` columns."""
    folder = resolve_folder(spark, landing_dir)
    return read_listed_files(list_files(spark, folder, recursive), folder, max_bytes)
