"""Moves picked files from the landing folder to the archive under unique names."""

import errno
import hashlib
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from feedwarden.functions.paths import MAX_NAME_BYTES
from feedwarden.functions.times import TIMESTAMP_FORMAT, time_literal, utc_now
from feedwarden.operators.file_tasks import map_files
from feedwarden.sources.folder import Folder
from feedwarden.sources.landing import (
    CONTENT_SCHEMA,
    read_content,
    build_missing_content,
)


def _build_timestamped_name(file: dict, sequence_no: int) -> str:
    """Build `{stem}_{UTC timestamp}[_n]{extension}`; truncate an overlong stem and add its hash."""
    stem, dot, extension = file["file_path"].rpartition(".")
    suffix = f"_{file['picked_at']:{TIMESTAMP_FORMAT}}{f'_{sequence_no}' if sequence_no else ''}{dot}{extension}"
    if len(f"{stem}{suffix}".encode()) > MAX_NAME_BYTES:
        suffix = f"~{hashlib.sha256(stem.encode()).hexdigest()[:32]}{suffix}"
        stem = stem.encode()[: MAX_NAME_BYTES - len(suffix.encode())].decode(
            errors="ignore"
        )
    return stem + suffix


def _find_available_name(archive: Folder, file: dict) -> dict:
    if file["problem"]:
        return {}
    # Versions of the same path use disjoint sequence numbers, so concurrent naming cannot collide.
    sequence_numbers = count(file.get("edition_no", 1) - 1, file.get("editions", 1))
    candidates = (
        _build_timestamped_name(file, sequence_no) for sequence_no in sequence_numbers
    )
    return {
        "archived_name": next(name for name in candidates if not archive.exists(name))
    }


def _transfer_file(landing: Folder, archive: Folder, file: dict) -> str | None:
    """Archive one file, returning a problem code if it cannot be archived."""
    name = file["file_path"]
    if file.get("file_bytes") is not None:
        archive.write(file["archived_name"], file["file_bytes"])
    elif landing.modified_at(name) != file["modified_at"]:
        return "vanished"
    else:
        try:
            landing.move(name, archive, file["archived_name"])
        except OSError as error:
            if not landing.exists(name):
                return None
            # Unlike an unwritable folder, EPERM affects only this file.
            if error.errno != errno.EPERM:
                raise
            return "unmovable"
    return None


def _archive_and_read_file(
    landing: Folder, archive: Folder, max_bytes: int, file: dict
) -> dict:
    """Archive a file and read its content from the archive.

    If it is already archived, a landing file with the same name is a new delivery and is not moved.
    """
    problem = file["problem"]
    name = file["archived_name"]
    if not problem and not archive.exists(name):
        problem = _transfer_file(landing, archive, file)
    if problem and not (name and archive.exists(name)):
        return build_missing_content(problem) | {"archived_name": None}
    return read_content(archive, name, max_bytes)


@dataclass(frozen=True)
class Archive:
    """Archives files from `landing` to `folder`, which must be on the same store.

    Naming and moving are separate steps. A job that persists the names between them can safely
    retry the move after any failure.
    """

    landing: Folder
    folder: Folder

    def choose_names(self, files: DataFrame) -> DataFrame:
        """Add `picked_at`, and an unused `archived_name` for each file that has no `problem`.

        If a path can appear more than once, `editions` must hold its version count and
        `edition_no` the 1-based version number.
        """
        picked = files.withColumn("picked_at", time_literal(utc_now()))
        find_name = partial(_find_available_name, self.folder)
        return map_files(
            picked, ["file_path", "modified_at"], find_name, "archived_name string"
        )

    def take(self, named_files: DataFrame, max_bytes: int) -> DataFrame:
        """Archive the files and read them back, adding `archived_source_file` and their content.

        A file modified since it was listed is marked 'vanished' and left for a later run. A row
        that already has `file_bytes` is archived by writing those bytes.
        """
        archive_and_read = partial(
            _archive_and_read_file, self.landing, self.folder, max_bytes
        )
        archived = map_files(
            named_files, ["archived_name"], archive_and_read, CONTENT_SCHEMA
        )
        archived_uri = concat(lit(f"{self.folder.uri}/"), "archived_name")
        return archived.withColumn("archived_source_file", archived_uri)
