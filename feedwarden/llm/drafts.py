"""Commit files written directly by tasks only if Spark accepted the task attempt.

A killed or speculative attempt can mistake partial input for complete and write a truncated file.
Each attempt therefore writes to a unique hidden temp file and reports its name in the result.
"""

import uuid

from pyspark.sql import DataFrame

from feedwarden.llm.frames import materialize_with_cleanup
from feedwarden.operators.file_tasks import map_files
from feedwarden.sources.folder import Folder


def make_temp_name() -> str:
    """Return a unique hidden file name for a task attempt."""
    return f".attempt-{uuid.uuid4().hex}"


def commit_temp_files(temp_files_df: DataFrame, folder: Folder) -> DataFrame:
    """Rename each temp file (`draft`) to its final `name` and return the final names.

    `temp_files_df` must already be materialized.
    """

    def rename(file: dict) -> dict:
        if folder.exists(file["draft"]) or not folder.exists(file["name"]):
            folder.move(file["draft"], folder, file["name"])
        return {}

    files_df = temp_files_df.select("draft", "name")
    return materialize_with_cleanup(
        map_files(files_df, ["name"], rename, "name string").drop("draft")
    )
