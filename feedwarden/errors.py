"""Exceptions that fail a job. Bad rows and files are reported instead and do not stop the job."""

from collections.abc import Sequence


class FeedError(Exception):
    """Base class for all input and output errors raised by this library."""


class MissingColumnsError(FeedError, ValueError):
    """A table is missing required columns."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__(f"required columns are missing: {', '.join(self.missing)}")


class MissingInputError(FeedError, FileNotFoundError):
    """An explicitly requested input is missing, unreadable or empty."""


class PublishError(FeedError):
    """Output is empty, incomplete or does not reconcile with its input."""


class StorageError(FeedError):
    """The storage system failed to serve a file; the file itself may still be valid."""
