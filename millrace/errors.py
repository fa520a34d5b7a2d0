"""Exceptions that abort a job. None of them leaves a partially committed table version."""

from pyspark.sql import DataFrame


class MillraceError(Exception):
    """Base class for all millrace errors."""


class VersionNotAvailable(MillraceError):
    """The requested version was never committed or has expired."""


class CommitConflict(MillraceError):
    """Another writer committed first, or the input changed while it was being written."""


class IncompatibleSchema(MillraceError):
    """The incoming schema would break existing readers of the table."""


class NullKeys(MillraceError):
    """A merge source has rows with null key columns, which would be reinserted on every replay."""


class AmbiguousSource(MillraceError):
    """A merge source has conflicting rows for a key and no ordering to resolve them; `keys` holds all such keys."""

    def __init__(self, message: str, keys: DataFrame):
        super().__init__(message)
        self.keys = keys


class CheckFailed(MillraceError):
    """A pre-load or post-load data quality check failed."""
