"""Exception types that callers may want to handle separately."""

from collections.abc import Iterable


class CartloadError(Exception):
    """Base class for all cartload exceptions."""


class UnknownDatasetError(CartloadError, ValueError):
    """The name does not match any declared dataset."""


class SchemaMismatchError(CartloadError, ValueError):
    """The data does not match the schema. ``columns`` lists all missing or incompatible columns."""

    def __init__(self, message: str, columns: Iterable[str] = ()):
        super().__init__(message)
        self.columns = sorted(columns)


class MissingColumnsError(SchemaMismatchError):
    """The data is missing a declared column."""


class DuplicateKeyError(CartloadError, ValueError):
    """A batch contains a duplicate key, so the row to store is ambiguous."""


class UnreadableFileError(CartloadError, ValueError):
    """A file cannot be parsed in its format. Unlike a storage error, this is not retryable."""


class CorruptFilesError(CartloadError):
    """Files cannot be parsed or are missing a declared column."""


class MissingTableError(CartloadError):
    """A table has never been fully written."""


class MissingParentError(MissingTableError):
    """A parent table required for validation has not been loaded yet."""


class IncompleteCommitError(CartloadError):
    """A table has an incomplete commit, so a read would return a mix of old and new rows."""


class ConcurrentWriteError(CartloadError):
    """Another writer modified the table first. Nothing was stored, and the write can be retried."""


class StageFailedError(CartloadError):
    """A stage of a full load failed. ``stage`` is its name and ``__cause__`` the original error."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage!r} failed: {cause}")
        self.stage = stage
