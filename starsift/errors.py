"""User-facing exceptions for problems with a job's input or output."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """The input cannot be processed: a column is missing, or no valid rows remain."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first; none of this transaction's changes became visible."""


class NotSettledError(RuntimeError):
    """Clustering did not converge within the iteration limit, so there is no result."""


def require_columns(df: DataFrame, columns: Iterable[str], operation: str) -> None:
    """Fail fast with ``InputError`` if ``df`` is missing a column required by ``operation``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InputError(
            f"{operation} needs the missing column(s) {', '.join(missing)}"
        )
