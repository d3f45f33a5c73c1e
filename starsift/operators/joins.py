"""Skew-resistant joins that choose their strategy from measured row counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.skew import has_hot_key

# Assumes narrow rows of a few names and numbers, totalling tens of megabytes at most.
MAX_BROADCAST_ROWS = 100_000

# Each hash is 8 bytes, which comes to tens of megabytes as a hash table.
MAX_BROADCAST_HASHES = 1_000_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Return whether ``df`` has at most ``max_rows`` rows, stopping the scan once it finds more."""
    return not df.select(F.lit(1)).offset(max_rows).take(1)


def has_rows(df: DataFrame) -> bool:
    """Return whether ``df`` is non-empty.

    Unlike ``isEmpty``, which starts a task for every partition, this stops at the first row.
    """
    return not is_small(df, 0)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row, or a small fixed number, per join key.

    ``how`` is inner, left, left_semi or left_anti. A lookup table of up to ``max_rows`` rows is
    broadcast. Otherwise only the lookup rows for the hot keys of ``df`` are broadcast, and the
    remaining keys use a shuffle join.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_small(lookup, max_rows):
        return df.join(F.broadcast(lookup), join_keys, how)
    is_hot = has_hot_key(df, join_keys)
    hot_joined = df.where(is_hot).join(
        F.broadcast(lookup.where(is_hot)), join_keys, how
    )
    return hot_joined.unionByName(df.where(~is_hot).join(lookup, join_keys, how))


def split_by_affected_keys(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    max_rows: int = MAX_BROADCAST_HASHES,
    size: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing`` into rows that may share a key with ``incoming`` and rows that cannot.

    This avoids shuffling a whole large table to merge a small batch into it. If ``incoming`` has
    more than ``max_rows`` rows, all existing rows are treated as affected. Null keys compare as
    equal. Pass the incoming row count as ``size`` if it is already known.
    """
    if not (is_small(incoming, max_rows) if size is None else size <= max_rows):
        return existing, existing.limit(0)
    hashes = F.broadcast(incoming.select(F.xxhash64(*keys).alias("_arrived")))
    may_match = F.xxhash64(*keys) == F.col("_arrived")
    return existing.join(hashes, may_match, "semi"), existing.join(
        hashes, may_match, "anti"
    )
