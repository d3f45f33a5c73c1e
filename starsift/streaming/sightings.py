"""Streaming deduplication: find the first occurrence of each key, however late duplicates arrive.

``dropDuplicates`` keeps an arbitrary row of a batch and shuffles all duplicates of a key to one
task. Here the state store only holds a count per key, which is partially aggregated before the
shuffle. A key is new if all of its occurrences are in the current batch. The cost of a batch is
therefore independent of earlier batches, and the state is one number per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OCCURRENCE_COUNT = "_sightings"


def with_occurrence_counts(
    stream: DataFrame, keys: Sequence[str], known_keys: DataFrame | None = None
) -> DataFrame:
    """Union the stream with one occurrence-count row per duplicated key, for use in update mode.

    Keys in the ``known_keys`` stream add to the counts but are not emitted as input rows.
    """
    occurrences = (
        stream if known_keys is None else stream.select(*keys).unionByName(known_keys)
    )
    counts = occurrences.groupBy(*keys).agg(F.count("*").alias(_OCCURRENCE_COUNT))
    return stream.unionByName(
        counts.where(F.col(_OCCURRENCE_COUNT) > 1), allowMissingColumns=True
    )


def get_input_rows(batch: DataFrame) -> DataFrame:
    """Return the original input rows of a ``with_occurrence_counts`` batch."""
    return batch.where(F.isnull(_OCCURRENCE_COUNT)).drop(_OCCURRENCE_COUNT)


def get_first_occurrences(
    batch: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the lowest-``order_by`` row per new key in a ``with_occurrence_counts`` batch."""
    columns = batch.drop(_OCCURRENCE_COUNT).columns
    payload = F.struct(*(name for name in columns if name not in keys))
    return (
        batch.groupBy(*keys)
        .agg(
            F.min_by(payload, order_by).alias("_first"),
            F.count_if(F.isnull(_OCCURRENCE_COUNT)).alias("_in_batch"),
            F.coalesce(F.max(_OCCURRENCE_COUNT), F.lit(1)).alias(_OCCURRENCE_COUNT),
        )
        .where(F.col("_in_batch") == F.col(_OCCURRENCE_COUNT))
        .select(*keys, "_first.*")
        .select(*columns)
    )
