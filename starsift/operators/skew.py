"""Skew mitigation: parallelism tuning, hot key detection and balanced range bucketing.

These helpers rely on estimates, which affect how work is distributed but never the results.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_SPLITS = 1000
_COUNTERS_PER_SPLIT = 16
_MAX_SKETCH_TASKS = 2000
_SALT_BUCKETS = 1024


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def splits_per_core(scan: DataFrame) -> float:
    """Return the number of input splits per core, i.e. the task waves needed to read a scan."""
    return scan.rdd.getNumPartitions() / get_default_parallelism(scan)


def ensure_min_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan only if it has fewer splits than the cluster has cores.

    Text processing costs far more per byte than reading, so a small input is worth a shuffle.
    """
    return (
        scan.repartition(get_default_parallelism(scan))
        if splits_per_core(scan) < 1
        else scan
    )


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Cap the number of partitions regardless of input size, without a shuffle.

    Every task emits a full sketch, and one task has to merge all the sketches of a group. This
    suits scans of a few narrow columns; costlier work should merge using ``sketch_merge_salt``.
    """
    return df.coalesce(max(get_default_parallelism(df), _MAX_SKETCH_TASKS))


def sketch_merge_salt() -> Column:
    """Return a salt to add to the grouping key so per-task sketches merge in two stages."""
    return (F.spark_partition_id() % _SALT_BUCKETS).alias("lane")


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching up to 1,000 keys that would each fill half a shuffle partition.

    Hot keys are detected in one pass over the key columns with a fixed-size sketch. If there are
    none, the predicate is a constant and Spark prunes the branch of the plan that it guards.
    """
    return profile_keys(df, keys)[0]


def profile_keys(df: DataFrame, keys: Sequence[str], *aggs: Column) -> tuple:
    """Compute the ``has_hot_key`` predicate, the row count and ``aggs`` in a single pass."""
    key_hash = F.xxhash64(*keys)
    hot_keys, num_rows, *agg_values = _count_hot_keys(df, key_hash, *aggs)
    return key_hash.isin(*hot_keys) if hot_keys else F.lit(False), num_rows, *agg_values


def salt_buckets_for_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return each key's salt bucket count: one per half shuffle partition if hot, otherwise 1."""
    key_hash = F.xxhash64(*keys)
    target_splits = 2 * get_shuffle_partitions(df)
    hot_keys, num_rows = _count_hot_keys(df, key_hash)
    if not hot_keys:
        return F.lit(1)
    buckets = [
        math.ceil(target_splits * count / num_rows) for count in hot_keys.values()
    ]
    return F.coalesce(
        F.map_from_arrays(F.lit(list(hot_keys)), F.lit(buckets))[key_hash], F.lit(1)
    )


def compute_range_bounds(df: DataFrame, column: str, num_ranges: int) -> list[float]:
    """Return sorted bounds that split a numeric column into up to ``num_ranges`` balanced parts."""
    fractions = [i / num_ranges for i in range(1, num_ranges)]
    if not fractions:
        return []
    bounds = coalesce_for_sketch(df).approxQuantile(
        column, fractions, relativeError=0.1 / num_ranges
    )
    return sorted(set(bounds))


def with_range_bucket(df: DataFrame, column: str) -> DataFrame:
    """Add ``slice``, a bucket index non-decreasing in ``column``; equal values share a bucket."""
    bounds = compute_range_bounds(df, column, _get_target_splits(df)) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol=column, outputCol="slice"
    )
    return bucketizer.transform(df).withColumn("slice", F.col("slice").cast("int"))


def _count_hot_keys(df: DataFrame, key_hash: Column, *aggs: Column) -> tuple:
    """Return estimated row counts per hot ``key_hash``, the total row count and ``aggs`` values."""
    num_splits = _get_target_splits(df)
    num_counters = num_splits * _COUNTERS_PER_SPLIT
    sketch = F.call_function(
        "approx_top_k", key_hash, F.lit(num_splits), F.lit(num_counters)
    )
    top_k, num_rows, *values = (
        coalesce_for_sketch(df).agg(sketch, F.count("*"), *aggs).first()
    )
    return (
        {key: count for key, count in top_k if count * num_splits > num_rows},
        num_rows,
        *values,
    )


def _get_target_splits(df: DataFrame) -> int:
    """Return the target number of evenly sized splits."""
    return min(2 * get_shuffle_partitions(df), _MAX_SPLITS)
