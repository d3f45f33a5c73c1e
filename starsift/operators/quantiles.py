"""Exact quantiles for groups of any size."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.joins import join_lookup
from starsift.operators.skew import with_range_bucket
from starsift.scratch import materialize


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with a column per quantile, using linear interpolation.

    Groups and values must not be null. Spark's ``percentile`` holds a whole group in one task's
    memory. This instead counts values per range bucket to find the few buckets that contain the
    target ranks, then shuffles and sorts only those.
    """
    positions = {
        name: (F.col("size") - 1) * fraction for name, fraction in quantiles.items()
    }
    bucketed = with_range_bucket(df.select(group_col, value_col), value_col)

    group_window = Window.partitionBy(group_col)
    buckets = (
        bucketed.groupBy(group_col, "slice")
        .count()
        .withColumn("size", F.sum("count").over(group_window))
        .withColumn("end", F.sum("count").over(group_window.orderBy("slice")))
        .withColumn("start", F.col("end") - F.col("count"))
    )
    has_rank = (
        (F.ceil(position) >= F.col("start")) & (F.floor(position) < F.col("end"))
        for position in positions.values()
    )
    target_buckets = materialize(
        buckets.where(reduce(operator.or_, has_rank)).drop("count", "end")
    )

    def value_at(rank: Column) -> Column:
        return F.min(F.when(rank < F.col("end"), F.col(value_col)))

    def interpolate(position: Column) -> Column:
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    bucket_window = Window.partitionBy(group_col, "slice").orderBy(value_col)
    return (
        join_lookup(bucketed, target_buckets, [group_col, "slice"])
        .groupBy(group_col, "slice", "size", "start", value_col)
        .count()
        .withColumn("end", F.col("start") + F.sum("count").over(bucket_window))
        .groupBy(group_col, "size")
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
        .drop("size")
    )
