"""Prefix sums over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starsift.operators.joins import join_lookup
from starsift.scratch import materialize


def with_exclusive_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Set ``output_col`` to the sum of ``value`` over the preceding rows in the same group.

    Rows are range-partitioned evenly regardless of group size. Each partition is summed separately,
    and only the partition totals are combined. Null keys form their own group. With an integer or
    decimal ``value`` and no ties in ``order_by``, the result is independent of partition boundaries.
    """
    partitioned = df.repartitionByRange(*by, *order_by)
    # Range boundaries are sampled, so materialize to give both downstream plans the same ranges.
    with_range_ids = materialize(
        partitioned.withColumn(
            "_range", F.struct(*by, F.spark_partition_id().alias("_number"))
        )
    )
    group_window = Window.partitionBy(*(f"_range.{key}" for key in by)).orderBy(
        "_range._number"
    )
    range_offsets = (
        with_range_ids.groupBy("_range")
        .agg(F.sum(value).alias("_total"))
        .select("_range", _sum_preceding(F.col("_total"), group_window).alias("_base"))
    )
    total = F.col("_base") + _sum_preceding(
        value, Window.partitionBy("_range").orderBy(*order_by)
    )
    return (
        join_lookup(with_range_ids, range_offsets, "_range")
        .withColumn(output_col, total)
        .drop("_range", "_base")
    )


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
