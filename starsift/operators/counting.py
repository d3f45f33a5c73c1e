"""Frequency counts for the elements of array columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_items(
    df: DataFrame, items: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each ``item`` and the ``rows`` containing it, per group.

    In a sorted array, exactly one occurrence of each item differs from the next element. Counting
    those avoids a row ID and a distinct count, so only partial aggregates are shuffled.
    """
    sorted_items = F.col("ordered")
    adjacent_pairs = F.arrays_zip(
        sorted_items, F.slice(sorted_items, 2, F.size(sorted_items))
    )
    return (
        df.select(*group_cols, F.sort_array(items).alias("ordered"))
        .select(*group_cols, F.inline(adjacent_pairs).alias("item", "next_item"))
        .groupBy(*group_cols, "item")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(~F.equal_null("item", "next_item")).alias("rows"),
        )
    )
