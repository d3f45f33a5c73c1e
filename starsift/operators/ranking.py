"""Deduplication and top-N per group, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.joins import MAX_BROADCAST_HASHES, split_by_affected_keys
from starsift.operators.skew import get_default_parallelism

# Maximum rows of a group, per wave of input tasks, that may be shuffled to a single task.
_MAX_SINGLE_STAGE_ROWS = 100_000
_SALT_BUCKETS = 256


def deduplicate_by_arrival(
    df: DataFrame, keys: Sequence[str], arrival: str
) -> DataFrame:
    """Keep the row with the lowest ``arrival`` per key, adding the key's row count as ``copies``.

    Null keys form one group. Partial aggregation reduces a hot key to one row per task before
    the shuffle.
    """
    non_keys = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(
            F.min_by(F.struct(*non_keys), arrival).alias("_first"),
            F.count("*").alias("copies"),
        )
        .select(*keys, "_first.*", "copies")
        .select(*df.columns, "copies")
    )


def deduplicate_new_rows(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    arrival: str,
    max_broadcast: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return the row with the lowest ``arrival`` for each key not already in ``existing``.

    One aggregation performs both deduplication and a null-safe anti join. With at most
    ``max_broadcast`` incoming rows, existing keys that cannot match are filtered out at the scan.
    """
    affected_keys, _ = split_by_affected_keys(
        existing.select(*keys), incoming, keys, max_broadcast
    )
    existing_keys = affected_keys.withColumn("_known", F.lit(True))
    non_keys = [name for name in incoming.columns if name not in keys]
    return (
        incoming.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.min_by(F.struct(*non_keys), arrival).alias("_first"),
            F.max("_known").alias("_known"),
        )
        .where(F.col("_known").isNull())
        .select(*keys, "_first.*")
        .select(*incoming.columns)
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per group by a total ``order``, numbered from 1 in ``rank_col``.

    Each task limits its rows to ``n`` per group before the shuffle. If Spark skips that
    optimization, or it leaves too many rows for one task per group, rows are first ranked within a
    fixed number of salt buckets per group. Any overall top-``n`` row is also in its bucket's top.
    """
    if n < 0:
        raise ValueError("The number of rows to keep cannot be negative")

    def keep_top_n(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return candidates.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)

    conf = df.sparkSession.conf
    group_limit_threshold = int(
        conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not group_cols:
        df = df.orderBy(*order).limit(n)
    elif (
        n > group_limit_threshold
        or n * get_default_parallelism(df) > _MAX_SINGLE_STAGE_ROWS
    ):
        salted = df.withColumn("_lane", F.spark_partition_id() % _SALT_BUCKETS)
        df = keep_top_n(salted, [*group_cols, "_lane"]).drop("_lane", rank_col)
    return keep_top_n(df, group_cols)


def deduplicate_by_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to ``order``, which must be a total ordering."""
    return top_n_per_group(df, keys, order, 1, "_rank").drop("_rank")
