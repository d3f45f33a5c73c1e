"""Bootstrap 95% confidence intervals of mean sentiment for the line chart."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.joins import join_lookup
from starsift.operators.skew import get_shuffle_partitions
from starsift.operators.summaries import SUMMARY_KEY, filter_not_null
from starsift.scratch import materialize

RESAMPLES = 1000
SEED = 42

_CI_QUANTILES = [0.025, 0.975]
_BLOCK_SIZE = 2000


def bootstrap_trend_line(
    scored: DataFrame,
    row_key: str = "row_id",
    resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute mean sentiment per app and rating, with a 95% percentile bootstrap interval.

    Every group is resampled in blocks of bounded size. ``row_key`` must be unique; together with
    ``seed`` it makes the sampling deterministic regardless of partitioning.
    """
    score = F.col("sentiment_score")
    scores = filter_not_null(scored, *SUMMARY_KEY, "sentiment_score")
    stats = materialize(
        scores.groupBy(*SUMMARY_KEY).agg(
            F.count("*").alias("scored"),
            F.avg(score).alias("mean_sentiment"),
            F.min(score).alias("lowest"),
            F.max(score).alias("highest"),
        )
    )
    with_counts = join_lookup(scores, stats.select(*SUMMARY_KEY, "scored"), SUMMARY_KEY)

    def get_ci_bound(index: int) -> Column:
        # Clamp to the observed range: floating-point error can push a mean of identical scores
        # just outside it.
        bound = F.least(F.greatest(F.col("band")[index], "lowest"), "highest")
        return F.when(F.col("scored") > 1, bound)

    return stats.join(
        _bootstrap_intervals(with_counts, row_key, resamples, seed), list(SUMMARY_KEY)
    ).select(
        *SUMMARY_KEY,
        "scored",
        "mean_sentiment",
        get_ci_bound(0).alias("band_low"),
        get_ci_bound(1).alias("band_high"),
    )


def _bootstrap_intervals(
    scores: DataFrame, row_key: str, resamples: int, seed: int
) -> DataFrame:
    """Compute each group's interval by resampling bounded hash blocks and combining their sums."""
    block_id = F.pmod(F.xxhash64(row_key), F.ceil(F.col("scored") / _BLOCK_SIZE))
    blocks = scores.groupBy(
        *SUMMARY_KEY,
        "scored",
        F.xxhash64(F.lit(seed), *SUMMARY_KEY, block_id).alias("seed"),
    ).agg(F.sort_array(F.collect_list("sentiment_score")).alias("values"))
    return (
        blocks.repartition(get_shuffle_partitions(scores), "seed")
        .mapInPandas(partial(_compute_resample_sums, resamples), blocks.schema)
        .select(
            *SUMMARY_KEY,
            "scored",
            F.posexplode("values").alias("resample", "block_sum"),
        )
        .groupBy(*SUMMARY_KEY, "resample")
        .agg(F.sum(F.col("block_sum") / F.col("scored")).alias("mean"))
        .groupBy(*SUMMARY_KEY)
        .agg(F.percentile("mean", _CI_QUANTILES).alias("band"))
    )


def _compute_resample_sums(
    resamples: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    def resample_and_sum(values: np.ndarray, seed: int) -> np.ndarray:
        rng = np.random.default_rng(abs(seed))
        return rng.choice(values, (resamples, len(values))).sum(axis=1)

    for batch in batches:
        yield batch.assign(
            values=list(map(resample_and_sum, batch["values"], batch["seed"]))
        )
