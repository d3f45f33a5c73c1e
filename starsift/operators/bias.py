"""Sampling bias checks that warn when reviews may not be representative of all users."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import text_length
from starsift.operators.summaries import filter_not_null
from starsift.schemas import NEGATIVE


class BiasCheck(NamedTuple):
    """A check that warns when ``measure`` is above or below a threshold, per ``fires_above``."""

    measure: str
    fires_above: bool
    threshold: float
    flag: str
    message: str

    def fired(self) -> Column:
        """Return whether the metric is strictly beyond the threshold; false if it is null."""
        value = F.col(self.measure)
        is_breached = (
            value > self.threshold if self.fires_above else value < self.threshold
        )
        return is_breached.eqNullSafe(True)


# Bias checks and their thresholds, in output order.
CHECKS = (
    BiasCheck(
        "one_star_share",
        True,
        0.4,
        "one_star_bias",
        "One-star reviews dominate; angry users may be over-represented.",
    ),
    BiasCheck(
        "negative_share",
        True,
        0.6,
        "negative_bias",
        "Most texts read as negative; content users may not be writing reviews.",
    ),
    BiasCheck(
        "mean_length",
        False,
        50.0,
        "short_text_bias",
        "The texts are very short; keywords and themes rest on little evidence.",
    ),
)


def compute_bias_metrics(
    reviews: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's review count and bias metrics in one streaming-safe aggregation."""
    return (
        filter_not_null(reviews, *group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("reviews"),
            F.avg((F.col("rating") == 1).cast("int")).alias("one_star_share"),
            F.avg((F.col("sentiment_label") == NEGATIVE).cast("int")).alias(
                "negative_share"
            ),
            F.avg(text_length("review_text")).alias("mean_length"),
        )
    )


def evaluate_checks(metrics: DataFrame) -> DataFrame:
    """Return one row per group and check, with the metric value and whether the check fired."""
    return metrics.select("*", F.inline(_check_results())).drop(
        *(c.measure for c in CHECKS)
    )


def get_bias_warnings(metrics: DataFrame) -> DataFrame:
    """Return the ``evaluate_checks`` rows that fired, numbered per group in ``line_no``."""
    fired = F.filter(_check_results(), lambda result: result["fired"])
    numbered = F.transform(
        fired, lambda result, index: result.withField("line_no", index + 1)
    )
    return metrics.select("*", F.inline(numbered)).drop(*(c.measure for c in CHECKS))


def with_flags(metrics: DataFrame) -> DataFrame:
    """Add one boolean column per check."""
    return metrics.withColumns({check.flag: check.fired() for check in CHECKS})


def _check_results() -> Column:
    results = (
        F.struct(
            F.lit(check.measure).alias("check_name"),
            F.col(check.measure).alias("measured"),
            F.lit(check.threshold).alias("threshold"),
            check.fired().alias("fired"),
            F.lit(check.message).alias("message"),
        )
        for check in CHECKS
    )
    return F.array(*results)
