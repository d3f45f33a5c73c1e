"""Aggregations for the box plot, bar chart and line chart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.joins import join_lookup
from starsift.operators.quantiles import exact_quantiles
from starsift.operators.skew import coalesce_for_sketch
from starsift.operators.summaries import SUMMARY_KEY, filter_not_null
from starsift.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Maximum whisker length, as a multiple of the interquartile range (IQR).
WHISKER_IQR_FACTOR = 1.5

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def compute_box_plot_stats(scored: DataFrame) -> DataFrame:
    """Compute exact sentiment quartiles, whiskers and outlier counts per app."""
    scores = filter_not_null(scored, "app_name", "sentiment_score").select(
        "app_name", "sentiment_score"
    )
    quartiles = materialize(
        exact_quantiles(scores, "app_name", "sentiment_score", QUARTILES)
    )
    score = F.col("sentiment_score")
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_offset = WHISKER_IQR_FACTOR * (q3 - q1)
    inlier_score = F.when(score.between(q1 - fence_offset, q3 + fence_offset), score)
    return (
        join_lookup(scores, quartiles, "app_name")
        .groupBy("app_name", *QUARTILES)
        .agg(
            F.count("*").alias("scored"),
            F.least(F.min(inlier_score), q1).alias("whisker_low"),
            F.greatest(F.max(inlier_score), q3).alias("whisker_high"),
            F.count_if(inlier_score.isNull()).alias("outliers"),
        )
        .select(
            "app_name", "scored", "whisker_low", *QUARTILES, "whisker_high", "outliers"
        )
    )


def estimate_quartiles(scored: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute each app's sentiment range and approximate quartiles in a single pass."""
    score = F.col("sentiment_score")
    estimates = F.percentile_approx(
        score, list(QUARTILES.values()), round(1 / rank_error)
    )
    return (
        coalesce_for_sketch(filter_not_null(scored, "app_name", "sentiment_score"))
        .groupBy("app_name")
        .agg(
            F.count("*").alias("scored"),
            F.min(score).alias("min_sentiment"),
            *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max(score).alias("max_sentiment"),
        )
    )


def rating_bars(reviews: DataFrame) -> DataFrame:
    """Compute review count and share per app and observed rating, zero-filling missing pairs."""
    counts = (
        filter_not_null(reviews, *SUMMARY_KEY)
        .groupBy(*SUMMARY_KEY)
        .agg(F.count("*").alias("reviews"))
    )
    # Referencing the count column lets the subquery reuse the shuffle instead of rescanning.
    distinct_ratings = counts.where("reviews > 0").agg(F.collect_set("rating")).scalar()
    per_app = counts.groupBy("app_name").agg(
        F.map_from_entries(F.collect_list(F.struct("rating", "reviews"))).alias("bars"),
        F.sum("reviews").alias("app_reviews"),
    )
    count = F.coalesce(F.col("bars")[F.col("rating")], F.lit(0))
    return (
        per_app.withColumn("scale", distinct_ratings)
        .withColumn("rating", F.explode_outer("scale"))
        .select(
            *SUMMARY_KEY,
            count.alias("reviews"),
            (count / F.col("app_reviews")).alias("share"),
        )
    )


def compute_trend_line(scored: DataFrame) -> DataFrame:
    """Compute mean sentiment per app and rating, with a 95% CI based on the standard error."""
    mean = F.avg("sentiment_score")
    margin = Z_95 * F.stddev_samp("sentiment_score") / F.sqrt(F.count("*"))
    return (
        filter_not_null(scored, *SUMMARY_KEY, "sentiment_score")
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.count("*").alias("scored"),
            mean.alias("mean_sentiment"),
            (mean - margin).alias("band_low"),
            (mean + margin).alias("band_high"),
        )
    )
