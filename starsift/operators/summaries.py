"""Sentiment and star ratings summarized by app, rating and month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.text import text_length
from starsift.functions.times import month_start
from starsift.operators.ranking import deduplicate_by_arrival
from starsift.schemas import NEGATIVE, POSITIVE

SUMMARY_KEY = ("app_name", "rating")

# Round means before ranking so that floating-point summation order does not break ties.
_RANKING_DECIMALS = 9


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this can be pushed down."""
    for name in columns:
        df = df.where(F.col(name).isNotNull())
    return df


def percent_positive() -> Column:
    """Return the percentage of POSITIVE rows in a group, counting unlabelled rows in the total."""
    return 100.0 * F.count_if(F.col("sentiment_label") == POSITIVE) / F.count("*")


def valid_rating() -> Column:
    """Return the rating if it is 1 to 5, else null; 0 means unknown and must not lower a mean."""
    return F.when(F.col("rating").between(1, 5), F.col("rating"))


def sentiment_summary(scored: DataFrame) -> DataFrame:
    """Compute sentiment count, mean, stddev, min, max and percent positive per app and rating."""
    return summarize_moments(sentiment_moments(scored))


def sentiment_moments(scored: DataFrame) -> DataFrame:
    """Compute partial sentiment aggregates that can be merged with those of later reviews."""
    score = F.col("sentiment_score")
    return (
        filter_not_null(scored, *SUMMARY_KEY)
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(F.col("sentiment_label") == POSITIVE).alias("positives"),
            F.count(score).alias("review_count"),
            F.avg(score).alias("mean_sentiment"),
            (F.var_pop(score) * F.count(score)).alias("squared_deviations"),
            F.min(score).alias("min_sentiment"),
            F.max(score).alias("max_sentiment"),
        )
    )


def combine_moments(partial_moments: DataFrame) -> DataFrame:
    """Merge the ``sentiment_moments`` of a few disjoint sets of reviews."""
    count = F.col("review_count")
    mean = F.col("mean_sentiment")
    window = Window.partitionBy(*SUMMARY_KEY)
    pooled_mean = F.try_divide(
        F.sum(count * mean).over(window), F.sum(count).over(window)
    )
    squared_deviations = (
        F.col("squared_deviations") + count * (mean - F.col("joint_mean")) ** 2
    )
    return (
        partial_moments.withColumn("joint_mean", pooled_mean)
        .groupBy(*SUMMARY_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("reviews", "positives", "review_count")
            ),
            F.max("joint_mean").alias("mean_sentiment"),
            F.sum(squared_deviations).alias("squared_deviations"),
            F.min("min_sentiment").alias("min_sentiment"),
            F.max("max_sentiment").alias("max_sentiment"),
        )
    )


def summarize_moments(moments: DataFrame) -> DataFrame:
    """Build the final sentiment summary from ``sentiment_moments``."""
    variance = F.try_divide("squared_deviations", F.col("review_count") - 1)
    return moments.select(
        *SUMMARY_KEY,
        "review_count",
        "mean_sentiment",
        F.sqrt(variance).alias("std_sentiment"),
        "min_sentiment",
        "max_sentiment",
        (100.0 * F.col("positives") / F.col("reviews")).alias("percent_positive"),
    )


def mean_sentiment_per_app(scored: DataFrame) -> DataFrame:
    """Return each app's review count, scored review count and mean sentiment score."""
    return (
        filter_not_null(scored, "app_name")
        .groupBy("app_name")
        .agg(
            F.count("*").alias("reviews"),
            F.count("sentiment_score").alias("scored"),
            F.avg("sentiment_score").alias("mean_sentiment"),
        )
    )


def rank_apps(scored: DataFrame) -> DataFrame:
    """Rank apps by mean sentiment; apps without scores get a null rank.

    The unpartitioned window processes only one row per app.
    """
    rank = F.row_number().over(Window.orderBy(*_ranking_order()))
    return (
        mean_sentiment_per_app(scored)
        .withColumn("app_rank", F.when(F.col("scored") > 0, rank))
        .withColumn("is_best", F.col("app_rank").eqNullSafe(1))
    )


def best_app(scored: DataFrame) -> DataFrame:
    """Return the app with the highest mean sentiment, or no rows if nothing is scored."""
    app_means = mean_sentiment_per_app(filter_not_null(scored, "sentiment_score"))
    return (
        app_means.orderBy(*_ranking_order())
        .limit(1)
        .select("app_name", "mean_sentiment")
    )


def _ranking_order() -> list[Column]:
    return [
        F.round("mean_sentiment", _RANKING_DECIMALS).desc_nulls_last(),
        F.col("app_name"),
    ]


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Return the review count, share and mean text length per rating."""
    return _distribution(
        reviews, "rating", F.avg(text_length("review_text")).alias("mean_length")
    )


def label_distribution(reviews: DataFrame) -> DataFrame:
    """Return the review count and share per sentiment label."""
    return _distribution(reviews, "sentiment_label")


def _distribution(reviews: DataFrame, column: str, *measures: Column) -> DataFrame:
    counts = (
        filter_not_null(reviews, column)
        .groupBy(column)
        .agg(F.count("*").alias("reviews"), *measures)
    )
    # An unpartitioned window is safe here: there is only one row per rating or label.
    share = F.col("reviews") / F.sum("reviews").over(Window.partitionBy())
    return counts.select(column, "reviews", share.alias("share"), *counts.columns[2:])


def compare_ratings_to_sentiment(scored: DataFrame) -> DataFrame:
    """Compute the mismatch rate and correlation between star ratings and sentiment per app."""
    rating = F.col("rating")
    label = F.col("sentiment_label")
    score = F.col("sentiment_score")
    labelled_count = F.count_if(label.isin(POSITIVE, NEGATIVE))
    low_stars_positive = F.count_if((label == POSITIVE) & (rating <= 2))
    high_stars_negative = F.count_if((label == NEGATIVE) & (rating >= 4))
    paired_rating = F.when(score.isNotNull(), rating)
    # Spark's corr raises on a constant column when ANSI mode is on.
    stddev_product = F.stddev_pop(paired_rating) * F.stddev_pop(score)
    has_variance = (F.min(paired_rating) < F.max(paired_rating)) & (
        F.min(score) < F.max(score)
    )
    correlation = F.when(
        has_variance, F.try_divide(F.covar_pop(rating, score), stddev_product)
    )
    return (
        filter_not_null(scored, "app_name")
        .where(rating.between(1, 5))
        .groupBy("app_name")
        .agg(
            labelled_count.alias("labelled"),
            low_stars_positive.alias("low_stars_positive"),
            high_stars_negative.alias("high_stars_negative"),
            F.try_divide(
                low_stars_positive + high_stars_negative, labelled_count
            ).alias("mismatch_share"),
            correlation.alias("correlation"),
        )
    )


def monthly_sentiment(scored: DataFrame) -> DataFrame:
    """Deduplicate reviews, then aggregate ratings and sentiment per app and month."""
    columns = ("row_id", "review_date", "rating", "sentiment_score", "sentiment_label")
    key = ("app_name", "review_id")
    reviews = deduplicate_by_arrival(
        filter_not_null(scored, "app_name").select(*key, *columns), key, "row_id"
    )
    monthly_stats = (
        filter_not_null(reviews, "review_date")
        .groupBy("app_name", month_start("review_date").alias("review_month"))
        .agg(
            F.count("*").alias("reviews"),
            F.avg(valid_rating()).alias("mean_rating"),
            F.avg("sentiment_score").alias("mean_sentiment"),
            percent_positive().alias("percent_positive"),
        )
    )
    window = Window.partitionBy("app_name").orderBy("review_month")
    is_consecutive_month = F.lag("review_month").over(window) == F.add_months(
        "review_month", -1
    )
    return monthly_stats.withColumn(
        "previous_sentiment",
        F.when(is_consecutive_month, F.lag("mean_sentiment").over(window)),
    )
