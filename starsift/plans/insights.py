"""Queries for keywords, recommendations, bias checks, chart data and the full insights report."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions import text
from starsift.jobs.end_to_end import EndToEndPipeline
from starsift.jobs.insights import write_insights_report
from starsift.operators import (
    advice,
    bias,
    bootstrap,
    charts,
    keywords,
    star_effects,
    summaries,
)
from starsift.operators.polarity import Lexicon
from starsift.plans import inputs
from starsift.scratch import new_scratch_path
from starsift.sources.tables import read_table, read_texts


def keyword_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each review's keywords in order of appearance."""
    reviews = read_texts(spark, data_dir, "scored_reviews")
    return reviews.select("row_id", text.keywords("review_text").alias("keywords"))


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions, distinct reviews and distinct apps per keyword."""
    return keywords.count_keywords(read_texts(spark, data_dir, "scored_reviews"))


def drivers_pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords by frequency in each of the positive and negative polarity bands."""
    return keywords.top_keywords(*_read_texts_and_lexicon(spark, data_dir))


def drivers_pain_points_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten satisfaction drivers and top ten pain points per app."""
    return keywords.top_keywords_by_app(*_read_texts_and_lexicon(spark, data_dir))


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent drivers and pain points with approximate counts, using bounded memory."""
    mentions = keywords.side_mentions(*_read_texts_and_lexicon(spark, data_dir))
    return keywords.estimate_frequent_keywords(mentions)


def wordcloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative keyword weights for the driver and pain point word clouds."""
    return keywords.compute_word_cloud_weights(drivers_pain_points(spark, data_dir))


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build recommendations from the top drivers and pain points, ending with the top-ranked app."""
    best_app = summaries.best_app(_read_archive(spark, data_dir))
    return advice.recommend(drivers_pain_points(spark, data_dir), best_app)


def recommendations_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build recommendations for each app from its own drivers and pain points."""
    return advice.recommend_by_keywords(
        drivers_pain_points_by_app(spark, data_dir), ["app_name"]
    )


def monthly_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints about performance, authentication and updates per app and month."""
    return advice.count_complaints_by_topic(*_read_texts_and_lexicon(spark, data_dir))


def bias_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the full dataset for bias toward one-star, negative or very short reviews."""
    checks = bias.evaluate_checks(
        bias.compute_bias_metrics(_read_archive(spark, data_dir))
    )
    return checks.select("check_name", "measured", "threshold", "fired")


def bias_checks_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three bias checks for each app."""
    metrics = bias.compute_bias_metrics(_read_archive(spark, data_dir), ["app_name"])
    return bias.with_flags(metrics).drop("reviews")


def rating_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of star ratings and the mean text length per rating."""
    return summaries.rating_distribution(_read_archive(spark, data_dir))


def label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of sentiment labels."""
    return summaries.label_distribution(_read_archive(spark, data_dir))


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment box plot statistics per app, using exact quartiles."""
    return charts.compute_box_plot_stats(_read_archive(spark, data_dir))


def approx_sentiment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sentiment quartiles per app in a single pass."""
    return charts.estimate_quartiles(_read_archive(spark, data_dir))


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by app and rating for the ratings bar chart."""
    return charts.rating_bars(_read_archive(spark, data_dir))


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sentiment by app and rating, with a confidence interval from the standard error."""
    return charts.compute_trend_line(_read_archive(spark, data_dir))


def sentiment_trend_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sentiment by app and rating, with a bootstrap confidence interval."""
    return bootstrap.bootstrap_trend_line(_read_archive(spark, data_dir))


def insights_report(
    spark: SparkSession, data_dir: str, negation: bool = False
) -> DataFrame:
    """Run the insights job on the scored files and return one row per finding."""
    files = read_table(spark, data_dir, "scored_files")
    lexicon = inputs.lexicon(spark, data_dir)
    result = write_insights_report(
        files, lexicon, new_scratch_path(spark, "insights"), negation
    )
    return result.report.drop("message")


def insights_with_negation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the insights job with negation handling, so "not good" counts as a complaint."""
    return insights_report(spark, data_dir, negation=True)


def keyword_star_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each of an app's 100 most frequent terms affects the star rating."""
    reviews = read_texts(spark, data_dir, "scored_reviews")
    return star_effects.keyword_star_effects(
        reviews, inputs.lemmatizer(spark, data_dir)
    )


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all jobs from fetched records to warehouse and report, and return a summary per app."""
    return EndToEndPipeline(
        read_table(spark, data_dir, "raw_reviews"),
        read_table(spark, data_dir, "store_apps"),
        inputs.lexicon(spark, data_dir),
        inputs.lemmatizer(spark, data_dir),
    ).run(inputs.create_store(spark, "end-to-end"))


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_reviews")


def _read_texts_and_lexicon(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Lexicon]:
    return read_texts(spark, data_dir, "scored_reviews"), inputs.lexicon(
        spark, data_dir
    )
