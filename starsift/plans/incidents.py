"""Queries that break down complaints by release, day and review, using deduplicated reviews."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import collection, incidents
from starsift.operators.scoring import score_reviews
from starsift.plans import inputs
from starsift.sources.tables import read_table


def sentiment_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and sentiment by app version to identify poorly received releases."""
    reviews = _read_current_reviews(spark, data_dir)
    scored_reviews = score_reviews(reviews, inputs.lexicon_scorer(spark, data_dir))
    return incidents.sentiment_by_release(scored_reviews)


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when an app's complaint count was at least three times its baseline."""
    reviews = _read_current_reviews(spark, data_dir)
    return incidents.detect_complaint_spikes(reviews, inputs.lexicon(spark, data_dir))


def endorsed_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most upvoted complaints per app and topic as evidence for recommendations."""
    reviews = _read_current_reviews(spark, data_dir)
    return incidents.get_most_upvoted_complaints(
        reviews, inputs.lexicon(spark, data_dir)
    )


def _read_current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_records = collection.get_last_fetched(
        read_table(spark, data_dir, "raw_reviews")
    )
    enriched_records = collection.with_app_name(
        latest_records, read_table(spark, data_dir, "store_apps")
    )
    return collection.with_clean_columns(enriched_records)
