"""Queries that score reviews, train scorers and summarize sentiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.times import format_run_datetime, utc_now
from starsift.jobs import learning
from starsift.jobs.sentiment import score_exports, write_summary
from starsift.models.classifier import ClassifierScorer
from starsift.models.word_vote import WordVoteModel
from starsift.operators import collection, polarity, summaries
from starsift.operators.scoring import BatchScorer, Scorer, score_reviews
from starsift.plans import inputs
from starsift.scratch import new_scratch_path
from starsift.sinks.files import write_parquet
from starsift.sources.tables import read_table, read_texts


def lexicon_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's polarity, word count and number of lexicon matches."""
    reviews = read_texts(spark, data_dir, "scored_reviews")
    polarity_scores = inputs.lexicon(spark, data_dir).measure(reviews)
    word_count = F.size("words").alias("word_count")
    return polarity_scores.select("row_id", word_count, "matched_words", "polarity")


def polarity_with_negation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's polarity with negation handling, so "not good" scores as negative."""
    reviews = read_texts(spark, data_dir, "scored_reviews")
    polarity_scores = inputs.lexicon(spark, data_dir).measure(reviews, negation=True)
    return polarity_scores.select(
        "row_id", "matched_words", "negated_words", "polarity"
    )


def polarity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each app's reviews in the positive, negative and neutral polarity bands."""
    reviews = read_texts(spark, data_dir, "scored_reviews")
    return polarity.count_polarity_bands_by_app(
        reviews, inputs.lexicon(spark, data_dir)
    )


def sentiment_measures_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement between model labels and lexicon polarity per app."""
    reviews = read_texts(spark, data_dir, "scored_reviews")
    return polarity.compute_label_agreement(reviews, inputs.lexicon(spark, data_dir))


def signed_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched record's label, confidence and signed score using the lexicon."""
    return _score_raw_reviews(spark, data_dir, inputs.lexicon_scorer(spark, data_dir))


def custom_scorer_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched record's label and signed score using batch inference with a Python model."""
    model = WordVoteModel(
        read_table(spark, data_dir, "polarity_lexicon"),
        new_scratch_path(spark, "votes"),
    )
    return _score_raw_reviews(spark, data_dir, BatchScorer(model)).drop("confidence")


def train_sentiment_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and return its predictions on a holdout set of the latest 20% of reviews."""
    reviews = read_texts(spark, data_dir, "scored_reviews")
    training_run = learning.train_and_evaluate(
        reviews, new_scratch_path(spark, "training")
    )
    return training_run.predictions.select(
        "row_id", "true_label", "predicted_label", "confidence"
    )


def learned_sentiment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier on ``scored_reviews``, then load it to score all fetched records."""
    output_dir = new_scratch_path(spark, "learned-scoring")
    learning.train_on_all(
        read_texts(spark, data_dir, "scored_reviews"), f"{output_dir}/model"
    )
    scored = _score_raw_reviews(
        spark, data_dir, ClassifierScorer.load(spark, f"{output_dir}/model")
    )
    return write_parquet(scored, f"{output_dir}/scored").select(
        "ingest_seq",
        F.isnotnull("sentiment_label").alias("has_text"),
        "sentiment_label",
        "sentiment_score",
    )


def learn_polarity_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word polarities from the labels and return them alongside the curated lexicon values."""
    return learning.learn_lexicon(
        read_texts(spark, data_dir, "scored_reviews"),
        read_table(spark, data_dir, "polarity_lexicon"),
        new_scratch_path(spark, "lexicon"),
    )


def sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the export files, write the scored output and return the sentiment summary."""
    files = read_table(spark, data_dir, "export_files")
    scorer = inputs.lexicon_scorer(spark, data_dir)
    return score_exports(files, scorer, new_scratch_path(spark, "sentiment")).summary


def sentiment_by_app_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a summary of model sentiment in ``scored_reviews`` by app and rating."""
    summary = summaries.sentiment_summary(read_table(spark, data_dir, "scored_reviews"))
    return write_summary(summary, new_scratch_path(spark, "summary"))


def newest_reviews_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each app's latest 400 fetched reviews and write the sentiment summary in a single run."""
    latest = collection.get_latest_distinct_reviews(
        read_table(spark, data_dir, "raw_reviews"),
        read_table(spark, data_dir, "store_apps"),
    )
    scored = score_reviews(
        collection.select_export_columns(latest), inputs.lexicon_scorer(spark, data_dir)
    )
    output_dir = f"{new_scratch_path(spark, 'summary')}/sentiment_summary_{format_run_datetime(utc_now())}"
    return write_summary(summaries.sentiment_summary(scored), output_dir)


def mean_sentiment_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank apps by mean sentiment."""
    return summaries.rank_apps(read_table(spark, data_dir, "scored_reviews"))


def rating_sentiment_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mismatch rate between model labels and star ratings per app."""
    return summaries.compare_ratings_to_sentiment(
        read_table(spark, data_dir, "scored_reviews")
    )


def monthly_sentiment_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and sentiment by app and month."""
    return summaries.monthly_sentiment(read_table(spark, data_dir, "scored_reviews"))


def _score_raw_reviews(spark: SparkSession, data_dir: str, scorer: Scorer) -> DataFrame:
    """Score the sentiment of every fetched record with the given scorer."""
    records = read_texts(spark, data_dir, "raw_reviews").select("ingest_seq", "content")
    return score_reviews(records, scorer, "content").drop("content")
