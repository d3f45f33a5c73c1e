"""Queries that stream a whole table to completion and return the resulting output table."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.warehouse import growth_per_bank
from starsift.plans import inputs
from starsift.sinks.warehouse import BANKS, REVIEWS
from starsift.sources.tables import read_table, stream_table, stream_texts
from starsift.streaming import fetches, landing, running_totals, warehouse


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, clean and tag the landed lines, and return the resulting export table."""
    store = inputs.create_store(spark, "landing-stream")
    lines = stream_table(spark, data_dir, "landed_lines")
    apps = read_table(spark, data_dir, "store_apps")
    landing.ingest_landing(lines, apps, store).awaitTermination()
    return store.read(landing.LANDED_EXPORT)


def stream_score_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each CSV file as it arrives in the export folder and return the scoring log."""
    store = inputs.create_store(spark, "scoring-stream")
    files = stream_table(spark, data_dir, "export_files")
    scorer = inputs.lexicon_scorer(spark, data_dir)
    landing.score_arriving_exports(files, scorer, store).awaitTermination()
    return store.read(landing.SCORING_LOG).drop("reason")


def stream_dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews, keeping the first ingested record of each."""
    store = inputs.create_store(spark, "first-arrivals")
    records = stream_table(spark, data_dir, "raw_reviews")
    fetches.keep_first_arrivals(records, store).awaitTermination()
    return store.read(fetches.FIRST_ARRIVALS)


def stream_newest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each app's 400 most recent reviews."""
    store = inputs.create_store(spark, "newest-reviews")
    fetches.keep_newest(
        stream_table(spark, data_dir, "raw_reviews"), store
    ).awaitTermination()
    return store.read(fetches.LATEST_REVIEWS).select(
        "app_id",
        "recency_rank",
        "review_id",
        "ingest_seq",
        "content",
        "score",
        "reviewed_at",
    )


def stream_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment summary, updated incrementally as fetched records arrive."""
    store = inputs.create_store(spark, "summary-stream")
    fetches.keep_sentiment_summary(
        stream_table(spark, data_dir, "raw_reviews"),
        read_table(spark, data_dir, "store_apps"),
        inputs.lexicon_scorer(spark, data_dir),
        store,
    ).awaitTermination()
    return store.read(fetches.SENTIMENT_SUMMARY)


def stream_daily_counts_with_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts per app, excluding records that arrive more than seven days late."""
    store = inputs.create_store(spark, "daily-counts")
    records = stream_table(spark, data_dir, "raw_reviews")
    fetches.keep_daily_counts(records, store).awaitTermination()
    return store.read(fetches.DAILY_COUNTS)


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts and mean sentiment by app and rating, including late records."""
    store = inputs.create_store(spark, "daily-sentiment")
    records = stream_texts(spark, data_dir, "raw_reviews")
    scorer = inputs.lexicon_scorer(spark, data_dir)
    running_totals.keep_daily_sentiment(records, scorer, store).awaitTermination()
    return store.read(running_totals.DAILY_SENTIMENT)


def stream_drivers_pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drivers and top ten pain points, updated as fetched records arrive."""
    store = inputs.create_store(spark, "top-keywords")
    records = stream_texts(spark, data_dir, "raw_reviews")
    lexicon = inputs.lexicon(spark, data_dir)
    running_totals.keep_top_keywords(records, lexicon, store).awaitTermination()
    return store.read(running_totals.TOP_KEYWORDS)


def stream_bias_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active bias warnings per app and month after processing all scored reviews."""
    store = inputs.create_store(spark, "bias-warnings")
    scored_reviews = stream_table(spark, data_dir, "scored_reviews")
    running_totals.keep_bias_warnings(scored_reviews, store).awaitTermination()
    return store.read(running_totals.BIAS_WARNINGS)


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into the warehouse and return the growth in reviews per bank."""
    store = inputs.new_warehouse(spark, data_dir)
    before = store.snapshot()
    scored_reviews = stream_table(spark, data_dir, "scored_reviews")
    warehouse.load_arriving_reviews(scored_reviews, store).awaitTermination()
    after = store.snapshot()
    return growth_per_bank(
        before.read(BANKS), before.read(REVIEWS), after.read(BANKS), after.read(REVIEWS)
    )
