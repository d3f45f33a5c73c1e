"""Streaming queries that deduplicate fetched reviews, however late a duplicate arrives.

None uses a watermark, because it would evict reviews from the deduplication state.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.times import utc_date
from starsift.operators import collection, summaries
from starsift.operators.ranking import deduplicate_new_rows
from starsift.operators.scoring import Scorer, score_reviews
from starsift.parallel import run_concurrently
from starsift.sinks.store import Store, Transaction
from starsift.streaming.commits import commit_batches, state_on_disk
from starsift.streaming.sightings import get_first_occurrences, with_occurrence_counts

FIRST_ARRIVALS = "first_arrivals"
LATEST_REVIEWS = "newest_reviews"
SCORED_REVIEWS = "scored_reviews"
SENTIMENT_SUMMARY = "sentiment_summary"
DAILY_COUNTS = "daily_counts"
LATE_RECORDS = "late_records"

# Allowed lateness: a day's counts are final this many hours after the day ends.
CUTOFF_HOURS = 168

_MOMENTS = "sentiment_moments"
_COUNTED_REVIEWS = "counted_reviews"
_MICROS_PER_HOUR = 3_600_000_000


def keep_first_arrivals(
    records: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each review to ``first_arrivals``."""

    def process_batch(txn: Transaction, new_reviews: DataFrame) -> None:
        txn.append(FIRST_ARRIVALS, new_reviews)

    return _start_new_reviews_query(
        records, store, FIRST_ARRIVALS, process_batch, interval
    )


def keep_newest(
    records: DataFrame,
    store: Store,
    interval: str | None = None,
    reviews_per_app: int = collection.REVIEWS_PER_APP,
) -> StreamingQuery:
    """Maintain the latest version of each app's most recent reviews in ``newest_reviews``.

    The table is the only state needed: an evicted review can only re-enter with a newer timestamp.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        existing = txn.read(LATEST_REVIEWS, batch.schema).select(*batch.columns)
        reviews = collection.get_latest_versions(existing.unionByName(batch))
        txn.replace(
            LATEST_REVIEWS, collection.get_latest_per_app(reviews, reviews_per_app)
        )

    return commit_batches(
        collection.select_record_columns(records),
        store,
        LATEST_REVIEWS,
        process_batch,
        interval,
    )


def keep_sentiment_summary(
    records: DataFrame,
    apps: DataFrame,
    scorer: Scorer,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Append new reviews to ``scored_reviews`` and incrementally update ``sentiment_summary``."""

    def process_batch(txn: Transaction, new_reviews: DataFrame) -> None:
        reviews = collection.select_export_columns(
            collection.with_app_name(new_reviews, apps)
        )
        moments = summaries.sentiment_moments(
            txn.append(SCORED_REVIEWS, score_reviews(reviews, scorer))
        )
        if _MOMENTS in txn.names():
            moments = summaries.combine_moments(moments.unionByName(txn.read(_MOMENTS)))
        txn.replace(
            SENTIMENT_SUMMARY,
            summaries.summarize_moments(txn.replace(_MOMENTS, moments)),
        )

    return _start_new_reviews_query(
        records, store, SENTIMENT_SUMMARY, process_batch, interval
    )


def keep_daily_counts(
    records: DataFrame,
    store: Store,
    interval: str | None = None,
    cutoff_hours: int = CUTOFF_HOURS,
) -> StreamingQuery:
    """Count on-time records per app and day in ``daily_counts``; others go to ``late_records``.

    Lateness is measured against a record's own fetch time, so it does not depend on batching.
    """
    delay = F.unix_micros("fetched_at") - F.unix_micros("reviewed_at")
    is_on_time = (delay <= cutoff_hours * _MICROS_PER_HOUR).eqNullSafe(True)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        on_time = batch.where(is_on_time).withColumn(
            "review_date", utc_date("reviewed_at")
        )
        run_concurrently(
            batch.sparkSession,
            lambda: _add_to_daily_counts(txn, on_time),
            lambda: txn.append(LATE_RECORDS, batch.where(~is_on_time)),
        )

    return commit_batches(records, store, DAILY_COUNTS, process_batch, interval)


def _add_to_daily_counts(txn: Transaction, records: DataFrame) -> None:
    group_key = ["app_id", "review_date"]
    dedup_key = ["review_id", *group_key]
    occurrences = records.select(*dedup_key, "ingest_seq")
    counted = txn.read(_COUNTED_REVIEWS, occurrences.schema)
    if _COUNTED_REVIEWS in txn.names():
        # Use the batch's earliest date as a literal so the scan can skip files of finalized days.
        (min_date,) = records.agg(F.min("review_date")).first()
        counted = counted.where(F.col("review_date") >= F.lit(min_date))
    new_reviews = txn.append(
        _COUNTED_REVIEWS,
        deduplicate_new_rows(occurrences, counted, dedup_key, "ingest_seq"),
    )

    record_counts = records.groupBy(*group_key).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("score") == 1).alias("one_star_records"),
    )
    review_counts = new_reviews.groupBy(*group_key).agg(F.count("*").alias("reviews"))
    increments = record_counts.unionByName(
        review_counts, allowMissingColumns=True
    ).fillna(0)
    existing = txn.read(DAILY_COUNTS, increments.schema)
    sums = (
        F.sum(name).alias(name) for name in ("records", "reviews", "one_star_records")
    )
    txn.replace(
        DAILY_COUNTS, existing.unionByName(increments).groupBy(*group_key).agg(*sums)
    )


def _start_new_reviews_query(
    records: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with the reviews first seen in each batch."""

    def process_new_reviews(txn: Transaction, batch: DataFrame) -> None:
        process_batch(
            txn, get_first_occurrences(batch, collection.REVIEW_KEY, "ingest_seq")
        )

    stream = with_occurrence_counts(
        collection.select_record_columns(records), collection.REVIEW_KEY
    )
    with state_on_disk(records.sparkSession):
        return commit_batches(
            stream, store, name, process_new_reviews, interval, "update"
        )
