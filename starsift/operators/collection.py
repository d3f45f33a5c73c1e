"""Filter, deduplicate, clean and count review records fetched from the app store."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions import naming
from starsift.functions.casts import rating_or_zero
from starsift.functions.text import null_to_empty, strip
from starsift.functions.times import month_start, utc_date
from starsift.operators.joins import join_lookup
from starsift.operators.ranking import (
    deduplicate_by_order,
    deduplicate_by_arrival,
    top_n_per_group,
)
from starsift.operators.skew import coalesce_for_sketch
from starsift.schemas import EXPORT

# Collection defaults, and the source name written to exports.
LANGUAGE = "en"
COUNTRY = "et"
REVIEWS_PER_APP = 400
EXPORT_SOURCE = "Google Play Store"

RECORD_COLUMNS = (
    "ingest_seq",
    "app_id",
    "review_id",
    "content",
    "score",
    "reviewed_at",
)

# review_id comes first because Spark sorts fastest with a high-cardinality leading column.
REVIEW_KEY = ("review_id", "app_id")

# Counts are exact up to 2^14 reviews; beyond that the standard error is 0.8%.
_SKETCH_BITS = 14


def filter_by_locale(
    records: DataFrame, language: str = LANGUAGE, country: str = COUNTRY
) -> DataFrame:
    """Return records that match the locale exactly; "EN" and "en-GB" do not match "en"."""
    return records.where((F.col("lang") == language) & (F.col("country") == country))


def select_record_columns(records: DataFrame) -> DataFrame:
    """Select only the columns needed for exports, to reduce shuffle size."""
    return records.select(*(name for name in RECORD_COLUMNS if name in records.columns))


def with_app_name(
    records: DataFrame, apps: DataFrame, keep_unlisted: bool = False
) -> DataFrame:
    """Add ``app_name``. Unmatched records are dropped, or get a null name if ``keep_unlisted``."""
    app_names = apps.select("app_id", "app_name")
    return join_lookup(
        records, app_names, "app_id", "left" if keep_unlisted else "inner"
    )


def newest_first() -> list[Column]:
    """Return a newest-first sort order, with null dates last and ties broken by ingestion order."""
    return [F.col("reviewed_at").desc_nulls_last(), F.col("ingest_seq")]


def get_latest_per_app(records: DataFrame, n: int = REVIEWS_PER_APP) -> DataFrame:
    """Return the latest ``n`` records per app, with their ``recency_rank``."""
    return top_n_per_group(records, ["app_id"], newest_first(), n, "recency_rank")


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Deduplicate reviews, keeping the most recently written or edited version."""
    return deduplicate_by_order(records, REVIEW_KEY, newest_first())


def get_last_fetched(records: DataFrame) -> DataFrame:
    """Return the last fetch of each review's latest version, which has its current vote count."""
    latest_first = [F.desc_nulls_last("reviewed_at"), F.desc("ingest_seq")]
    return deduplicate_by_order(records, REVIEW_KEY, latest_first)


def first_arrivals(records: DataFrame) -> DataFrame:
    """Deduplicate reviews, keeping the first record fetched and the record count in ``copies``."""
    return deduplicate_by_arrival(
        select_record_columns(records), REVIEW_KEY, "ingest_seq"
    )


def get_latest_distinct_reviews(
    records: DataFrame,
    apps: DataFrame,
    n: int = REVIEWS_PER_APP,
    language: str = LANGUAGE,
    country: str = COUNTRY,
) -> DataFrame:
    """Select each app's latest ``n`` records, as a store request would, then deduplicate them.

    ``copies`` is the number of times a review appears among the ``n`` records.
    """
    matched = with_app_name(
        select_record_columns(filter_by_locale(records, language, country)), apps
    )
    return deduplicate_by_arrival(
        get_latest_per_app(matched, n), REVIEW_KEY, "recency_rank"
    )


def with_clean_columns(records: DataFrame) -> DataFrame:
    """Add ``source``, plus ``rating``, ``review_date`` and ``review_text`` where inputs exist."""
    mappings = {
        "score": ("rating", rating_or_zero),
        "reviewed_at": ("review_date", utc_date),
        "content": ("review_text", lambda content: strip(null_to_empty(content))),
    }
    columns = {
        name: clean(F.col(raw))
        for raw, (name, clean) in mappings.items()
        if raw in records.columns
    }
    return records.withColumns(columns | {"source": F.lit(EXPORT_SOURCE)})


def select_export_columns(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Clean the records and select the export columns, followed by ``extra_cols``."""
    cleaned = with_clean_columns(records)
    return cleaned.select(
        *(name for name in EXPORT.names if name in cleaned.columns), *extra_cols
    )


def count_reviews_per_app(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Count ``records`` and ``reviews`` for every app in ``apps``, and add a grand total row.

    Expects one row per review, with its record count in ``copies``.
    """
    counts = reviews.groupBy("app_id").agg(
        F.sum("copies").alias("records"), F.count("*").alias("reviews")
    )
    per_app = apps.join(counts, "app_id", "left").select(
        F.lit(False).alias("is_total"), "app_name", "records", "reviews"
    )
    sums = (F.sum(name).alias(name) for name in ("records", "reviews"))
    total = per_app.agg(*sums).withColumn("is_total", F.lit(True))
    return per_app.unionByName(total, allowMissingColumns=True).fillna(0)


def summarize_fetch_runs(records: DataFrame, apps: DataFrame) -> DataFrame:
    """Return the export name and the record, review and new review counts per app and fetch run."""
    matched = with_app_name(records, apps)
    review_key = ["review_id", "app_name"]
    fetch_counts = matched.groupBy(*review_key, "fetched_at").agg(
        F.count("*").alias("fetched")
    )
    # Each window partition has at most one row per run, however often the review was fetched.
    first_fetched_at = F.min("fetched_at").over(Window.partitionBy(*review_key))
    runs = (
        fetch_counts.withColumn(
            "is_debut", F.col("fetched_at").eqNullSafe(first_fetched_at)
        )
        .groupBy("app_name", "fetched_at")
        .agg(
            F.sum("fetched").alias("fetched"),
            F.count("*").alias("saved"),
            F.count_if("is_debut").alias("first_seen"),
        )
    )
    stem = naming.export_stem(naming.slug("app_name"), "fetched_at")
    return runs.select(
        "app_name",
        "fetched_at",
        F.concat(stem, F.lit(naming.CSV_SUFFIX)).alias("export_name"),
        "fetched",
        "saved",
        "first_seen",
    )


def estimate_distinct_reviews(records: DataFrame) -> DataFrame:
    """Count records and estimate distinct reviews per app and month, per app and overall.

    Only one sketch per task, app and month is shuffled. Theta sketches keep the smallest hashes,
    so the estimate depends only on the set of reviews, not on row order or duplicates.
    """
    review_hash = F.xxhash64("app_id", "review_id", F.col("review_id").isNull())
    sketch = F.theta_sketch_agg(review_hash, _SKETCH_BITS)
    month = month_start(utc_date("fetched_at")).alias("fetch_month")
    monthly = (
        coalesce_for_sketch(records)
        .groupBy("app_id", month)
        .agg(F.count("*").alias("records"), sketch.alias("sketch"))
    )
    agg_exprs = (
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
            "reviews"
        ),
    )
    grouping_sets = (["app_id", "fetch_month"], ["app_id"], [])
    rollups = (
        monthly.groupBy(*group_cols).agg(*agg_exprs) for group_cols in grouping_sets
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), rollups)
