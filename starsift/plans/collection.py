"""Queries over the landing zone and the fetched records."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.naming import slug
from starsift.jobs import collect, ingest, merge
from starsift.operators import collection
from starsift.plans import inputs
from starsift.scratch import new_scratch_path
from starsift.sources import landing
from starsift.sources.tables import read_table, read_texts

_RECORD_FIELDS = ("review_id", "content", "score", "reviewed_at")


def landed_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed JSON lines into typed records and quarantine invalid lines."""
    lines = read_texts(spark, data_dir, "landed_lines")
    return ingest.ingest_lines(lines, inputs.create_store(spark, "ingest"))


def landing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrupt, incomplete and duplicate lines per landed file to detect failed fetches."""
    return landing.build_quality_report(read_texts(spark, data_dir, "landed_lines"))


def landed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types of landed records to detect schema drift."""
    return landing.profile_field_types(read_texts(spark, data_dir, "landed_lines"))


def locale_reviews_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter records to the listed apps and target locale, adding the app name and slug."""
    records, apps = _read_records_and_apps(spark, data_dir)
    return collection.with_app_name(collection.filter_by_locale(records), apps).select(
        "ingest_seq",
        "app_id",
        "app_name",
        slug("app_name").alias("app_slug"),
        *_RECORD_FIELDS
    )


def newest_n_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 400 records for each app."""
    return collection.get_latest_per_app(
        read_table(spark, data_dir, "raw_reviews")
    ).select("app_id", "recency_rank", "ingest_seq", "review_id", "reviewed_at")


def reviews_per_app_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct reviews per listed app, with a grand total row."""
    records, apps = _read_records_and_apps(spark, data_dir)
    return collection.count_reviews_per_app(collection.first_arrivals(records), apps)


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews, returning the first ingested record and fetch count of each."""
    return collection.first_arrivals(read_table(spark, data_dir, "raw_reviews"))


def fetch_run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export file name and the total and new review counts per app and fetch run."""
    return collection.summarize_fetch_runs(*_read_records_and_apps(spark, data_dir))


def approx_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct review counts per app and month, per app and overall."""
    return collection.estimate_distinct_reviews(
        read_table(spark, data_dir, "raw_reviews")
    )


def merge_fetch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetched records and return each review's current version and edit count."""
    records = read_table(spark, data_dir, "raw_reviews")
    return merge.upsert_fetched_records(
        records, inputs.create_store(spark, "current-reviews"), commits=2
    )


def collect_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each listed app's latest reviews and export them as CSV and JSON."""
    records, apps = _read_records_and_apps(spark, data_dir)
    return collect.export_latest_reviews(
        records, apps, new_scratch_path(spark, "exports")
    ).reviews


def clean_and_export_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and export the full review history of each listed app."""
    records, apps = _read_records_and_apps(spark, data_dir)
    return collect.export_history(
        records, apps, inputs.create_store(spark, "history")
    ).reviews


def _read_records_and_apps(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_reviews"), read_table(
        spark, data_dir, "store_apps"
    )
