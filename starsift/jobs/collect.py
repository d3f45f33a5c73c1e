"""Collection jobs: export each app's latest reviews or its full review history."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.errors import require_columns
from starsift.filesystem import require_empty_folder
from starsift.functions import naming
from starsift.functions.times import format_run_datetime, utc_now
from starsift.operators import collection
from starsift.parallel import run_concurrently
from starsift.schemas import EXPORT, EXPORT_HEADERS, STORE_APPS
from starsift.scratch import materialize
from starsift.sinks.files import APP_FOLDER, repartition_by_app, write_report
from starsift.sinks.named_files import write_csv_files, write_text_files
from starsift.sinks.store import Store, Transaction

EXPORT_TABLE = "export"
EXPORT_REPORT = "export_report"

_RECORD_KEY_COLUMNS = ("ingest_seq", "app_id", "review_id")


@dataclass(frozen=True)
class ExportResult:
    """The exported reviews and a report of record counts."""

    reviews: DataFrame
    report: DataFrame


def export_latest_reviews(
    records: DataFrame,
    apps: DataFrame,
    output: str,
    reviews_per_app: int = collection.REVIEWS_PER_APP,
    language: str = collection.LANGUAGE,
    country: str = collection.COUNTRY,
    run_at: datetime | None = None,
) -> ExportResult:
    """Export each listed app's latest reviews for one locale, newest first.

    Writes ``csv/{slug}_reviews_{run time}.csv``, the same rows under ``json``, and the fetched
    and saved counts under ``reports/{run time}``. Successive runs can share ``output``.
    """
    require_columns(
        records, [*_RECORD_KEY_COLUMNS, "lang", "country", "reviewed_at"], "Collecting"
    )
    require_columns(apps, STORE_APPS.names, "Collecting")
    run_at = run_at or utc_now()
    report_folder = f"{output}/reports/{format_run_datetime(run_at)}"
    require_empty_folder(records.sparkSession, report_folder)

    latest_reviews = collection.get_latest_distinct_reviews(
        records, apps, reviews_per_app, language, country
    )
    export_rows = collection.select_export_columns(
        latest_reviews, "app_id", "recency_rank", "copies"
    )
    reviews = materialize(export_rows.join(_build_file_stems(apps, run_at), "app_id"))
    columns = [name for name in EXPORT.names if name in reviews.columns]
    totals = collection.count_reviews_per_app(reviews, apps).withColumnsRenamed(
        {"records": "fetched", "reviews": "saved"}
    )
    report, *_ = run_concurrently(
        records.sparkSession,
        lambda: write_report(totals, report_folder, ["is_total", "app_name"]),
        lambda: _write_csv(reviews, columns, f"{output}/csv"),
        lambda: _write_json(reviews, columns, f"{output}/json"),
    )
    return ExportResult(reviews.select(*columns), report)


def export_history(records: DataFrame, apps: DataFrame, store: Store) -> ExportResult:
    """Overwrite ``export`` with the first ingested record of each review for the listed apps.

    Use ``sinks.files.filter_by_app`` to read a single app. ``export_report`` has one row per app,
    plus a row with a null name for records from unlisted apps.
    """
    with store.transaction() as txn:
        return stage_history(txn, records, apps)


def stage_history(
    txn: Transaction, records: DataFrame, apps: DataFrame
) -> ExportResult:
    """Stage the ``export_history`` writes in an existing transaction."""
    require_columns(records, _RECORD_KEY_COLUMNS, "Exporting")
    require_columns(apps, STORE_APPS.names, "Exporting")
    reviews = collection.with_app_name(collection.first_arrivals(records), apps)
    app_records = collection.with_app_name(
        records.select("app_id"), apps, keep_unlisted=True
    )
    export_rows = repartition_by_app(
        collection.select_export_columns(reviews, "copies"), sized_like=app_records
    )
    exported = txn.replace(EXPORT_TABLE, export_rows, partition_by=APP_FOLDER)

    is_missing_date = (
        F.isnull("review_date") if "review_date" in exported.columns else F.lit(True)
    )
    listed_counts = exported.groupBy("app_name").agg(
        F.sum("copies").alias("records"),
        F.count("*").alias("exported"),
        F.sum(F.col("copies") - 1).alias("repeats_removed"),
        F.count_if(is_missing_date).alias("without_date"),
    )
    unlisted_counts = app_records.where(F.isnull("app_name")).agg(
        F.count("*").alias("records")
    )
    report = listed_counts.unionByName(
        unlisted_counts, allowMissingColumns=True
    ).fillna(0)
    return ExportResult(
        exported.drop("copies", APP_FOLDER), txn.replace(EXPORT_REPORT, report)
    )


def _build_file_stems(apps: DataFrame, run_at: datetime) -> DataFrame:
    """Build a file stem per ``app_id``, adding a hash to slugs that collide case-insensitively."""
    slug = naming.slug("app_name")
    has_collision = (
        F.count("*").over(Window.partitionBy(F.collate(slug, "UTF8_LCASE"))) > 1
    )
    unique_slug = F.concat_ws(
        "-", slug, F.when(has_collision, naming.name_digest("app_name"))
    )
    return apps.select(
        "app_id", naming.export_stem(unique_slug, F.lit(run_at)).alias("stem")
    )


def _write_csv(reviews: DataFrame, columns: list[str], folder: str) -> None:
    header = F.lit([EXPORT_HEADERS[name] for name in columns])
    cells = F.array(*(F.col(name).cast("string") for name in columns))
    write_csv_files(
        _with_file_columns(reviews, naming.CSV_SUFFIX, header=header, cells=cells),
        folder,
    )


def _write_json(reviews: DataFrame, columns: list[str], folder: str) -> None:
    line = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    write_text_files(_with_file_columns(reviews, ".json", line=line), folder)


def _with_file_columns(
    reviews: DataFrame, extension: str, **content_columns: Column
) -> DataFrame:
    file_name = F.concat("stem", F.lit(extension))
    return reviews.withColumns(
        {"file_name": file_name, "record_no": F.col("recency_rank"), **content_columns}
    )
