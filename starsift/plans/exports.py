"""Queries that write and read CSV and JSON exports."""

from pyspark.sql import DataFrame, SparkSession

from starsift.schemas import EXPORT, SCORED_EXPORT, SCORED_REVIEWS
from starsift.scratch import new_scratch_path
from starsift.sinks import files
from starsift.sources import csv_files, exports
from starsift.sources.tables import read_table, read_texts


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored reviews as CSV per app and read them back."""
    output_dir = new_scratch_path(spark, "csv")
    files.write_csv_by_app(read_table(spark, data_dir, "scored_reviews"), output_dir)
    reloaded_reviews = files.read_csv(spark, output_dir, SCORED_REVIEWS)
    return reloaded_reviews.select(*SCORED_REVIEWS.names).fillna({"review_text": ""})


def json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews as JSON Lines and read them back."""
    reviews = read_table(spark, data_dir, "scored_reviews").select(
        "row_id", *EXPORT.names
    )
    output_dir = new_scratch_path(spark, "json")
    files.write_json(reviews, output_dir)
    return files.read_json(spark, output_dir, reviews.schema)


def export_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file in the export directory is valid for scoring."""
    return exports.validate_exports(read_texts(spark, data_dir, "export_files"))


def export_folder_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from all exports valid for scoring and report the skipped files."""
    parsed_files = exports.parse_exports(read_texts(spark, data_dir, "export_files"))
    return exports.with_export_columns(
        _report_and_extract_records(parsed_files)
    ).select("file_name", *EXPORT.names)


def scored_folder_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records of all scored files by column name and report malformed files."""
    exports.require_scored_exports(read_table(spark, data_dir, "scored_files"))
    parsed_files = exports.parse_scored_exports(
        read_texts(spark, data_dir, "scored_files")
    )
    typed_records = exports.with_scored_columns(
        _report_and_extract_records(parsed_files)
    )
    return typed_records.select("file_name", *SCORED_EXPORT.names)


def latest_export_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest readable export for each app."""
    return exports.latest_exports(read_texts(spark, data_dir, "export_files"))


def _report_and_extract_records(parsed_files: DataFrame) -> DataFrame:
    report_dir = new_scratch_path(parsed_files.sparkSession, "skipped")
    files.report_skipped(csv_files.skipped_files(parsed_files), report_dir)
    return csv_files.records_of(parsed_files)
