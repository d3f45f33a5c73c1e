"""Sentiment job: score exported CSV files and summarize them by app and rating."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.filesystem import require_empty_folder
from starsift.functions import naming
from starsift.operators.scoring import Scorer, score_reviews
from starsift.operators.summaries import SUMMARY_KEY, sentiment_summary
from starsift.parallel import run_concurrently
from starsift.schemas import APP_HEADER, EXPORT_HEADERS, RATING_HEADER
from starsift.scratch import temporarily
from starsift.sinks.files import report_skipped, write_report
from starsift.sinks.named_files import write_csv_files
from starsift.sources import csv_files
from starsift.sources.exports import parse_exports, with_export_columns


@dataclass(frozen=True)
class SentimentRun:
    """The sentiment summary, the skipped files with reasons, and the path to the scored files."""

    summary: DataFrame
    skipped: DataFrame
    scored_folder: str


def score_exports(files: DataFrame, scorer: Scorer, output: str) -> SentimentRun:
    """Score the files given as ``file_name`` and ``body`` rows, skipping invalid ones.

    Writes ``scored/X_cleaned.csv`` for each input ``X.csv``, plus ``summary`` and ``skipped``.
    """
    require_empty_folder(files.sparkSession, output)
    with temporarily(score_file_records(files, scorer)) as scored:
        summary = sentiment_summary(scored.where(csv_files.is_record()))
        summary, skipped, _ = run_concurrently(
            files.sparkSession,
            partial(write_summary, summary, f"{output}/summary"),
            partial(
                report_skipped, csv_files.skipped_files(scored), f"{output}/skipped"
            ),
            partial(write_scored_files, scored, f"{output}/scored"),
        )
    return SentimentRun(summary, skipped, f"{output}/scored")


def score_file_records(files: DataFrame, scorer: Scorer) -> DataFrame:
    """Score the records of all CSV files, keeping a placeholder row per file with no records."""
    records = csv_files.spread_records(files, parse_exports)
    return score_reviews(with_export_columns(records), scorer).select(
        *records.columns, *SUMMARY_KEY, "sentiment_score", "sentiment_label"
    )


def write_scored_files(scored: DataFrame, folder: str) -> None:
    """Write each valid input file with its original columns, an integer rating and sentiment."""
    enriched = csv_files.with_cells(
        scored.where(F.isnull("problem")),
        {
            APP_HEADER: F.col("app_name"),
            RATING_HEADER: F.col("rating"),
            "sentiment_score": F.col("sentiment_score"),
            "sentiment_label": F.col("sentiment_label"),
        },
    )
    renamed = enriched.withColumn(
        "file_name", naming.replace_extension("file_name", naming.SCORED_SUFFIX)
    )
    write_csv_files(renamed, folder)


def write_summary(summary: DataFrame, folder: str) -> DataFrame:
    """Write the summary as CSV with the export headers, sorted by app and rating."""
    return write_report(summary, folder, SUMMARY_KEY, EXPORT_HEADERS)
