"""CSV and JSON Lines I/O using Spark's built-in writers, with options that preserve text exactly."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.filesystem import require_empty_folder
from starsift.functions.naming import app_folder
from starsift.operators.skew import salt_buckets_for_key
from starsift.scratch import materialize

log = logging.getLogger(__name__)

APP_FOLDER = "app_folder"
MAX_LOGGED_EXAMPLES = 5

# Spark's defaults escape with backslashes, trim cells, rewrite line endings inside quotes and drop
# a NUL character near a quote.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def repartition_by_app(
    reviews: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition for a write partitioned by ``APP_FOLDER``, salting large apps across files.

    Salt buckets are proportional to app size, so a small app gets one file and the file count does
    not grow as apps times partitions. Sizes are taken from ``sized_like``, if given, which may be
    cheaper to read.
    """
    salt_buckets = salt_buckets_for_key(
        reviews if sized_like is None else sized_like, ["app_name"]
    )
    salt = F.pmod(F.xxhash64(*reviews.columns), salt_buckets)
    salted_reviews = reviews.withColumns(
        {APP_FOLDER: app_folder("app_name"), "_salt": salt}
    )
    return salted_reviews.hint("rebalance", APP_FOLDER, "_salt").drop("_salt")


def filter_by_app(reviews: DataFrame, app_name: str) -> DataFrame:
    """Filter a table written with ``repartition_by_app`` to one app, using partition pruning."""
    return reviews.where(F.col(APP_FOLDER) == app_folder(F.lit(app_name))).where(
        F.col("app_name") == app_name
    )


def write_csv_by_app(reviews: DataFrame, folder: str) -> None:
    """Write CSV partitioned by app; use ``filter_by_app`` to read a single partition."""
    repartition_by_app(reviews).write.options(**_CSV_OPTIONS).partitionBy(
        APP_FOLDER
    ).csv(folder, quoteAll=True)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files whose header matches ``schema``. Empty cells are null."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def write_json(df: DataFrame, folder: str) -> None:
    """Write JSON Lines, including null fields."""
    df.write.json(folder, ignoreNullFields=False)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines, failing on any record that does not match ``schema``."""
    return spark.read.json(path, schema, mode="FAILFAST")


def write_report(
    report: DataFrame,
    folder: str,
    sort_cols: Sequence[str],
    headers: dict[str, str] | None = None,
) -> DataFrame:
    """Write a report as sorted CSV and return it materialized to avoid recomputation.

    Adaptive execution coalesces a small report into one file; a large one's part files are ordered.
    """
    materialized = materialize(report)
    # Data written by one task can be sorted in one partition, avoiding sampling and a shuffle.
    source = (
        materialized.coalesce(1)
        if len(materialized.inputFiles()) == 1
        else materialized
    )
    sorted_report = source.orderBy(*sort_cols).withColumnsRenamed(headers or {})
    sorted_report.write.options(**_CSV_OPTIONS).csv(folder)
    return materialized


def report_skipped(skipped: DataFrame, folder: str) -> DataFrame:
    """Write ``file_name`` and ``reason`` of all skipped files, and log the first few."""
    report = write_report(skipped, folder, ["file_name"])
    examples = [
        f"{row.file_name} ({row.reason})" for row in report.take(MAX_LOGGED_EXAMPLES)
    ]
    if examples:
        log.warning(
            "Skipped files are listed in %s, among them %s", folder, "; ".join(examples)
        )
    return report


def write_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write a Parquet table to a new or empty folder and read it back."""
    require_empty_folder(df.sparkSession, folder)
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
