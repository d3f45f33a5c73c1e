"""Parse and validate the raw JSON Lines that the app store fetcher writes to the landing zone."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.arrays import prevent_inlining
from starsift.functions.casts import is_decimal, iso_time, rating_or_zero, whole_number
from starsift.functions.json_lines import key_types, parse_object
from starsift.functions.text import has_text
from starsift.schemas import RAW_REVIEWS
from starsift.scratch import materialize
from starsift.sources.folders import require_existing_paths, read_lines

log = logging.getLogger(__name__)

RECORD = "record"
BLANK = "blank"
CORRUPT = "not one JSON object"
NO_APP = "no app_id"

# Schema of a raw record. app_id keeps its JSON type, because only a string is a valid app ID;
# score and timestamp are read as strings, so that a malformed value does not affect other fields.
_LANDED_SCHEMA = (
    "reviewId: string, app_id: variant, lang: string, country: string, "
    "content: string, score: string, at: string"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify each line in a ``kind`` column and add the typed fields of valid records."""
    record = F.col("record")
    app_id = F.when(
        F.schema_of_variant(record["app_id"]) == "STRING",
        record["app_id"].cast("string"),
    )
    kind = (
        F.when(app_id.isNotNull(), RECORD)
        .when(record.isNotNull(), NO_APP)
        .when(has_text("raw_line"), CORRUPT)
        .otherwise(BLANK)
    )
    parsed = prevent_inlining(parse_object(F.col("raw_line"), _LANDED_SCHEMA))
    return lines.withColumn("record", parsed).select(
        *lines.columns,
        kind.alias("kind"),
        record["reviewId"].alias("review_id"),
        app_id.alias("app_id"),
        "record.lang",
        "record.country",
        "record.content",
        whole_number(record["score"]).alias("score"),
        (~is_decimal(record["score"])).alias("bad_score"),
        iso_time(record["at"]).alias("reviewed_at"),
    )


def clear_raw_line_unless_rejected(parsed: DataFrame) -> DataFrame:
    """Keep the raw text of rejected lines only, which halves what a job has to store."""
    return parsed.withColumn(
        "raw_line", F.when(F.col("kind") != RECORD, F.col("raw_line"))
    )


def select_typed_records(parsed: DataFrame) -> DataFrame:
    """Select the valid records from the parsed lines. An unparseable score becomes rating 0."""
    return parsed.where(F.col("kind") == RECORD).select(
        "file_name",
        "review_id",
        "app_id",
        "content",
        rating_or_zero(F.col("score")).alias("rating"),
        "reviewed_at",
    )


def is_rejected() -> Column:
    return ~F.col("kind").isin(RECORD, BLANK)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the non-blank lines that are not valid records, with the rejection reason."""
    return parsed.where(is_rejected()).select(
        "file_name", F.col("kind").alias("reason"), "raw_line"
    )


def build_quality_report(lines: DataFrame) -> DataFrame:
    """Count the malformed, incomplete and duplicate lines in each file."""
    kind = F.col("kind")
    is_record = kind == RECORD
    conditions = {
        "lines": F.lit(True),
        "blank_lines": kind == BLANK,
        "corrupt_lines": kind == CORRUPT,
        "no_app": kind == NO_APP,
        "records": is_record,
        "no_id": is_record & F.col("review_id").isNull(),
        "no_text": is_record & F.col("content").isNull(),
        "bad_scores": is_record & F.col("bad_score"),
        "bad_times": is_record & F.col("reviewed_at").isNull(),
    }
    return (
        parse_lines(lines)
        .groupBy("file_name", "app_id", "review_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn("repeats", F.greatest(F.col("records") - 1, F.lit(0)))
        .groupBy("file_name")
        .agg(*(F.sum(name).alias(name) for name in (*conditions, "repeats")))
    )


def profile_field_types(lines: DataFrame) -> DataFrame:
    """Profile the JSON types of every top-level key to reveal schema drift."""
    # Append a null field to each object, so that its count is the total number of objects.
    fields = F.array_append(key_types(F.col("raw_line")), F.lit(None))
    counts = materialize(
        lines.select("file_name", F.inline(fields))
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("records"), F.count_distinct("file_name").alias("files")
        )
    )
    object_count = counts.where(F.col("field_name").isNull()).select("records").scalar()
    return counts.where(F.col("field_name").isNotNull()).withColumn(
        "share", F.col("records") / object_count
    )


def read_parquet_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw Parquet records, using the declared types for the columns present in the files."""
    paths = require_existing_paths(spark, path)
    file_columns = spark.read.option("mergeSchema", True).parquet(*paths).columns
    schema = StructType([field for field in RAW_REVIEWS if field.name in file_columns])
    return spark.read.schema(schema).parquet(*paths)


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw JSON Lines records, sequenced by file modification time, file name and line.

    The sequence numbers are materialized so that task retries cannot change them; they are valid
    for this run only. Invalid lines are dropped with a warning.
    """
    lines = read_lines(spark, path).withColumn(
        "position", F.monotonically_increasing_id()
    )
    ordered = lines.orderBy(
        "landed_at", "file_name", "split_start", "position"
    ).withColumns(
        {
            "ingest_seq": F.monotonically_increasing_id(),
            "fetched_at": F.col("landed_at"),
        }
    )
    parsed = materialize(parse_lines(ordered).select("kind", *RAW_REVIEWS.names))
    if num_rejected := parsed.where(is_rejected()).count():
        log.warning(
            "%d lines in %s are no record; the ingest job lists them",
            num_rejected,
            path,
        )
    return parsed.where(F.col("kind") == RECORD).drop("kind")
