"""Upsert fetched records into the current reviews table and track edit counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift import schemas as S
from starsift.operators.collection import REVIEW_KEY, with_clean_columns
from starsift.operators.skew import with_range_bucket

CURRENT_REVIEWS = S.schema(
    app_id=S.STRING,
    review_id=S.STRING,
    rating=S.INT,
    review_date=S.DATE,
    review_text=S.STRING,
    created_at=S.TIMESTAMP,
    updated_at=S.TIMESTAMP,
    edits=S.LONG,
    last_seq=S.LONG,
)

_VERSION_COLUMNS = ("rating", "review_date", "review_text")


def upsert_records(
    current: DataFrame, records: DataFrame, is_hot_key: Column
) -> DataFrame:
    """Upsert ``records`` into ``current`` and return the updated table.

    All records must have an id and must have arrived after the rows in ``current``.

    Edits are counted by comparing each record with its predecessor, starting from the existing
    row. To avoid skew, the history of a review matching ``is_hot_key`` is split into segments by
    arrival order, and each segment is pre-aggregated before the final merge.
    """
    version = F.struct(*_VERSION_COLUMNS)
    incoming = with_clean_columns(records).select(
        *REVIEW_KEY,
        version.alias("last_version"),
        F.col("fetched_at").alias("created_at"),
        F.lit(0).cast("long").alias("edits"),
        F.col("ingest_seq").alias("last_seq"),
        # Only needed for segments with an edit; null here to avoid shuffling each text twice.
        F.when(F.lit(False), version).alias("first_version"),
        F.lit(None).cast("timestamp").alias("edited_at"),
    )
    existing = current.select(
        *REVIEW_KEY,
        version.alias("last_version"),
        "created_at",
        F.col("updated_at").alias("edited_at"),
        "edits",
        "last_seq",
    )
    bucketed = with_range_bucket(incoming.where(is_hot_key), "last_seq")
    segments = (
        _merge_segments(bucketed, [*REVIEW_KEY, "slice"])
        .drop("slice")
        .unionByName(incoming.where(~is_hot_key))
        .unionByName(existing, allowMissingColumns=True)
    )
    return _merge_segments(segments, REVIEW_KEY).select(
        "app_id",
        "review_id",
        "last_version.*",
        "created_at",
        F.coalesce("edited_at", "created_at").alias("updated_at"),
        "edits",
        "last_seq",
    )


def _merge_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive segments, counting a version change at a segment boundary as an edit."""
    previous_version = F.lag("last_version").over(
        Window.partitionBy(*keys).orderBy("last_seq")
    )
    first_version = F.coalesce("first_version", "last_version")
    begins_with_edit = F.coalesce(previous_version != first_version, F.lit(False))
    edited_at = F.coalesce(
        "edited_at", F.when(F.col("begins_with_edit"), F.col("created_at"))
    )
    return (
        segments.withColumn("begins_with_edit", begins_with_edit)
        .groupBy(*keys)
        .agg(
            F.min_by(first_version, "last_seq").alias("first_version"),
            F.max_by("last_version", "last_seq").alias("last_version"),
            F.min_by("created_at", "last_seq").alias("created_at"),
            F.max_by(edited_at, F.when(edited_at.isNotNull(), F.col("last_seq"))).alias(
                "edited_at"
            ),
            (F.sum("edits") + F.count_if("begins_with_edit")).alias("edits"),
            F.max("last_seq").alias("last_seq"),
        )
    )
