"""Merge job: upsert fetched records into a table holding the latest version of each review."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.errors import require_columns
from starsift.functions.times import month_start, utc_date
from starsift.operators.collection import REVIEW_KEY
from starsift.operators.joins import (
    MAX_BROADCAST_ROWS,
    join_lookup,
    split_by_affected_keys,
)
from starsift.operators.skew import profile_keys, compute_range_bounds
from starsift.operators.summaries import filter_not_null
from starsift.operators.versions import CURRENT_REVIEWS, upsert_records
from starsift.scratch import materialize, working_tables
from starsift.sinks.store import Store, Transaction

CURRENT_TABLE = "current_reviews"
QUARANTINE = "quarantined_records"

_REQUIRED_COLUMNS = (
    "ingest_seq",
    "fetched_at",
    *REVIEW_KEY,
    "content",
    "score",
    "reviewed_at",
)
_HIGH_WATERMARK_KEY = "merged_up_to"


def upsert_fetched_records(
    records: DataFrame, store: Store, commits: int = 1
) -> DataFrame:
    """Upsert records into ``current_reviews`` in ingestion order and return the table.

    The table is partitioned by batch and month of first fetch. A batch rewrites only the partitions
    that contain one of its reviews; from the others it reads only the key columns.

    Records without an id go to ``quarantined_records``. Records no newer than the last one applied
    to their review are ignored, so replaying a batch is idempotent. A large backlog can be split
    into several ``commits``, so that an interruption loses only the one in progress.
    """
    require_columns(records, _REQUIRED_COLUMNS, "Merging fetches")
    ingest_seq = F.col("ingest_seq")
    bounds = [
        int(bound) for bound in compute_range_bounds(records, "ingest_seq", commits)
    ]
    for lower_bound, upper_bound in itertools.pairwise([None, *bounds, None]):
        batch = (
            records if lower_bound is None else records.where(ingest_seq > lower_bound)
        )
        batch = batch if upper_bound is None else batch.where(ingest_seq <= upper_bound)
        with working_tables(), store.transaction() as txn:
            _upsert_batch(batch.select(*_REQUIRED_COLUMNS), txn)
    return store.read(CURRENT_TABLE, CURRENT_REVIEWS).drop("last_seq")


def _upsert_batch(batch: DataFrame, txn: Transaction) -> None:
    is_hot_key, row_count, min_seq, max_seq, valid_count = profile_keys(
        batch,
        REVIEW_KEY,
        F.min("ingest_seq"),
        F.max("ingest_seq"),
        F.count("review_id"),
    )
    if not row_count:
        return
    valid_records = filter_not_null(batch, "review_id")
    invalid_records = batch.where(F.isnull("review_id"))
    affected_folders = []
    if txn.folders(CURRENT_TABLE):
        keys = valid_records.select(*REVIEW_KEY)
        keys = F.broadcast(keys) if row_count <= MAX_BROADCAST_ROWS else keys.distinct()
        affected_folders = txn.folders_holding(CURRENT_TABLE, keys)
    unaffected_folders = [
        folder
        for folder in txn.folders(CURRENT_TABLE)
        if folder not in affected_folders
    ]
    existing = txn.read(CURRENT_TABLE, CURRENT_REVIEWS, without=unaffected_folders)
    matched, unmatched = split_by_affected_keys(
        existing, valid_records, REVIEW_KEY, size=row_count
    )

    high_watermark = txn.marks.get(_HIGH_WATERMARK_KEY, min_seq - 1)
    if min_seq <= high_watermark:
        applied_seqs = materialize(matched.select(*REVIEW_KEY, "last_seq"))
        valid_records = (
            join_lookup(valid_records, applied_seqs, REVIEW_KEY, "left")
            .where(F.isnull("last_seq") | (F.col("ingest_seq") > F.col("last_seq")))
            .drop("last_seq")
        )
        invalid_records = invalid_records.join(
            txn.read(QUARANTINE, invalid_records.schema), "ingest_seq", "left_anti"
        )

    merged = upsert_records(matched, valid_records, is_hot_key).unionByName(unmatched)
    with_month = merged.withColumn("month", month_start(utc_date("created_at")))
    txn.replace_folders(
        CURRENT_TABLE, affected_folders, with_month.hint("rebalance", "month"), "month"
    )
    if valid_count < row_count:
        txn.append(QUARANTINE, invalid_records)
    txn.marks[_HIGH_WATERMARK_KEY] = max(max_seq, high_watermark)
