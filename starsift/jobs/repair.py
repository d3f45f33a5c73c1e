"""Warehouse repair jobs. Each is idempotent and runs as a single commit."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import has_text
from starsift.operators.ranking import deduplicate_by_arrival
from starsift.operators.scoring import Scorer, score_reviews
from starsift.operators.warehouse import without_double_loads
from starsift.sinks.store import Store
from starsift.sinks.warehouse import BANKS, REVIEWS, warehouse_change


def deduplicate_warehouse(store: Store) -> DataFrame:
    """Merge banks with the same name and deduplicate reviews; return the reviews with ``copies``.

    Both tables are updated atomically, so no review ever references a removed bank.
    """
    with warehouse_change(store) as txn:
        banks = txn.banks()
        txn.tables.replace(BANKS, deduplicate_by_arrival(banks, ["name"], "id"))
        return txn.tables.replace(REVIEWS, without_double_loads(banks, txn.reviews()))


def backfill_scores(
    store: Store, scorer: Scorer, now: datetime | None = None
) -> DataFrame:
    """Score reviews that have text but no sentiment; return all reviews with a ``filled`` flag."""
    is_unscored = F.isnull("sentiment_score") & F.isnull("sentiment_label")
    with warehouse_change(store, now) as txn:
        reviews = txn.reviews().withColumn(
            "filled", is_unscored & has_text("review_text")
        )
        backfilled = score_reviews(reviews.where("filled"), scorer).withColumn(
            "updated_at", txn.now
        )
        updated = reviews.where(~F.col("filled")).unionByName(
            backfilled.select(*reviews.columns)
        )
        return txn.tables.replace(REVIEWS, updated)
