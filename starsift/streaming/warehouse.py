"""Load the warehouse from a stream of scored reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starsift.jobs.load import QUARANTINE, incoming_reviews, is_keyless
from starsift.operators.ranking import deduplicate_new_rows
from starsift.operators.warehouse import REVIEW_KEY, stored_by_key
from starsift.scratch import materialize
from starsift.sinks.store import Snapshot, Store, Transaction
from starsift.sinks.warehouse import BANKS, REVIEWS, WarehouseChange, create_warehouse
from starsift.sources.folders import watch_parquet
from starsift.streaming.commits import commit_batches, state_on_disk
from starsift.streaming.sightings import (
    get_input_rows,
    get_first_occurrences,
    with_occurrence_counts,
)

_QUERY_NAME = "warehouse_load"
_KEY_COLUMNS = ["review_id", "app_name"]

# Store mark listing the review folders whose keys are already in the streaming state.
_FOLDERS_IN_STATE = "warehouse_load_folders"


def load_arriving_reviews(
    scored: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and store incoming reviews, inserting missing banks; see ``jobs.load``.

    The streaming state is seeded once with the keys of stored reviews, so batches do not scan the
    warehouse. They are only checked against rows that other jobs have written since, until the
    next start adds those keys to the state.
    """
    key_folder = f"{store.path}/checkpoints/{_QUERY_NAME}_keys"
    with create_warehouse(store).transaction() as txn:
        keys = _keys_not_in_state(txn).withColumnRenamed("bank_name", "app_name")
        keys.select(*_KEY_COLUMNS).write.mode("append").parquet(key_folder)
        seeded_folders = txn.folders(REVIEWS)
        # Don't advance the mark yet: on restart, a replayed batch may run before new keys arrive.
        txn.marks.setdefault(_FOLDERS_IN_STATE, seeded_folders)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        batch = materialize(batch)
        existing_folders = set(txn.folders(REVIEWS))
        new_reviews = incoming_reviews(
            get_first_occurrences(batch.where(~is_keyless()), _KEY_COLUMNS, "row_id")
        )
        untracked_folders = existing_folders.difference(txn.marks[_FOLDERS_IN_STATE])
        if untracked_folders:
            new_reviews = deduplicate_new_rows(
                new_reviews, _keys_not_in_state(txn), REVIEW_KEY, "row_id"
            )
        txn.append(
            REVIEWS, WarehouseChange(txn).new_review_rows(materialize(new_reviews))
        )
        txn.append(QUARANTINE, get_input_rows(batch).where(is_keyless()))
        txn.marks[_FOLDERS_IN_STATE] = sorted(
            set(txn.folders(REVIEWS)) - untracked_folders.difference(seeded_folders)
        )

    known_keys = watch_parquet(
        store.spark, key_folder, scored.select(*_KEY_COLUMNS).schema
    )
    with state_on_disk(store.spark):
        stream = with_occurrence_counts(scored, _KEY_COLUMNS, known_keys)
        return commit_batches(
            stream, store, _QUERY_NAME, process_batch, interval, "update"
        )


def _keys_not_in_state(snapshot: Snapshot) -> DataFrame:
    reviews = snapshot.read(REVIEWS, without=snapshot.marks.get(_FOLDERS_IN_STATE, ()))
    return stored_by_key(snapshot.read(BANKS), reviews)
