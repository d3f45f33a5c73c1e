"""Tests that streaming queries produce consistent tables across micro-batches and restarts."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from starsift.operators.scoring import LexiconScorer
from starsift.plans import inputs
from starsift.schemas import RAW_REVIEWS, SCORED_REVIEWS
from starsift.sinks.store import Store
from starsift.sources.folders import watch_parquet
from starsift.sources.tables import read_table
from starsift.streaming import running_totals
from starsift.streaming.commits import commit_batches, state_on_disk
from tests.support import (
    collect_sorted,
    write_table,
)


def simulate_crash_after_commit(store: Store, batch_id: int) -> None:
    """Delete the batch's checkpoint commit files to mimic a crash right after the store commit."""
    for commit_file in Path(store.path).glob(f"checkpoints/*/commits/*{batch_id}*"):
        commit_file.unlink()


def test_keyword_outside_candidate_set_can_enter_top_keywords(
    spark, lexicon, store, tmp_path
):
    top_counts = {f"lead{n:02}": 30 + n for n in range(11)}
    batches = [
        top_counts | {"late": 3},
        {"late": 10, "lead00": 1},
        {"late": 10},
        {"late": 10},
    ]
    totals = Counter()
    for batch_id, counts in enumerate(batches):
        words = ["good", *Counter(counts).elements()]
        record = {"content": " ".join(words)}
        write_table(tmp_path / "in" / f"{batch_id}.parquet", RAW_REVIEWS, [record])
        stream = watch_parquet(spark, str(tmp_path / "in"), RAW_REVIEWS)
        running_totals.keep_top_keywords(
            stream, lexicon, store, contenders=11
        ).awaitTermination()
        totals.update(words)
        expected = sorted(totals.items(), key=lambda pair: (-pair[1], pair[0]))[:10]
        top_keywords = collect_sorted(store.read(running_totals.TOP_KEYWORDS))
        assert [row[2:] for row in top_keywords] == expected
        assert len(store.snapshot().folders("keyword_counts")) == [1, 2, 3, 1][batch_id]


@pytest.fixture
def copying(spark, store, tmp_path):
    write_table(tmp_path / "in" / "0.parquet", RAW_REVIEWS, [{"ingest_seq": 1}])

    def run_stream(before_commit=lambda: None) -> None:
        def append_batch(txn, batch_df) -> None:
            txn.append("copy", batch_df)
            before_commit()

        stream = watch_parquet(spark, str(tmp_path / "in"), RAW_REVIEWS)
        commit_batches(stream, store, "copy", append_batch).awaitTermination()

    return run_stream


def test_uncommitted_batch_is_replayed_on_restart(store, copying):
    with pytest.raises(StreamingQueryException):
        copying(before_commit=lambda: 1 / 0)
    assert store.snapshot().names() == []
    copying()
    assert collect_sorted(store.read("copy"), "ingest_seq") == [(1,)]


def test_missing_checkpoint_raises_instead_of_double_counting(store, copying):
    with store.transaction() as txn:
        txn.marks["copy"] = ("id of a query whose checkpoint is gone", 5)
    with pytest.raises(StreamingQueryException, match="checkpoint of 'copy'"):
        copying()


def test_state_on_disk_restores_state_store_provider(spark):
    session = spark.newSession()
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with state_on_disk(session):
        assert "RocksDB" in session.conf.get(provider_key)
    assert "RocksDB" not in session.conf.get(provider_key)
