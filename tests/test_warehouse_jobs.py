"""Tests for Parquet and database warehouse load and repair jobs. SQL tests verify the rows."""

import pytest

from starsift.jobs import repair
from starsift.plans import inputs
from starsift.sources.tables import read_table
from tests.support import (
    at,
    rows_of,
    read_table_rows,
)

NOW = at("2025-07-01 12:00:00")
HEADER = "Bank/App Name,Review Text,Rating\n"


@pytest.fixture
def held(spark, odd_dir):
    return inputs.new_warehouse(spark, odd_dir)


@pytest.fixture
def archive(spark, odd_dir):
    return read_table(spark, odd_dir, "scored_reviews")


def assert_only_matching_rows_updated(
    data_dir: str, rows: list[dict], predicate
) -> None:
    original_by_id = {
        row["id"]: row for row in read_table_rows(data_dir, "stored_reviews")
    }
    assert any(map(predicate, rows))
    for row in rows:
        original = original_by_id[row["id"]]
        assert row["created_at"] == original["created_at"]
        assert row["updated_at"] == (NOW if predicate(row) else original["updated_at"])


def test_backfill_scores_is_idempotent(odd_dir, held, scorer):
    backfilled = rows_of(repair.backfill_scores(held, scorer, NOW))
    assert_only_matching_rows_updated(odd_dir, backfilled, lambda row: row["filled"])
    assert repair.backfill_scores(held, scorer).where("filled").count() == 0
