"""Tests that queries on empty tables return no rows, totals only, or a descriptive error."""

from functools import partial

import pytest

from starsift.errors import InputError
from starsift.plans.catalog import all_queries
from starsift.schemas import TABLES
from tests.support import selected_names, started_early, collect_sorted, write_table

QUERIES = all_queries()

EXPECTED_ERRORS = {
    "clean_theme_text": "any text left",
    "theme_job": "any text left",
    "scored_folder_union": "No file ending in _cleaned.csv",
    "insights_report": "No file ending in _cleaned.csv",
    "insights_with_negation": "No file ending in _cleaned.csv",
    "train_sentiment_scorer": "no example is labelled",
    "learned_sentiment_scoring": "no example is labelled",
}
EXPECTED_TOTALS = {
    "approx_distinct_reviews": [(None, None, 0, 0)],
    "reviews_per_app_total": [(True, None, 0, 0)],
    "bias_checks": [
        ("mean_length", None, 50.0, False),
        ("negative_share", None, 0.6, False),
        ("one_star_share", None, 0.4, False),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-tables")
    for table, schema in TABLES.items():
        write_table(folder / f"{table}.parquet", schema, [])

    def run_query(name: str) -> list[tuple]:
        return collect_sorted(QUERIES[name](spark, str(folder)))

    with started_early(
        {name: partial(run_query, name) for name in selected_names(request)}
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(results, name):
    if name in EXPECTED_ERRORS:
        with pytest.raises(InputError, match=EXPECTED_ERRORS[name]):
            results[name].result()
    else:
        assert results[name].result() == EXPECTED_TOTALS.get(name, [])
