"""Tests comparing every query that has a SQL equivalent with DuckDB on sample and edge-case data."""

from functools import partial
from importlib import import_module

import pytest

from starsift.plans.catalog import all_queries
from tests.support import (
    assert_same_table,
    explain_plan,
    run_sql,
    selected_names,
    started_early,
)

QUERIES = all_queries()


def _iter_sql_statements():
    for name, query in QUERIES.items():
        sql_namespace = vars(import_module(f"{query.__module__}_sql"))
        if sql := sql_namespace.get(name.upper()):
            yield name, (sql, ())
        elif sql := sql_namespace.get(f"{name.upper()}_WITHOUT_IDS"):
            yield name, (sql, ("id", "bank_id"))


STATEMENTS = dict(_iter_sql_statements())

# Approximate queries, trained models and free-text results are tested separately.
WITHOUT_SQL = {
    "approx_distinct_reviews",
    "approx_frequent_keywords",
    "approx_sentiment_quartiles",
    "sentiment_trend_bootstrap",
    "train_sentiment_scorer",
    "learned_sentiment_scoring",
    "themes",
    "theme_terms",
    "theme_sentiment_by_app",
    "theme_examples",
    "assign_saved_themes",
    "theme_count_sweep",
    "theme_job",
    "keyword_star_effects",
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    def run_query(name: str):
        result = QUERIES[name](spark, data_dir)
        _, ignored_cols = STATEMENTS[name]
        return explain_plan(result), result.drop(*ignored_cols).toArrow()

    with started_early(
        {name: partial(run_query, name) for name in selected_names(request)}
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, data_dir, name):
    sql, _ = STATEMENTS[name]
    expected = run_sql(sql, data_dir)
    plan, actual = results[name].result()
    assert expected.num_rows > 0
    assert_same_table(actual, expected)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan
