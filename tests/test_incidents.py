"""Tests for complaint spikes, most upvoted complaints and keyword effects on star ratings."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from starsift.operators.incidents import detect_complaint_spikes
from starsift.plans import incidents, insights
from starsift.schemas import EXPORT, TABLES
from tests.support import (
    at,
    frame,
    rows_of,
    read_table_rows,
    collect_sorted,
    write_table,
)
from tests.test_themes import DenseCorpus, tokenizer

FIRST_DAY = date(2025, 1, 1)


def collect_spikes(spark, lexicon, complaints_per_day: dict[int, int]) -> list[tuple]:
    rows = [
        {
            "app_name": "A",
            "review_date": FIRST_DAY + timedelta(day),
            "review_text": "bad",
        }
        for day in Counter(complaints_per_day).elements()
    ]
    spikes_df = detect_complaint_spikes(frame(spark, EXPORT, rows), lexicon)
    columns = ("review_date", "complaints", "usual_complaints")
    return [
        ((day - FIRST_DAY).days, *metrics)
        for day, *metrics in collect_sorted(spikes_df, *columns)
    ]


def test_constant_series_has_no_spikes_even_with_placeholder_date(spark, lexicon):
    baseline = dict.fromkeys(range(60), 10)
    placeholder_day = (date(1970, 1, 1) - FIRST_DAY).days
    assert collect_spikes(spark, lexicon, baseline) == []
    assert collect_spikes(spark, lexicon, baseline | {placeholder_day: 5}) == []


def test_spike_detection_requires_one_week_of_history(spark, lexicon):
    baseline = dict.fromkeys(range(60), 10)
    assert collect_spikes(spark, lexicon, baseline | {7: 30, 50: 29}) == [(7, 30, 10.0)]
    assert collect_spikes(spark, lexicon, baseline | {6: 100, 50: 30}) == [
        (50, 30, 10.0)
    ]


def test_missing_days_after_first_review_count_as_zero_complaints(spark, lexicon):
    sparse_counts = {0: 10, 10: 3, 100: 2, 200: 4}
    assert collect_spikes(spark, lexicon, sparse_counts) == [
        (10, 3, 1.0),
        (200, 4, 0.0),
    ]


def test_refetched_review_with_more_upvotes_ranks_higher(spark, tmp_path):
    fetches = [("rising", 1), ("steady", 5), ("rising", 9)]
    review = {"app_id": "a", "content": "slow", "reviewed_at": at("2025-01-01")}
    tables = {
        "raw_reviews": [
            review | {"ingest_seq": seq, "review_id": review_id, "thumbs_up": upvotes}
            for seq, (review_id, upvotes) in enumerate(fetches)
        ],
        "store_apps": [{"app_id": "a", "app_name": "A"}],
        "polarity_lexicon": [{"term": "slow", "polarity": -0.5}],
    }
    for name, rows in tables.items():
        write_table(tmp_path / f"{name}.parquet", TABLES[name], rows)
    complaints_df = incidents.endorsed_complaints(spark, str(tmp_path))
    assert collect_sorted(complaints_df, "example_rank", "review_id", "thumbs_up") == [
        (1, "rising", 9),
        (2, "steady", 5),
    ]


def test_star_effects_match_dense_ridge_regression(spark, data_dir):
    tokenize = tokenizer(data_dir)
    reviews_by_app = defaultdict(list)
    expected = {}
    for row in read_table_rows(data_dir, "scored_reviews"):
        if row["app_name"] is not None and row["rating"] in range(1, 6):
            reviews_by_app[row["app_name"]].append(
                (tokenize(row["review_text"]), row["rating"])
            )
    for app, reviews in reviews_by_app.items():
        documents, ratings = zip(*reviews)
        corpus = DenseCorpus(list(documents), size=100)
        has_term = corpus.vectors > 0
        n_terms = len(corpus.terms)
        # Apply the L2 penalty by adding one row per term that shrinks its coefficient toward 0.
        design_matrix = np.block(
            [[np.ones((len(ratings), 1)), has_term], [np.eye(n_terms + 1)[1:]]]
        )
        intercept, *coefficients = np.linalg.lstsq(
            design_matrix, [*ratings, *[0] * n_terms]
        )[0]
        for term, count, coefficient in zip(
            corpus.terms, has_term.sum(axis=0), coefficients
        ):
            expected[app, term] = pytest.approx(
                [count, coefficient, intercept], abs=1e-6
            )
    rows = rows_of(insights.keyword_star_effects(spark, data_dir))
    assert len(rows) == len(expected)
    assert {
        (app, term): metrics for app, term, *metrics in map(dict.values, rows)
    } == expected
