"""Tests that approximate results match exact results within their stated error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.operators import bootstrap, charts, collection, keywords
from starsift.plans import collection as collection_queries
from starsift.plans import collection_sql, insights, insights_sql
from starsift.schemas import SCORED_REVIEWS
from tests.support import frame, rows_of, run_sql, read_table_rows, collect_sorted


def test_approx_distinct_reviews_at_all_rollup_levels(spark, data_dir):
    exact_counts = run_sql(collection_sql.EXACT_DISTINCT_REVIEWS, data_dir)
    expected = {
        (row["app_id"], row["fetch_month"]): row for row in exact_counts.to_pylist()
    }
    actual = rows_of(collection_queries.approx_distinct_reviews(spark, data_dir))
    assert len(actual) == len(expected)
    for row in actual:
        exact_row = expected[row["app_id"], row["fetch_month"]]
        assert row == exact_row | {
            "reviews": pytest.approx(exact_row["reviews"], rel=0.05, abs=3)
        }


def test_distinct_estimate_ignores_duplicates_at_high_cardinality(spark):
    def estimate_distinct(num_records: int) -> int:
        reviews_df = spark.range(num_records).select(
            F.lit("app").alias("app_id"),
            (F.col("id") % 200_000).cast("string").alias("review_id"),
            F.timestamp_seconds(F.lit(0)).alias("fetched_at"),
        )
        return (
            collection.estimate_distinct_reviews(reviews_df)
            .where("app_id IS NULL")
            .first()
            .reviews
        )

    assert (
        estimate_distinct(200_000)
        == estimate_distinct(530_000)
        == pytest.approx(200_000, rel=0.03)
    )


def assert_frequent_keywords(
    actual: list[dict], exact_counts: dict[str, Counter]
) -> None:
    for side, counts in exact_counts.items():
        total = counts.total()
        rows_by_keyword = {row["keyword"]: row for row in actual if row["side"] == side}
        assert {
            word for word, count in counts.items() if count >= 0.005 * total
        } <= set(rows_by_keyword)
        for word, row in rows_by_keyword.items():
            assert row["side_mentions"] == total
            assert counts[word] >= 0.004 * total
            assert abs(row["mentions"] - counts[word]) <= 0.001 * total


def test_frequent_keywords(spark, data_dir):
    mentions = run_sql(insights_sql.KEYWORDS_PER_SIDE, data_dir)
    exact_counts = {
        row["side"]: Counter(row["keywords"]) for row in mentions.to_pylist()
    }
    assert_frequent_keywords(
        rows_of(insights.approx_frequent_keywords(spark, data_dir)), exact_counts
    )


def test_frequent_keywords_when_cardinality_exceeds_sketch_capacity(spark):
    long_tail_keyword = F.floor(F.exp(F.rand(1) * 25)).cast("string").alias("keyword")
    mentions = spark.range(400_000).select(
        F.lit("driver").alias("side"), long_tail_keyword
    )
    exact_counts = Counter(mentions.toArrow()["keyword"].to_pylist())
    actual = rows_of(keywords.estimate_frequent_keywords(mentions))
    assert len(exact_counts) > 200_000 and actual
    assert_frequent_keywords(actual, {"driver": exact_counts})


def assert_quartiles(row: dict, scores: np.ndarray) -> None:
    assert (row["scored"], row["min_sentiment"]) == (len(scores), scores.min())
    assert (
        scores.min() <= row["q1"] <= row["median"] <= row["q3"] <= row["max_sentiment"]
    )
    for name, probability in charts.QUARTILES.items():
        assert np.sum(scores < row[name]) <= (probability + 0.01) * len(scores) + 1
        assert np.sum(scores <= row[name]) >= (probability - 0.01) * len(scores) - 1


def read_scores_by_group(data_dir: str, *group_cols: str) -> dict[tuple, np.ndarray]:
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, "scored_reviews"):
        if all(row[name] is not None for name in (*group_cols, "sentiment_score")):
            groups[tuple(row[name] for name in group_cols)].append(
                row["sentiment_score"]
            )
    return {group: np.array(scores) for group, scores in groups.items()}


def test_estimated_quartiles(spark, data_dir):
    groups = read_scores_by_group(data_dir, "app_name")
    actual = rows_of(insights.approx_sentiment_quartiles(spark, data_dir))
    assert len(actual) == len(groups)
    for row in actual:
        assert_quartiles(row, groups[row["app_name"],])


def band_is_plausible(row: dict, scores: np.ndarray, n_resamples: int = 20_000) -> bool:
    values, counts = np.unique(scores, return_counts=True)
    draws = np.random.default_rng(5).multinomial(
        len(scores), counts / len(scores), n_resamples
    )
    bounds = (
        np.percentile(draws @ values / len(scores), [0.5, 6, 94, 99.5])
        + [-1e-9, 1e-9] * 2
    )
    return (
        bounds[0] <= row["band_low"] <= bounds[1]
        and bounds[2] <= row["band_high"] <= bounds[3]
    )


def test_bootstrap_confidence_intervals(spark, data_dir):
    groups = read_scores_by_group(data_dir, "app_name", "rating")
    actual = rows_of(insights.sentiment_trend_bootstrap(spark, data_dir))
    assert len(actual) == len(groups)
    within_tolerance = []
    for row in actual:
        scores = groups[row["app_name"], row["rating"]]
        assert (row["scored"], row["mean_sentiment"]) == (
            len(scores),
            pytest.approx(scores.mean()),
        )
        if len(scores) == 1:
            assert row["band_low"] is None and row["band_high"] is None
        else:
            assert scores.min() <= row["band_low"] <= row["band_high"] <= scores.max()
            within_tolerance.append(band_is_plausible(row, scores))
    assert np.mean(within_tolerance) >= 0.99


def test_large_group_confidence_intervals_are_independent_of_partitioning(spark):
    groups = {"even": [-0.9, 0.8] * 6000, "lopsided": [0.99] * 8990 + [-0.99] * 10}
    rows = [
        {"app_name": name, "rating": 5, "sentiment_score": score}
        for name, scores in groups.items()
        for score in scores
    ]
    scored_df = frame(
        spark, SCORED_REVIEWS, [row | {"row_id": i} for i, row in enumerate(rows)]
    )
    intervals_df = bootstrap.bootstrap_trend_line(scored_df)
    assert all(
        band_is_plausible(row, np.array(groups[row["app_name"]]))
        for row in rows_of(intervals_df)
    )
    repartitioned_df = bootstrap.bootstrap_trend_line(scored_df.repartition(3))
    for row_a, row_b in zip(
        collect_sorted(intervals_df), collect_sorted(repartitioned_df), strict=True
    ):
        assert row_a == pytest.approx(row_b)


def test_bootstrap_resamples_large_groups(spark):
    scores = np.random.default_rng(8).choice([-0.9, 0.1, 0.8], 50_000)
    group = {"app_name": "large", "rating": 5}
    rows = [
        group | {"row_id": i, "sentiment_score": score}
        for i, score in enumerate(scores)
    ]
    scored_df = frame(spark, SCORED_REVIEWS, rows)
    (row_a,), (row_b,) = (
        rows_of(bootstrap.bootstrap_trend_line(scored_df, seed=n)) for n in (1, 2)
    )
    assert (
        row_a["band_low"] != row_b["band_low"]
        and row_a["band_high"] != row_b["band_high"]
    )
    assert band_is_plausible(row_a, scores) and band_is_plausible(row_b, scores)
