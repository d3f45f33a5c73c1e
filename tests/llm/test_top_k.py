"""Test the top-k threshold algorithm against brute-force scoring of all pairs."""

import math
from itertools import zip_longest

import numpy as np
import pytest

from starsift.llm.top_k import SortedLists, quantize, top_inner_products
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_sorted

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries.items()):
        scores = [
            (-sum(a * b for a, b in zip_longest(query, vector, fillvalue=0)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return results


@pytest.mark.parametrize(
    ("dimensions", "span"), [(1, 2), (2, 3), (3, 100), (20, 2), (4, 2**29)]
)
def test_search_matches_brute_force_with_ties_and_negative_values(dimensions, span):
    rng = np.random.default_rng(dimensions)
    vectors = rng.integers(-span, span, (300, dimensions))
    ids = np.arange(300) * 3
    candidates = dict(zip(ids.tolist(), vectors.tolist()))
    for query_slice in (slice(0, 1), slice(1, 2), slice(0, 60)):
        actual = SortedLists(ids, vectors).search(
            ids[query_slice], vectors[query_slice], 5
        )
        expected = brute_force(
            {i: candidates[i] for i in ids[query_slice]}, candidates, 5
        )
        assert actual.T.tolist() == [
            [query_id, vec_id, score] for query_id, _, vec_id, score in expected
        ]


def test_search_terminates_early_when_bound_allows():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    index = SortedLists(np.arange(20_000), vectors)
    index.search(np.array([-1]), np.array([[5, -3, 2]]), 5)
    assert index.scores_computed < 20_000 / 2


def test_search_raises_on_int64_overflow():
    vectors = np.full((2, 2), 2**40)
    with pytest.raises(OverflowError):
        SortedLists(np.arange(2), vectors).search(np.arange(2), vectors, 1)


@pytest.mark.parametrize(("shard_rows", "block_rows"), [(8192, 8192), (70, 9)])
def test_result_is_independent_of_shard_and_block_size(spark, shard_rows, block_rows):
    vectors = np.random.default_rng(3).integers(-5, 6, (600, 6))
    vectors[::3] = vectors[0]
    candidates = dict(enumerate(vectors.tolist()))
    df = spark.createDataFrame(list(candidates.items()), VECTORS_SCHEMA)
    sizes = 64 * shard_rows, 64 * block_rows
    result_df = top_inner_products(df.where("vec_id % 20 = 0"), df, 5, *sizes)
    queries = {i: vector for i, vector in candidates.items() if i % 20 == 0}
    assert collect_sorted(result_df) == brute_force(queries, candidates, 5)


def test_handles_edge_case_vectors(spark):
    valid_vectors = {-1: [1, 2], 0: [], 2: [3], 3: [0, 0, 0], 4: [-1, 5, 7]}
    edge_case_rows = [(-1, [1, 2]), (2, [1]), (5, None), (6, [1, None]), (None, [9, 9])]
    df = with_conflicting_columns(
        spark.createDataFrame([*valid_vectors.items(), *edge_case_rows], VECTORS_SCHEMA)
    )
    assert collect_sorted(top_inner_products(df, df, 9, 2, 2)) == brute_force(
        valid_vectors, valid_vectors, 9
    )


def test_returns_no_rows_without_queries_or_other_candidates(spark):
    df = spark.createDataFrame([(1, [1])], VECTORS_SCHEMA)
    for queries, candidates in ((df, df), (df.limit(0), df), (df, df.limit(0))):
        assert collect_sorted(top_inner_products(queries, candidates, 5)) == []


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [[0.5, -0.001, 0.999], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = spark.createDataFrame(
        list(enumerate(embeddings)), "n int, embedding array<float>"
    )
    actual = [
        vector for _, vector in collect_sorted(df.select("n", quantize("embedding")))
    ]
    assert actual == [[128, -1, 255], [], None, None, None, None]
