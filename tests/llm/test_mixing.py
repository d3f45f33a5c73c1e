"""Test source mixing against hand-computed targets and a plain Python loop over the documents."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starsift.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from starsift.llm.running_totals import with_exclusive_running_total
from tests.llm.corpora import EDGE_CASE_ROWS, make_document, documents_frame
from tests.support import explain_plan, rows_of, collect_sorted

# Document sizes in words. The data is skewed: "hot" holds most rows, many of the same size.
SIZES_BY_SOURCE = {
    "hot": [10] * 400 + list(range(1, 201)),
    "mid": [7 + n % 40 for n in range(200)],
    "tiny": [3, 97],
}


@pytest.fixture(scope="module")
def documents(spark):
    source_sizes = [
        (source, size) for source, sizes in SIZES_BY_SOURCE.items() for size in sizes
    ]
    rows = [
        make_document(i, "w " * size, source=source)
        for i, (source, size) in enumerate(source_sizes)
    ]
    return documents_frame(spark, rows)


def weights_frame(spark, **weights: float):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def group_by_source(plan) -> dict[str, list[dict]]:
    groups = defaultdict(list)
    for row in rows_of(plan):
        groups[row["source"]].append(row)
    return groups


def test_sampled_source_sizes_approximate_capped_targets(spark, documents):
    plan = plan_mix(
        documents, weights_frame(spark, hot=1.0, mid=1.0, tiny=8.0, absent=5.0)
    )
    assert "Python" not in explain_plan(plan) and "Arrow" not in explain_plan(plan)
    # The tiny source is capped at 300 of the 29,500 words. The other two split the remainder.
    targets = {"hot": 14_600, "mid": 14_600, "tiny": 300}
    for source, rows in group_by_source(plan).items():
        rate = targets[source] / sum(SIZES_BY_SOURCE[source])
        assert {(r["source_size"], r["target"]) for r in rows} == {
            (sum(SIZES_BY_SOURCE[source]), targets[source])
        }
        assert {row["copies"] for row in rows} <= {math.floor(rate), math.ceil(rate)}
        sampled_words = sum(row["copies"] * row["size"] for row in rows)
        assert abs(sampled_words - targets[source]) <= max(SIZES_BY_SOURCE[source])
        # Systematic sampling keeps each size-ordered prefix within one copy of its expected count.
        for max_size in set(SIZES_BY_SOURCE[source]):
            prefix_copies = [row["copies"] for row in rows if row["size"] <= max_size]
            assert abs(sum(prefix_copies) - rate * len(prefix_copies)) < 1 + 1e-6


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, documents):
    plan = plan_mix(documents, weights_frame(spark, hot=1.0, mid=2.0, tiny=7.0))
    assert dict(collect_sorted(plan, "source", "target")) == {
        "hot": 13_300,
        "mid": 15_900,
        "tiny": 300,
    }


def test_sources_with_zero_or_missing_weight_are_excluded_even_if_under_budget(
    spark, documents
):
    plan = plan_mix(
        documents, weights_frame(spark, mid=0.0, tiny=1.0), budget=0.5, max_repeats=2
    )
    assert set(collect_sorted(plan, "source", "copies")) == {
        ("hot", 0),
        ("mid", 0),
        ("tiny", 2),
    }


def test_sampling_depends_on_seed_but_not_partitioning(spark, documents):
    weights = weights_frame(spark, hot=1.0, mid=1.0)
    plan = collect_sorted(plan_mix(documents, weights))
    assert collect_sorted(plan_mix(documents.repartition(7), weights)) == plan
    assert collect_sorted(plan_mix(documents, weights, seed=1)) != plan


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "src10", "src2", "é", "￿", "😀", None]
    documents = documents_frame(
        spark, [make_document(0, "", source=source) for source in sources[::-1] * 2]
    )
    assert dict(collect_sorted(assign_cyclic_weights(documents, [5, 2, 1]))) == dict(
        zip(sources, [5, 2, 1] * 3)
    )


def test_edge_case_rows_are_planned_and_replicated_unchanged(odd_documents):
    plan = plan_mix(odd_documents, assign_cyclic_weights(odd_documents, [5, 2, 1]))
    plan_by_key = {(row["doc_id"], row["source"]): row for row in rows_of(plan)}
    assert {
        key: row["size"] for key, row in plan_by_key.items() if row["size"] != 120
    } == {
        **{(1, "web"): 240, (6, "web"): 150_000, (-8, "web"): 6, (None, None): 0},
        **{(blank_id, "web"): 0 for blank_id in (3, 4, 5)},
    }
    assert plan_by_key[7, None]["copies"] == plan_by_key[2, "books"]["copies"] == 3

    mixed = apply_mix(odd_documents, plan)
    assert mixed.columns == odd_documents.columns
    expected = Counter()
    for row in EDGE_CASE_ROWS:
        expected[row["doc_id"], row["text"]] += plan_by_key[
            row["doc_id"], row["source"]
        ]["copies"]
    assert Counter(collect_sorted(mixed, "doc_id", "text")) == +expected
    assert set(collect_sorted(mixed, "copies", "key", "row")) == {("mine",) * 3}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_an_empty_mix(spark, texts):
    documents = documents_frame(
        spark, [make_document(i, text) for i, text in enumerate(texts)]
    )
    plan = plan_mix(documents, assign_cyclic_weights(documents, [1]))
    assert collect_sorted(plan, "target", "copies") == [(0, 0)] * len(texts)
    assert rows_of(apply_mix(documents, plan)) == []


def test_running_totals_carry_across_range_partitions_of_a_skewed_group(spark):
    df = spark.range(3000).selectExpr("id", "nullif(least(id % 3, 1), 0) AS group")
    totals, expected = Counter(), []
    for value, group in collect_sorted(df):
        expected.append((value, group, totals[group]))
        totals[group] += value
    actual = with_exclusive_running_total(df, "before", F.col("id"), ["id"], ["group"])
    assert collect_sorted(actual) == expected
