"""Tests that operator code paths for hot keys and large tables match the default paths' results."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from starsift.models.word_vote import WordVoteModel
from starsift.operators import ranking, tfidf
from starsift.operators.joins import (
    has_rows,
    is_small,
    join_lookup,
    split_by_affected_keys,
)
from starsift.operators.lemmas import TableLemmatizer, clean_documents
from starsift.operators.polarity import Lexicon
from starsift.operators.quantiles import exact_quantiles
from starsift.operators.scoring import BatchScorer, score_reviews
from starsift.operators.skew import has_hot_key, with_range_bucket
from starsift.plans import collection, insights, sentiment, themes
from starsift.schemas import DOUBLE, LONG, STRING, schema
from starsift.scratch import materialize
from starsift.sources.tables import read_table
from tests.support import (
    assert_same_table,
    frame,
    explain_plan,
    collect_sorted,
    with_unused_terms,
)

_RNG = random.Random(3)
ROWS = [
    {
        "seq": seq,
        "key": "hot" if seq % 3 == 0 else _RNG.choice([None, *map(str, range(300))]),
        "value": _RNG.choice([0.5, _RNG.random()]),
    }
    for seq in _RNG.sample(range(3000), 3000)
]


@pytest.fixture(scope="module")
def skewed(spark):
    df = frame(spark, schema(seq=LONG, key=STRING, value=DOUBLE), ROWS)
    return materialize(df.repartition(5))


def group_values_by_key(column: str) -> dict:
    groups = defaultdict(list)
    for row in ROWS:
        groups[row["key"]].append(row[column])
    return groups


def test_row_count_checks_are_exact(skewed):
    assert is_small(skewed, 3000) and not is_small(skewed, 2999)
    assert has_rows(skewed.where("seq = 7")) and not has_rows(skewed.where("seq < 0"))


def test_skew_detection_flags_only_hot_key(skewed):
    assert (
        collect_sorted(skewed.where(has_hot_key(skewed, ["key"])), "key")
        == [("hot",)] * 1000
    )
    assert not has_rows(skewed.where(has_hot_key(skewed, ["seq"])))


def test_range_buckets_are_ordered_and_balanced(skewed):
    buckets = [
        bucket
        for _, bucket in collect_sorted(
            with_range_bucket(skewed, "seq"), "seq", "slice"
        )
    ]
    assert buckets == sorted(buckets)
    assert max(np.bincount(buckets)) < len(ROWS) / 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_standard_join(spark, skewed, how):
    keys = ["hot", None, *map(str, range(0, 400, 2))]
    lookup_df = frame(
        spark, schema(key=STRING, name=STRING), [{"key": k, "name": k} for k in keys]
    )
    joined_df = join_lookup(skewed, lookup_df, "key", how, max_rows=10)
    assert "Union" in explain_plan(joined_df)
    assert_same_table(joined_df.toArrow(), skewed.join(lookup_df, "key", how).toArrow())


@pytest.mark.parametrize(("max_rows", "ruled_out"), [(999, 0), (1000, 2000)])
def test_small_batch_prunes_unaffected_rows(skewed, max_rows, ruled_out):
    affected_df, unaffected_df = split_by_affected_keys(
        skewed, skewed.where("key = 'hot'"), ["key"], max_rows
    )
    assert (affected_df.where("key = 'hot'").count(), unaffected_df.count()) == (
        1000,
        ruled_out,
    )
    assert collect_sorted(affected_df.union(unaffected_df)) == collect_sorted(skewed)


def test_deduplication_keeps_first_row_and_counts_rows_per_key(skewed):
    first_rows = collect_sorted(
        ranking.deduplicate_by_arrival(skewed, ["key"], "seq"), "key", "seq", "copies"
    )
    assert set(first_rows) == {
        (key, min(seqs), len(seqs)) for key, seqs in group_values_by_key("seq").items()
    }


@pytest.mark.parametrize("max_broadcast", [0, 10_000])
def test_deduplication_excludes_existing_keys(skewed, max_broadcast):
    existing_df = skewed.where("key IS NULL OR key = '7'")
    new_df = ranking.deduplicate_new_rows(
        skewed, existing_df, ["key"], "seq", max_broadcast
    )
    expected = {
        key: min(seqs)
        for key, seqs in group_values_by_key("seq").items()
        if key not in (None, "7")
    }
    assert dict(collect_sorted(new_df, "key", "seq")) == expected


@pytest.mark.parametrize("n", [0, 3, 40, 1500])
def test_top_n_per_group(skewed, n):
    top_df = ranking.top_n_per_group(skewed, ["key"], ["seq"], n, "rank")
    groups = group_values_by_key("seq").values()
    expected = [
        (seq, rank) for seqs in groups for rank, seq in enumerate(sorted(seqs)[:n], 1)
    ]
    assert collect_sorted(top_df, "seq", "rank") == sorted(expected)


def test_exact_quantiles_match_numpy(skewed):
    probabilities = {
        "lowest": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "high": 0.99,
        "highest": 1.0,
    }
    actual = collect_sorted(
        exact_quantiles(skewed.where("key IS NOT NULL"), "key", "value", probabilities)
    )
    groups = group_values_by_key("value")
    assert len(actual) == len(groups) - 1
    for key, *quantiles in actual:
        assert quantiles == pytest.approx(
            np.quantile(groups[key], list(probabilities.values()))
        )


@pytest.mark.parametrize("negation", [False, True])
def test_joined_lexicon_matches_inlined_lexicon(spark, odd_dir, lexicon, negation):
    reviews_df = read_table(spark, odd_dir, "scored_reviews").select("review_text")
    joined_lexicon = Lexicon(
        read_table(spark, odd_dir, "polarity_lexicon"), max_inline=3
    )
    assert_same_table(
        joined_lexicon.measure(reviews_df, negation=negation).toArrow(),
        lexicon.measure(reviews_df, negation=negation).toArrow(),
    )


def test_joined_and_inlined_lookups_produce_same_vectors(spark, odd_dir, lemmatizer):
    group_cols = ["app_name"]
    reviews_df = (
        read_table(spark, odd_dir, "scored_reviews")
        .select(*group_cols, "review_text")
        .dropna()
    )
    lookup_tables = (
        read_table(spark, odd_dir, name) for name in ("stop_words", "word_lemmas")
    )
    inlined_df = clean_documents(reviews_df, lemmatizer)
    joined_df = clean_documents(
        reviews_df, TableLemmatizer(*lookup_tables, max_inline=0)
    )
    vocabulary = materialize(tfidf.fit_vocabulary(inlined_df, 9, group_cols))
    assert_same_table(
        tfidf.with_vectors(joined_df, vocabulary, group_cols, max_inline=0).toArrow(),
        tfidf.with_vectors(inlined_df, vocabulary, group_cols).toArrow(),
    )


def test_scoring_avoids_shuffle_and_tokenizes_once(spark, sample_dir, lexicon):
    scored_df = lexicon.measure(read_table(spark, sample_dir, "scored_reviews"))
    plan = explain_plan(scored_df.where("polarity > 0.2").select("row_id", "words"))
    assert "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    assert "EqualTo(lang,en)" in explain_plan(
        collection.locale_reviews_tagged(spark, sample_dir)
    )
    assert "review_text" not in explain_plan(
        sentiment.monthly_sentiment_by_app(spark, sample_dir)
    )
    assert "content" not in explain_plan(
        collection.reviews_per_app_total(spark, sample_dir)
    )
    top_n_plan = explain_plan(collection.newest_n_per_app(spark, sample_dir))
    assert "content" not in top_n_plan and "400, Partial" in top_n_plan


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (insights.rating_share, "scored_reviews"),
        (insights.label_share, "scored_reviews"),
        (insights.rating_counts, "scored_reviews"),
        (collection.fetch_run_manifest, "raw_reviews"),
    ],
)
def test_large_table_is_scanned_once(spark, sample_dir, query, table):
    result = query(spark, sample_dir)
    result.collect()
    plan = explain_plan(result)
    final_plan = "".join(
        re.findall("== Final Plan ==(.*?)== Initial Plan ==", plan, re.DOTALL)
    )
    scan_ids = re.findall(
        rf"\((\d+)\) Scan parquet.*\n.*\n.*\nLocation:.*/{table}.parquet", plan
    )
    assert (
        sum(f"Scan parquet  ({scan_id})" in final_plan for scan_id in set(scan_ids))
        == 1
    )


@pytest.mark.parametrize("query", [themes.tfidf_top_terms, themes.tfidf_weights])
def test_vectors_are_built_from_materialized_tokens(spark, sample_dir, query):
    assert "scored_reviews" not in explain_plan(query(spark, sample_dir))


def test_python_model_supports_large_lexicon(spark, odd_dir, tmp_path):
    large_lexicon_df = with_unused_terms(read_table(spark, odd_dir, "polarity_lexicon"))
    scorer = BatchScorer(WordVoteModel(large_lexicon_df, str(tmp_path / "votes")))
    expected = sentiment.custom_scorer_sentiment(spark, odd_dir).toArrow()
    scored_df = score_reviews(
        read_table(spark, odd_dir, "raw_reviews"), scorer, "content"
    )
    assert_same_table(scored_df.select(expected.column_names).toArrow(), expected)
