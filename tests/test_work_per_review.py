"""Tests that per-review transformations run in batches and produce exact results."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.operators import keywords, kmeans, tfidf
from starsift.operators.lemmas import TableLemmatizer
from starsift.operators.polarity import Lexicon
from starsift.operators.vector_block import VectorBlock
from starsift.scratch import materialize
from starsift.sinks import files
from tests.support import explain_plan, collect_sorted

# Synthetic tokens covering edge cases: null, too short, non-Latin, and a bigram collision.
_TOKENS = [None, "", "a", "😀", "ጥሩ", "slow", "login", "slow login", "easy", "pay"]
_RNG = random.Random(5)
DOCUMENTS = [
    (0, "a", None),
    *(
        (
            doc_id,
            _RNG.choice(["a", "b", "", None]),
            _RNG.choices(_TOKENS, k=_RNG.randint(0, 9)),
        )
        for doc_id in range(1, 400)
    ),
]
GROUP_COLUMNS = ["app_name"]


@pytest.fixture(scope="module")
def documents(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    schema = "number int, app_name string, tokens array<string>"
    return materialize(session.createDataFrame(DOCUMENTS, schema))


@pytest.fixture(scope="module")
def reviews(documents):
    """Synthetic reviews covering every ASCII character, non-Latin scripts and invalid UTF-8."""
    rng = random.Random(8)
    words = [
        "Good",
        "bad",
        "edge",
        "near",
        "low",
        "the",
        "apps",
        "ጥሩ",
        "İ",
        "\u212a",
        "😀",
        "\xa0",
    ]
    fragments = [*map(str.encode, words), *[b" "] * 12, b"-", b"\xff"]
    texts = [
        None,
        *(b"good%cbad edge%c" % (code, code) for code in range(128)),
        *[b""] * 80,
    ]
    texts += [
        b"".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(1500)
    ]
    rows = [(doc_id, rng.choice("ab"), text) for doc_id, text in enumerate(texts)]
    raw_df = documents.sparkSession.createDataFrame(
        rows, "number int, app_name string, raw binary"
    )
    return materialize(
        raw_df.selectExpr("number", "app_name", "string(raw) AS review_text")
    )


def test_batched_polarities_and_mentions_match_join_results(reviews):
    values = {"good": 0.7, "bad": -0.6, "ጥሩ": 0.9, "": 1.0, "k": 0.3}
    values |= {"edge": 0.2000000005, "near": 0.20000000049, "low": -0.2000000005}
    entries = reviews.sparkSession.createDataFrame(
        list(values.items()), ["term", "polarity"]
    )
    batched = Lexicon(entries)
    joined = Lexicon(entries, max_inline=0)
    expected = collect_sorted(batched.measure(reviews), "number", "polarity")
    assert (
        collect_sorted(batched.with_polarity(reviews), "number", "polarity") == expected
    )
    mentions = keywords.count_mentions_by_app(reviews, batched)
    assert "lambdafunction" not in explain_plan(mentions)
    assert collect_sorted(mentions) == collect_sorted(
        keywords.count_mentions_by_app(reviews, joined)
    )


def test_batched_lemmas_match_join_results(reviews):
    create_df = reviews.sparkSession.createDataFrame
    lookups = create_df([("the",)], ["word"]), create_df(
        [("apps", "the")], ["surface", "lemma"]
    )
    batched = TableLemmatizer(*lookups).tokenize(reviews, "review_text")
    joined = TableLemmatizer(*lookups, max_inline=0).tokenize(reviews, "review_text")
    assert "lambdafunction" not in explain_plan(batched)
    assert collect_sorted(batched, "number", "tokens") == collect_sorted(
        joined, "number", "tokens"
    )


def test_terms_are_counted_without_explode(documents):
    term_freq, doc_freq = Counter(), Counter()
    for _, app, tokens in DOCUMENTS:
        unigrams = [token for token in tokens or [] if token and len(token) > 1]
        app_terms = [
            (app, term) for term in (*unigrams, *map(" ".join, pairwise(unigrams)))
        ]
        term_freq.update(app_terms)
        doc_freq.update(set(app_terms))
    counts = tfidf.count_terms(documents, GROUP_COLUMNS)
    assert "Generate" not in explain_plan(counts)
    expected = [(*key, term_freq[key], doc_freq[key]) for key in term_freq]
    assert Counter(collect_sorted(counts)) == Counter(expected)


@pytest.mark.parametrize("by", [[], GROUP_COLUMNS])
def test_batched_vectorization_avoids_shuffle_and_matches_join_results(documents, by):
    vocabulary = materialize(
        tfidf.fit_vocabulary(documents.where("NOT app_name <=> 'b'"), 20, by)
    )
    batched = tfidf.with_vectors(documents, vocabulary, by)
    joined = tfidf.with_vectors(documents, vocabulary, by, max_inline=0)
    assert "lambdafunction" not in explain_plan(
        batched
    ) and "Exchange" not in explain_plan(batched)
    null_tokens_row, *other_rows = sorted(batched.collect())
    assert (null_tokens_row.positions, null_tokens_row.weights) == (None, None)
    assert other_rows == sorted(joined.collect())[1:]


def test_documents_without_terms_get_empty_vectors(documents):
    no_terms_df = documents.withColumn("tokens", F.lit(["a"]))
    vocabulary = materialize(tfidf.fit_vocabulary(no_terms_df, 5))
    vectors = tfidf.with_vectors(no_terms_df, vocabulary).select("positions", "weights")
    assert vocabulary.count() == 0 and vectors.collect() == [([], [])] * len(DOCUMENTS)


def test_ungrouped_vectorization_rejects_per_app_vocabulary(documents):
    with pytest.raises(InputError, match="two different values"):
        tfidf.with_vectors(
            documents, tfidf.fit_vocabulary(documents, 20, GROUP_COLUMNS)
        )


def test_vector_blocks_are_serialized_as_binary(spark):
    schema = "corpus string, number int, positions array<int>, weights array<double>"
    vectors = spark.createDataFrame([("all", 1, [0, 2], [0.6, 0.8])], schema)
    block_counts = vectors.select("corpus", F.lit(1).alias("blocks"))
    blocks = kmeans._partition_into_blocks(vectors, block_counts, ["number"], seed=1)
    assert [dtype for _, dtype in blocks.drop("corpus", "block").dtypes] == [
        "binary"
    ] * 3
    assert kmeans._deserialize_block(blocks.first(), 3).point(0).tolist() == [
        0.6,
        0,
        0.8,
    ]


def test_distances_are_recomputed_only_for_changed_centroids(monkeypatch):
    points = np.eye(3)
    block = VectorBlock.of_dense(points, np.ones(3))
    original_fn, calls = block._squared_distances, []
    monkeypatch.setattr(
        block, "_squared_distances", lambda c: calls.append(c) or original_fn(c)
    )
    assert block.nearest(points[[0, 1]])[0].tolist() == [0, 1, 0]
    labels, squared_dists = block.nearest(points[[0, 2]])
    assert (labels.tolist(), squared_dists.tolist(), len(calls)) == (
        [0, 0, 1],
        [0, 2, 0],
        3,
    )


def test_csv_export_partitions_apps_in_proportion_to_row_count(spark, tmp_path):
    session, num_partitions = spark.newSession(), 16
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    app_expr = "if(id < 2000, 'large', concat('small', id % 10)) AS app_name"
    files.write_csv_by_app(
        session.range(4000).selectExpr("id", app_expr), f"{tmp_path}/csv"
    )
    output_files = list(tmp_path.glob("csv/*/*.csv"))
    assert len(output_files) <= 11 + 2 * num_partitions
    assert (
        sum("large" in path.parent.name for path in output_files) >= num_partitions / 2
    )
    actual_df = spark.read.csv(f"{tmp_path}/csv", "id long", header=True)
    assert collect_sorted(actual_df, "id") == [(row_id,) for row_id in range(4000)]
