"""Test the subword model's accuracy on unseen texts and unseen spellings."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from starsift.llm.subword_model import hash_subwords
from starsift.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    labels_frame,
    documents_from_texts,
    make_prose,
    with_conflicting_columns,
)
from tests.support import explain_plan, rows_of, collect_sorted

# Synthetic insults, plus misspellings that do not appear in the training data.
INSULTS = ["grobnaxit", "zuvkrimp", "flamjupod"]
MISSPELLED_INSULTS = ["grobnaxxit", "ZUVKRIMPS", "fflamjupod"]


def insulting(seed: int, insults: list[str] = INSULTS, words: int = 100) -> str:
    rng = random.Random(seed)
    tokens = make_prose(seed, words).split()
    for position in rng.sample(range(words), words // 25):
        tokens[position] = rng.choice(insults)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def training(spark):
    labels = [int(seed % 5 == 0) for seed in range(400)]
    texts = [
        insulting(seed) if is_toxic else make_prose(seed)
        for seed, is_toxic in enumerate(labels)
    ]
    return documents_from_texts(spark, [*texts, insulting(1)]), labels_frame(
        spark, "toxic", [*labels, None]
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def predictions(spark, model, texts: list[str]) -> list[int]:
    scored_df = score_toxicity(documents_from_texts(spark, texts), model)
    assert "Exchange" not in explain_plan(scored_df)
    return [
        predicted for _, predicted in collect_sorted(scored_df, "doc_id", "predicted")
    ]


def test_subwords_are_character_ngrams_of_padded_words():
    texts = ["A banana, BANANAS & 2 é", "", "x"]
    bucket_counts = [Counter() for _ in texts]
    for buckets, text_indices in hash_subwords(texts):
        for bucket, text_index in zip(buckets, text_indices):
            bucket_counts[text_index][bucket] += 1
    for text, buckets in zip(texts, bucket_counts):
        padded_words = [f" {word} " for word in re.findall(r"\w+", text.lower())]
        ngram_counts = Counter(
            w[i : i + n]
            for w in padded_words
            for n in range(3, 7)
            for i in range(len(w) - n + 1)
        )
        assert sorted(buckets.values()) == sorted(ngram_counts.values())


def test_classifies_unseen_texts(spark, model):
    seeds = range(1000, 1200)
    texts = [
        *map(insulting, seeds),
        *(make_prose(seed, 1 + seed % 150) for seed in seeds),
    ]
    assert predictions(spark, model, texts) == [1] * 200 + [0] * 200


def test_detects_unseen_misspellings(spark, model):
    texts = [insulting(seed, MISSPELLED_INSULTS) for seed in range(1000, 1100)]
    assert np.mean(predictions(spark, model, texts)) >= 0.9


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = make_prose(1, 30_000)
    assert predictions(
        spark, model, [clean_text, f"{clean_text} {' '.join(INSULTS * 500)}"]
    ) == [0, 1]


def test_model_is_independent_of_partitioning(training, model):
    retrained_model = train_toxicity_model(*(df.repartition(5) for df in training))
    assert np.array_equal(retrained_model.vectors, model.vectors)


def test_scores_match_class_prior_despite_balanced_sampling(spark):
    documents = documents_from_texts(spark, ["." * length for length in range(1000)])
    labels = labels_frame(spark, "toxic", [int(n % 10 == 0) for n in range(1000)])
    model = train_toxicity_model(documents, labels, max_documents=100)
    assert model.probabilities(["..."])[0, 1] == pytest.approx(0.1, abs=0.01)


def test_scores_all_edge_case_rows(spark, odd_documents, model):
    labels = with_conflicting_columns(
        labels_frame(spark, "toxic", [0, 1, 0, 1, None, 7, 0, 0])
    )
    for toxicity_model in (
        model,
        train_toxicity_model(odd_documents, labels.union(labels)),
    ):
        scored_df = score_toxicity(odd_documents, toxicity_model)
        rows = rows_of(scored_df)
        assert scored_df.columns == odd_documents.columns and len(rows) == len(
            EDGE_CASE_ROWS
        )
        text_scores = {(row["text"] or "", row["score"]) for row in rows}
        assert len(text_scores) == len(dict(text_scores)) and all(
            0 <= score <= 0.5 for _, score in text_scores
        )


def test_score_defaults_to_half_without_labels(spark, no_documents):
    untrained_model = train_toxicity_model(
        no_documents, labels_frame(spark, "toxic", [])
    )
    assert rows_of(score_toxicity(no_documents, untrained_model)) == []
    assert collect_sorted(
        score_toxicity(documents_from_texts(spark, ["word"]), untrained_model), "score"
    ) == [(0.5,)]
