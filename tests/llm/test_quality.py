"""Test the additive model and its features using hand-computed values and held-out accuracy."""

import math

import numpy as np
import pytest

from starsift.llm.additive_model import fit_additive_model
from starsift.llm.quality import filter_by_quality, score_quality, train_quality_model
from starsift.llm.sampling import sample_labelled_documents
from starsift.llm.text_features import FEATURES, text_features
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_low_quality_text,
    labels_frame,
    documents_from_texts,
    make_prose,
    with_conflicting_columns,
)
from tests.support import explain_plan, rows_of, collect_sorted


def make_labeled_examples(seeds: range) -> tuple[list[str], list[int]]:
    labels = [int(seed % 5 > 0) for seed in seeds]
    return [
        make_prose(n, 20 + n % 200) if label else make_low_quality_text(n)
        for n, label in zip(seeds, labels)
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labeled_examples(range(500))
    return train_quality_model(
        documents_from_texts(spark, texts), labels_frame(spark, "quality", labels)
    )


def test_text_features_match_hand_computed_values():
    text = "Go go go 42!\n# Tables\n\n# Tables"
    first_features, features, empty_features = text_features(["Go", text, ""])
    assert dict(zip(FEATURES, features)) == pytest.approx(
        {
            "repeated_phrase_share": 0,
            "doubled_word_share": 1 / 8,
            "symbol_share": 2 / 23,
            "exclamation_share": 1 / 23,
            "letterless_word_share": 3 / 8,
            "capital_share": 3 / 18,
            "letter_share": 18 / 23,
            "digit_share": 2 / 23,
            "stop_share": 0,
            "short_word_share": 6 / 8,
            "repeated_word_share": 3 / 8,
            "repeated_line_share": 1 / 3,
            "finished_line_share": 1 / 3,
            "log_words": math.log1p(8),
            "log_word_length": math.log1p(23 / 8),
            "log_line_length": math.log1p(28 / 3),
        }
    )
    assert not empty_features.any() and np.array_equal(
        first_features, text_features(["Go"])[0]
    )


def test_pairwise_term_learns_xor_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)

    def accuracy(model) -> float:
        return np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])

    pairwise_model = fit_additive_model(features[:4000], labels[:4000], n_pairs=1)
    assert (
        pairwise_model.terms[-1].features == (1, 3) and accuracy(pairwise_model) > 0.97
    )
    assert accuracy(fit_additive_model(features[:4000], labels[:4000], n_pairs=0)) < 0.6


def test_additive_model_fits_nonlinear_log_odds():
    rng = np.random.default_rng(1)
    features = rng.uniform(-2, 2, (20_000, 2))
    true_probs = 1 / (
        1 + np.exp(-2 * np.sin(2 * features[:, 0]) + features[:, 1] ** 2 - 1)
    )
    fitted_model = fit_additive_model(
        features, (rng.random(20_000) < true_probs).astype(int)
    )
    assert np.abs(fitted_model.probabilities(features) - true_probs).mean() < 0.03


def test_filters_unseen_low_quality_text_and_keeps_prose(spark, model):
    texts, labels = make_labeled_examples(range(1000, 1400))
    documents = documents_from_texts(spark, texts)
    scored_df = score_quality(documents, model)
    assert "Exchange" not in explain_plan(scored_df)
    assert collect_sorted(scored_df, "doc_id", "predicted") == list(enumerate(labels))
    expected_ids = [(doc_id,) for doc_id, label in enumerate(labels) if label]
    assert collect_sorted(filter_by_quality(documents, model), "doc_id") == expected_ids


def test_sample_is_bounded_and_class_balanced(spark):
    texts, labels = make_labeled_examples(range(1000))
    input_dfs = documents_from_texts(spark, texts), labels_frame(
        spark, "quality", labels
    )
    sample = collect_sorted(
        sample_labelled_documents(*input_dfs, "quality", 200), "label", "text"
    )
    assert len(sample) == 200 and 70 < sum(label for label, _ in sample) < 130
    repartitioned_dfs = (df.repartition(5) for df in input_dfs)
    assert (
        collect_sorted(
            sample_labelled_documents(*repartitioned_dfs, "quality", 200),
            "label",
            "text",
        )
        == sample
    )


@pytest.mark.parametrize("max_documents", [100, 5000])
def test_indistinguishable_texts_score_at_class_prior(spark, max_documents):
    documents = documents_from_texts(
        spark, [str(number) for number in range(1000, 2000)]
    )
    labels = labels_frame(spark, "quality", [int(n % 10 > 0) for n in range(1000)])
    model = train_quality_model(documents, labels, max_documents=max_documents)
    assert model.probabilities(text_features(["2000"])) == pytest.approx(
        [0.9], abs=0.01
    )


def test_scores_all_edge_case_rows(spark, odd_documents, model):
    labels = with_conflicting_columns(
        labels_frame(spark, "quality", [0, 1, 0, 1, None, 7, 1, 1])
    )
    for quality_model in (
        model,
        train_quality_model(odd_documents, labels.union(labels)),
    ):
        scored_df = score_quality(odd_documents, quality_model)
        rows = rows_of(scored_df)
        assert scored_df.columns == odd_documents.columns and len(rows) == len(
            EDGE_CASE_ROWS
        )
        text_scores = {(row["text"] or "", row["score"]) for row in rows}
        assert len(text_scores) == len(dict(text_scores)) and all(
            0 <= score <= 1 for _, score in text_scores
        )
        assert [row["predicted"] for row in rows if row["doc_id"] == 6] == [1]


def test_score_defaults_to_half_without_labels(spark, no_documents):
    untrained_model = train_quality_model(
        no_documents, labels_frame(spark, "quality", [])
    )
    assert rows_of(score_quality(no_documents, untrained_model)) == []
    scored_df = score_quality(documents_from_texts(spark, ["word"]), untrained_model)
    assert collect_sorted(scored_df, "score", "predicted") == [(0.5, 1)]
