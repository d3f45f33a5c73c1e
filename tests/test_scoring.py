"""Tests for pluggable scorers: user-supplied, pretrained and trained models."""

import json
import math
import sys
from datetime import date, timedelta
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.jobs.learning import learn_lexicon, train_and_evaluate
from starsift.models.classifier import (
    ClassifierScorer,
    filter_labelled_reviews,
    split_by_date,
)
from starsift.models.pretrained import OnnxSentimentModel, SpacyLemmas
from starsift.operators.lemmas import ModelLemmatizer, clean_documents
from starsift.operators.polarity import Lexicon
from starsift.operators.scoring import BatchScorer, score_reviews
from starsift.plans import sentiment
from starsift.schemas import SCORED_REVIEWS
from starsift.sources.tables import read_table
from tests.support import csv_rows, frame, rows_of, read_table_rows, collect_sorted
from tests.tiny_model import build_word_sum_model


def reviews_frame(spark, *texts):
    rows = [
        {"row_id": row_id, "review_text": text} for row_id, text in enumerate(texts)
    ]
    return frame(spark, SCORED_REVIEWS, rows).coalesce(1)


def collect_predictions(reviews, scorer) -> list[tuple]:
    scored = score_reviews(reviews, scorer)
    return [
        row[1:]
        for row in collect_sorted(
            scored, "row_id", "sentiment_label", "sentiment_score"
        )
    ]


def test_batch_scorer_passes_untruncated_texts_and_skips_blanks(spark):
    def model(texts):
        assert 0 < len(texts) <= 2 and all(text.strip() for text in texts)
        return [(text.split()[0], 1 / len(text)) for text in texts]

    reviews = reviews_frame(
        spark, "POSITIVE", None, "\u00a0", "no", "positive", "x " * 50_000
    )
    assert collect_predictions(reviews, BatchScorer(model, batch_size=2)) == [
        ("POSITIVE", 0.125),
        (None, None),
        (None, None),
        ("no", -0.5),
        ("positive", -0.125),
        ("x", -0.00001),
    ]


@pytest.mark.parametrize("answers", [1, 3])
def test_batch_scorer_raises_on_result_count_mismatch(spark, answers):
    scorer = BatchScorer(lambda texts: [("POSITIVE", 1.0)] * answers)
    with pytest.raises(
        PythonException, match=f"returned {answers} results for 2 texts"
    ):
        score_reviews(reviews_frame(spark, "one", "two"), scorer).collect()


def test_scoring_preserves_input_columns(spark, scorer):
    reviews = spark.createDataFrame([("bad", "north")], ["words", "polarity"])
    expected = ("bad", "north", "NEGATIVE", 0.85, -0.85)
    assert collect_sorted(score_reviews(reviews, scorer, "words")) == [expected]


def test_scoring_requires_text_column(spark, scorer):
    with pytest.raises(InputError, match="review_text"):
        score_reviews(spark.range(1), scorer)


def test_onnx_model_scores_all_windows_of_long_text(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    pytest.importorskip("onnxruntime")
    vocabulary = tokenizers.models.WordLevel({"?": 0, "bad": 1, "good": 2}, "?")
    tokenizer = tokenizers.Tokenizer(vocabulary)
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(
        build_word_sum_model([[0, 0], [2, 0], [0, 2]])
    )
    (tmp_path / "config.json").write_text(
        json.dumps({"id2label": {0: "negative", 1: "positive"}})
    )

    confidence = 1 / (1 + math.exp(-2))
    scorer = BatchScorer(
        OnnxSentimentModel(str(tmp_path), max_tokens=4, windows_per_run=2)
    )
    reviews = reviews_frame(spark, "so good", "bad", "one two three four so so so good")
    assert collect_predictions(reviews, scorer) == [
        ("POSITIVE", pytest.approx(confidence)),
        ("NEGATIVE", pytest.approx(-confidence)),
        ("POSITIVE", pytest.approx((0.5 + confidence) / 2)),
    ]


def test_clean_documents_supports_model_lemmatizer(spark):
    lemmatizer = ModelLemmatizer(
        lambda texts: [text.split()[1:] for text in texts], batch_size=2
    )
    documents = clean_documents(
        reviews_frame(spark, "a b c", None, "d", " ", "e f"), lemmatizer
    )
    assert collect_sorted(documents, "row_id", "cleaned_text") == [(0, "b c"), (4, "f")]


def test_spacy_lemmas_exclude_short_tokens_and_stop_words(monkeypatch):
    # Stub spaCy because it is an optional dependency.
    class FakeToken(str):
        is_stop = property(lambda self: self == "the")
        lemma_ = property(lambda self: self.removesuffix("s"))

    model = SimpleNamespace(
        pipe=lambda texts: ([*map(FakeToken, text.split())] for text in texts)
    )
    monkeypatch.setitem(
        sys.modules, "spacy", SimpleNamespace(load=lambda *_, **__: model)
    )
    assert SpacyLemmas()(["The APPS go 24/7-ups", "123"]) == [["app", "up"], []]


@pytest.mark.parametrize(
    ("dated", "held_out"), [(0, 0), (4, 0), (5, 1), (9, 1), (15, 3), (35, 7)]
)
def test_split_by_date_holds_out_at_most_latest_20_percent(spark, dated, held_out):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(dated)]
    examples = frame(
        spark, SCORED_REVIEWS, [{"review_date": day} for day in [None, None, *days]]
    )
    train_df, test_df = split_by_date(examples)
    assert collect_sorted(test_df, "review_date") == [
        (day,) for day in days[dated - held_out :]
    ]
    assert train_df.count() == 2 + dated - held_out


def test_split_by_date_keeps_same_day_rows_in_one_split(spark):
    days = [*[date(2024, 1, 1)] * 7, *[date(2024, 1, 2)] * 2, date(2024, 1, 3)]
    examples = frame(spark, SCORED_REVIEWS, [{"review_date": day} for day in days])
    assert collect_sorted(split_by_date(examples)[1], "review_date") == [(days[-1],)]


def test_classifier_meets_holdout_accuracy_threshold(spark, sample_dir, tmp_path):
    archive = read_table(spark, sample_dir, "scored_reviews")
    run = train_and_evaluate(archive, str(tmp_path))
    predictions = rows_of(run.predictions)
    is_correct = np.array(
        [row["true_label"] == row["predicted_label"] for row in predictions]
    )
    is_positive = np.array([row["true_label"] == "POSITIVE" for row in predictions])
    assert is_correct.mean() >= 0.78
    assert min(is_correct[is_positive].mean(), is_correct[~is_positive].mean()) >= 0.6
    assert all(0.5 <= row["confidence"] <= 1 for row in predictions)
    evaluation = csv_rows(tmp_path / "evaluation")
    assert sum(int(row["reviews"]) for row in evaluation) == len(predictions)
    assert float(evaluation[0]["accuracy"]) == pytest.approx(is_correct.mean())

    columns = ("row_id", "true_label", "predicted_label", "confidence")
    rerun_predictions = sentiment.train_sentiment_scorer(spark, sample_dir)
    assert collect_sorted(rerun_predictions) == collect_sorted(
        run.predictions, *columns
    )
    loaded_scorer = ClassifierScorer.load(spark, str(tmp_path / "model"))
    actual = collect_predictions(
        reviews_frame(spark, "GREAT App", "unheardof"), loaded_scorer
    )
    assert actual == collect_predictions(
        reviews_frame(spark, "great app", "unheardof"), run.scorer
    )


def test_learned_scorer_agrees_with_most_star_ratings(spark, sample_dir):
    rows = rows_of(sentiment.learned_sentiment_scoring(spark, sample_dir))
    scored = {row["ingest_seq"]: row for row in rows}
    low, high = [], []
    for record in read_table_rows(sample_dir, "raw_reviews"):
        _, has_text, label, score = scored.pop(record["ingest_seq"]).values()
        assert has_text == bool((record["content"] or "").strip())
        if not has_text:
            assert label is None and score is None
            continue
        assert 0.5 <= (score if label == "POSITIVE" else -score) <= 1
        if record["score"] in (1, 2, 4, 5):
            (low if record["score"] < 3 else high).append(label)
    assert not scored
    assert low.count("NEGATIVE") >= 0.75 * len(low) and high.count(
        "POSITIVE"
    ) >= 0.6 * len(high)


def test_training_requires_both_labels(spark):
    positive_only = reviews_frame(spark, "good").withColumn(
        "sentiment_label", F.lit("POSITIVE")
    )
    with pytest.raises(InputError, match="no example is labelled NEGATIVE"):
        ClassifierScorer.train(filter_labelled_reviews(positive_only))


def test_learned_lexicon_separates_positive_and_negative_text(
    spark, sample_dir, tmp_path
):
    entries = read_table(spark, sample_dir, "polarity_lexicon")
    learn_lexicon(
        read_table(spark, sample_dir, "scored_reviews"), entries, f"{tmp_path}/learned"
    )
    learned = Lexicon(spark.read.parquet(f"{tmp_path}/learned"))
    positive, negative = rows_of(
        learned.measure(reviews_frame(spark, "great", "worst"))
    )
    assert positive["polarity"] > 0 > negative["polarity"]


def test_lexicon_rejects_conflicting_polarities(spark):
    def build_entries(*values):
        return spark.createDataFrame(
            [("good", value) for value in values], ["term", "polarity"]
        )

    valid_lexicon = Lexicon(build_entries(0.5, None, 0.5))
    assert valid_lexicon.measure(reviews_frame(spark, "good")).first().polarity == 0.5
    with pytest.raises(InputError, match="'good' two different values"):
        Lexicon(build_entries(0.5, -0.5))
