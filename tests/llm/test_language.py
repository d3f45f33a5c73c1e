"""Test the language Bloom filters against exact sets and for accuracy on unseen texts."""

import random

import numpy as np
import pytest

from starsift.llm.hashing import mix64
from starsift.llm.language import (
    LanguageBloomFilters,
    identify_languages,
    filter_by_language,
    train_language_filters,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    WORDS,
    make_document,
    documents_frame,
    documents_from_texts,
    make_prose,
)
from tests.support import explain_plan, rows_of, collect_sorted


def corpus(spark, seeds: range, n_words: int, mislabelled: int = 0):
    pairs = [
        (make_prose(seed, n_words, lang), lang) for seed in seeds for lang in WORDS
    ]
    rows = [
        make_document(i, text, "north" if i < mislabelled else lang)
        for i, (text, lang) in enumerate(pairs)
    ]
    return documents_frame(spark, rows)


@pytest.fixture(scope="module")
def filters(spark):
    return train_language_filters(
        corpus(spark, range(60), 100, mislabelled=9), max_documents=150
    )


def test_masks_have_no_false_negatives_and_shares_correct_for_false_positives():
    # Eleven languages need a two-byte mask. Each has 4,000 n-grams and overlaps its neighbours.
    ngrams = {f"l{n:02}": mix64(np.arange(4000) + 1000 * n) for n in range(11)}
    undersized_filters = LanguageBloomFilters(ngrams, cells_per_gram=2)
    queries = ngrams["l09"]
    bits = np.unpackbits(
        np.array(undersized_filters.masks(queries)), axis=0, bitorder="little"
    )[:11]
    expected = np.array(
        [np.isin(queries, lang_ngrams) for lang_ngrams in ngrams.values()]
    )
    assert (bits >= expected).all() and bits[0].mean() > 0.3
    shares = undersized_filters.shares(queries, np.zeros(len(queries), int), 1)[0]
    assert shares == pytest.approx(expected.mean(axis=1), abs=0.05)


def test_short_unseen_texts_are_identified(spark, filters):
    predictions = identify_languages(corpus(spark, range(100, 200), 4), filters)
    assert "Exchange" not in explain_plan(predictions)
    assert (
        np.mean(
            [
                label == pred
                for label, pred in collect_sorted(predictions, "lang", "lang_pred")
            ]
        )
        > 0.99
    )


def test_prediction_uses_full_text_and_breaks_ties_by_code_point(spark, filters):
    texts = [make_prose(1, 20_000, "south") + LONG_TEXT, "東京"]
    predictions = collect_sorted(
        identify_languages(documents_from_texts(spark, texts), filters),
        "doc_id",
        "lang_pred",
    )
    assert predictions == [(0, "north"), (1, "east")]


def test_every_edge_case_row_gets_a_prediction(odd_documents, filters):
    predictions = identify_languages(odd_documents, filters)
    rows = rows_of(predictions)
    assert predictions.columns == odd_documents.columns and len(rows) == len(
        EDGE_CASE_ROWS
    )
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert (
                row["lang_pred"] == (row["lang"] or "north") and 0.5 < row["score"] <= 1
            )
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    assert train_language_filters(odd_documents).languages == ["east", "north"]


def test_unknown_and_unwanted_languages_are_dropped(spark, filters):
    texts = [
        make_prose(500),
        make_prose(500, language="south"),
        "ζωή και λόγος",
        "123",
        None,
    ]
    documents = documents_from_texts(spark, texts)
    assert collect_sorted(filter_by_language(documents, filters), "doc_id") == [
        (0,),
        (1,),
    ]
    assert collect_sorted(
        filter_by_language(documents, filters, ["south"]), "doc_id"
    ) == [(1,)]


def test_drops_evenly_mixed_languages_but_allows_a_foreign_quotation(spark, filters):
    texts = [
        f"{make_prose(500, 200)} {make_prose(501, n_words, 'east')}"
        for n_words in (50, 200)
    ]
    assert collect_sorted(
        filter_by_language(documents_from_texts(spark, texts), filters), "doc_id"
    ) == [(0,)]


def test_language_with_many_rare_ngrams_uses_its_own_baseline_score(spark):
    def make_text(seed: int) -> str:
        rng = random.Random(seed)
        chars = [chr(0x4E00 + n) for n in range(3000)]
        words = (
            "".join(rng.choices(chars[: 5 if n % 2 else 3000], k=2)) for n in range(200)
        )
        return " ".join(words)

    train_df = documents_frame(
        spark, [make_document(seed, make_text(seed), "signs") for seed in range(50)]
    )
    cjk_filters = train_language_filters(train_df)
    test_df = documents_from_texts(spark, [make_text(99)])
    assert cjk_filters.usual_shares == pytest.approx({"signs": 0.5}, abs=0.02)
    assert collect_sorted(filter_by_language(test_df, cjk_filters), "doc_id") == [(0,)]


def test_filters_trained_on_empty_input_predict_undetermined(spark, no_documents):
    empty_filters = train_language_filters(no_documents)
    assert rows_of(identify_languages(no_documents, empty_filters)) == []
    predictions = identify_languages(
        documents_from_texts(spark, ["word"]), empty_filters
    )
    assert collect_sorted(predictions, "lang_pred", "score") == [("und", 0)]
