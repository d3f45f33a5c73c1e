"""Test phrase parsing against a naive reference implementation and for position independence."""

import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.llm.fingerprints import (
    fingerprint,
    estimate_jaccard_similarity,
    extract_phrase_spans,
    with_fingerprint,
)
from starsift.llm.hashing import SpanHasher, mix64
from starsift.llm.phrases import parse
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents_from_texts,
    make_prose,
)
from tests.support import rows_of, collect_sorted


def reference_parse(text: str) -> list[list[tuple[int, int]]]:
    """Return the (hash, length) of each level's phrases, computed one symbol at a time."""

    def mix_hash(value: int) -> int:
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    def hash_span(hashes: list[int]) -> int:
        return int(
            SpanHasher(np.array(hashes, np.uint64))(
                np.array([0]), np.array([len(hashes)])
            )[0]
        )

    def reduce_colour(left: int, current: int) -> int:
        bit = next(bit for bit in range(64) if (left ^ current) >> bit & 1)
        return 2 * bit + (current >> bit & 1)

    levels, level = [], [(ord(character), 1) for character in text]
    while level and (not levels or len(level) > 1):
        runs = [(*phrase, len(list(run))) for phrase, run in groupby(level)]
        hashes = [
            mix_hash(mix_hash(symbol) + n) if n > 1 else symbol for symbol, _, n in runs
        ]
        lengths, colours = [length * n for _, length, n in runs], hashes
        for _ in range(4):
            colours = list(map(reduce_colour, [colours[0] ^ 1, *colours], colours))
        interior = range(2, len(hashes) - 1)
        bounds = [
            0,
            *(i for i in interior if colours[i - 1] < colours[i] > colours[i + 1]),
            len(hashes),
        ]
        level = [
            (hash_span(hashes[a:b]), sum(lengths[a:b]))
            for a, b in zip(bounds, bounds[1:])
        ]
        assert max(colours) < 6 and max(np.diff(bounds)) <= 12
        levels.append(level)
    return levels


def names_of(text: str, min_chars: int = 8) -> set[int]:
    return {
        phrase_hash
        for level in parse([text])
        for phrase_hash in level.name[level.length >= min_chars]
    }


def compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    df = spark.createDataFrame(rows, "n int, a string, b string")
    fingerprints = df.select(
        "n", fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    return [
        value
        for _, value in collect_sorted(
            fingerprints.select("n", estimate_jaccard_similarity("a", "b"))
        )
    ]


def test_batch_parse_matches_per_text_reference():
    rng = random.Random(4)
    texts = [
        "",
        "a",
        "aa",
        "ab",
        "a" * 50,
        "ab" * 40,
        "abc" * 30 + "😀",
        make_prose(1),
        "",
    ]
    texts += ["".join(rng.choices("ab \0", k=rng.randint(1, 60))) for _ in range(200)]
    actual = [[] for _ in texts]
    for level in parse(texts):
        for text_index in set(level.text.tolist()):
            phrases = level.where(level.text == text_index)
            actual[text_index].append(
                list(zip(phrases.name.tolist(), phrases.length.tolist()))
            )
    assert actual == [reference_parse(text) for text in texts]


@pytest.mark.parametrize("offset", [1, 2, 7, 500])
def test_interior_phrase_hashes_are_independent_of_offset(offset):
    passage = make_prose(1, 1000)
    standalone = names_of(passage)
    embedded = names_of(make_prose(2)[:offset] + passage + make_prose(3))
    assert len(standalone) > 1000 and len(standalone - embedded) < 40


def test_similarity_estimate_approximates_exact_phrase_jaccard(spark):
    text = make_prose(1, 2000)
    other = make_prose(2, 2000)
    variants = [
        text[:split] + other[split:] for split in range(0, len(text), len(text) // 5)
    ]
    base_hashes = names_of(text)
    exact = [
        len(base_hashes & hashes) / len(base_hashes | hashes)
        for hashes in map(names_of, variants)
    ]
    assert exact[0] < 0.02 and exact == sorted(exact)
    assert compute_similarities(spark, [(text, v) for v in variants]) == pytest.approx(
        exact, abs=0.12
    )


def test_similarity_of_identical_empty_and_long_texts(spark):
    half_changed = LONG_TEXT[: len(LONG_TEXT) // 2] + make_prose(1, 75_000, "south")
    pairs = [("a", "a"), (None, ""), ("a", ""), ("a", "b"), (LONG_TEXT, half_changed)]
    assert compute_similarities(spark, pairs) == [
        1,
        1,
        0,
        0,
        pytest.approx(1 / 3, abs=0.12),
    ]
    assert (
        spark.range(1)
        .select(estimate_jaccard_similarity(F.lit(None), F.lit("")))
        .first()[0]
        is None
    )


def test_edge_case_rows_are_preserved_and_equal_texts_share_a_fingerprint(
    odd_documents, no_documents
):
    fingerprinted = with_fingerprint(odd_documents)
    rows = rows_of(fingerprinted)
    assert fingerprinted.columns == odd_documents.columns and len(rows) == len(
        EDGE_CASE_ROWS
    )
    pairs = {(row["text"] or "", row["fingerprint"]) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})
    assert dict(pairs)[""] == ""
    assert (
        rows_of(with_fingerprint(no_documents))
        == rows_of(extract_phrase_spans(no_documents))
        == []
    )


def test_spans_with_the_same_hash_are_the_same_substring(spark):
    passage = make_prose(1, 200)
    texts = [passage, None, "é😀 " + make_prose(2, 33) + passage, make_prose(3)]
    substrings_by_hash = defaultdict(dict)
    for span in rows_of(extract_phrase_spans(documents_from_texts(spark, texts))):
        text = texts[span["doc_id"]][span["start"] :][: span["length"]]
        substrings_by_hash[span["name"]][span["doc_id"]] = text
    shared = [
        by_document
        for by_document in substrings_by_hash.values()
        if len(by_document) > 1
    ]
    assert len(shared) > 5 and all(
        set(group) == {0, 2} and group[0] == group[2] for group in shared
    )
