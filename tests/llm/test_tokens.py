"""Test that tokenizing a text in segments yields the same IDs as tokenizing the full text."""

import pickle
import random
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from starsift.llm import tokens
from starsift.llm.queries import PACKING_VOCABULARY, STORAGE_VOCABULARY
from starsift.llm.tokens import TokenEncoder, resolve_vocabulary_path
from tests.llm.corpora import make_prose, unpacked

# Synthetic fragments that affect token boundaries: whitespace, apostrophes, marks and casing.
EDGE_CASE_FRAGMENTS = [
    *"   \n\n\t\r\xa0\x85\x1c ̸́.,;:!?'=aAzéÉİıßŉſµΣ7東😀",
    *["'s", "'ll", "word", "Word", "<|endoftext|>", "<|startoftext|>"],
]


@pytest.fixture(scope="module", params=[PACKING_VOCABULARY, STORAGE_VOCABULARY])
def pair(request):
    path = resolve_vocabulary_path(request.param)
    return TokenEncoder(path, 2), Tokenizer.from_file(path)


def assert_encoder_matches_tokenizer(
    encoder: TokenEncoder, tokenizer: Tokenizer, text: str
) -> None:
    expected_ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert unpacked(encoder.encode(text)) == [*expected_ids, 2]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
    | st.text(max_size=30)
)
def test_encoder_matches_tokenizer_on_arbitrary_text(pair, text):
    assert pair[0].cuts_texts
    assert_encoder_matches_tokenizer(*pair, text)


def test_encoder_matches_tokenizer_on_latin_characters(pair):
    for letter in map(chr, range(0x250)):
        assert_encoder_matches_tokenizer(
            *pair, f"{letter} {letter}{letter} x{letter}. {letter}x Ab{letter}É"
        )


def test_null_is_encoded_as_empty_string(pair):
    assert unpacked(pair[0].encode(None)) == unpacked(pair[0].encode("")) == [2]


def test_cache_is_bounded_and_not_pickled(pair, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED", 20)
    initial_pickle_size = len(pickle.dumps(pair[0]))
    assert_encoder_matches_tokenizer(*pair, make_prose(1, 2000))
    assert (
        len(pair[0]._known) <= 20 and len(pickle.dumps(pair[0])) == initial_pickle_size
    )


def test_prepend_normalizer_disables_text_splitting(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(STORAGE_VOCABULARY))
    tokenizer.normalizer = normalizers.Prepend("#")
    tokenizer.save(str(tmp_path / "marking.json"))
    encoder = TokenEncoder(resolve_vocabulary_path("marking.json", str(tmp_path)), 2)
    assert not encoder.cuts_texts
    for text in ("word", make_prose(2)):
        assert_encoder_matches_tokenizer(encoder, tokenizer, text)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=8).map("".join)
    )
)
def test_batched_texts_are_encoded_independently(pair, texts):
    encoder, tokenizer = pair
    expected_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert list(map(unpacked, encoder.encode_each(texts))) == expected_ids


def test_consecutive_whitespace_is_not_split(pair):
    for space in filter(str.isspace, map(chr, range(0x110000))):
        assert_encoder_matches_tokenizer(
            *pair, f"a{space} b{space}\n{space}  c{space}\n\n{space}.{space} "
        )


def test_cache_has_low_memory_overhead_per_word():
    encoder = TokenEncoder(resolve_vocabulary_path(PACKING_VOCABULARY), 2)
    rng = random.Random(1)
    words = ["".join(rng.choices("etaoinshr", k=9)) for _ in range(20_000)]
    encoder.encode("start")
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.encode(" ".join(words))
    python_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert python_bytes + pa.total_allocated_bytes() - initial_arrow_bytes < 60 * len(
        words
    )


def test_cache_respects_byte_limit(pair, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 30_000)
    monkeypatch.setattr(tokens, "_MIN_CHUNK_BYTES", 1000)
    for seed in range(20):
        assert_encoder_matches_tokenizer(*pair, make_prose(seed, language="east"))
        assert 0 < pair[0]._known._answers.nbytes <= 30_000
