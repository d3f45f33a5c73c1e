"""Test that token files round-trip token IDs exactly, for a full corpus and for single documents."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark import TaskContext

from starsift.errors import InputError
from starsift.llm.queries import STORAGE_VOCABULARY
from starsift.llm.token_files import TokenCorpus, write_token_files
from starsift.llm.tokens import TokenEncoder, resolve_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents_from_texts,
    reference_token_ids,
    make_prose,
    unpacked,
)
from tests.support import rows_of, collect_sorted

TEXTS = [make_prose(seed, 25) for seed in range(1500)]


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(resolve_vocabulary_path(STORAGE_VOCABULARY), 2)


@pytest.fixture(scope="module")
def corpus(spark, encoder, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("token files"))
    write_token_files(
        documents_from_texts(spark, TEXTS).repartition(3), encoder, corpus_dir, shards=4
    )
    return TokenCorpus.open(spark, corpus_dir)


def assert_corpus_matches(spark, corpus: TokenCorpus, documents: list[tuple]) -> None:
    expected = reference_token_ids(STORAGE_VOCABULARY, [text for _, text in documents])
    actual = collect_sorted(corpus.read(corpus.index(spark)), "start", "doc_id", "ids")
    starts = [0, *accumulate(map(len, expected))]
    assert [(start, doc_id, unpacked(ids)) for start, doc_id, ids in actual] == [
        (start, doc_id, ids)
        for start, (doc_id, _), ids in zip(starts, documents, expected)
    ]


def test_round_trip_preserves_document_order(spark, corpus):
    assert_corpus_matches(spark, corpus, list(enumerate(TEXTS)))


def test_format_is_readable_with_plain_zstandard(spark, corpus):
    corpus_dir = Path(corpus.folder.removeprefix("file:"))
    dictionary = zstandard.ZstdCompressionDict(
        (corpus_dir / "dictionary.zstd").read_bytes()
    )
    frames = b"".join(
        shard.read_bytes()[40:] for shard in sorted(corpus_dir.glob("*.tokens"))
    )
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        frames, read_across_frames=True
    )
    stored_ids = np.frombuffer(reader.read(), "<u2").tolist()
    assert stored_ids == [
        token_id
        for ids in reference_token_ids(STORAGE_VOCABULARY, TEXTS)
        for token_id in ids
    ]


def test_reads_single_document_by_index_entry(spark, corpus):
    entry = corpus.index(spark).where("doc_id = 777").first()
    (ids,) = corpus.read_frames(entry.shard, [entry.offset], [entry.size])
    assert [unpacked(ids)] == reference_token_ids(STORAGE_VOCABULARY, [TEXTS[777]])


def test_dictionary_improves_compression_of_short_documents(spark, corpus):
    serialized = [
        np.array(ids, "<u2").tobytes()
        for ids in reference_token_ids(STORAGE_VOCABULARY, TEXTS)
    ]
    size_without_dict = sum(len(zstandard.compress(ids)) for ids in serialized)
    assert (
        sum(size for (size,) in collect_sorted(corpus.index(spark), "size"))
        < 0.8 * size_without_dict
    )


def test_writes_all_edge_case_rows(spark, odd_documents, encoder, tmp_path):
    def nulls_first(pair: tuple) -> list:
        return [(value is not None, value) for value in pair]

    expected = sorted(
        ((row["doc_id"], row["text"]) for row in EDGE_CASE_ROWS), key=nulls_first
    )
    assert_corpus_matches(
        spark, write_token_files(odd_documents, encoder, str(tmp_path)), expected
    )


def test_empty_input_produces_empty_corpus(spark, no_documents, encoder, tmp_path):
    write_token_files(no_documents, encoder, str(tmp_path))
    empty_corpus = TokenCorpus.open(spark, str(tmp_path))
    assert rows_of(empty_corpus.read(empty_corpus.index(spark))) == []


def test_large_ids_are_stored_in_four_bytes(spark, tmp_path):
    encoder = TokenEncoder(resolve_vocabulary_path(STORAGE_VOCABULARY), 70_000)
    uint32_corpus = write_token_files(
        documents_from_texts(spark, [""]), encoder, str(tmp_path)
    )
    assert [
        unpacked(row["ids"])
        for row in rows_of(uint32_corpus.read(uint32_corpus.index(spark)))
    ] == [[70_000]]


def test_task_retry_leaves_no_partial_output_in_corpus(spark, tmp_path):
    class FailOnceEncoder(TokenEncoder):
        def encode(self, text):
            if text == "last" and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")
            return super().encode(text)

    texts = ["first", "second", "last"]
    encoder = FailOnceEncoder(resolve_vocabulary_path(STORAGE_VOCABULARY), 2)
    written_corpus = write_token_files(
        documents_from_texts(spark, texts), encoder, str(tmp_path), shards=1
    )
    assert_corpus_matches(spark, written_corpus, list(enumerate(texts)))


def test_rejects_incomplete_mismatched_and_corrupt_files(
    spark, encoder, corpus, tmp_path
):
    with pytest.raises(InputError, match="no finished"):
        TokenCorpus.open(spark, str(tmp_path))
    small_corpus = write_token_files(
        documents_from_texts(spark, ["one text"]), encoder, str(tmp_path), shards=1
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents_from_texts(spark, []), encoder, str(tmp_path))

    # The remaining checks deliberately corrupt the files.
    (shard,) = tmp_path.glob("*.tokens")
    frame = shard.read_bytes()[40:]
    shard.write_bytes(small_corpus.header + frame[:-1] + bytes([frame[-1] ^ 1]))
    with pytest.raises(zstandard.ZstdError, match="checksum"):
        small_corpus.read_frames(0, [40], [len(frame)])
    shard.write_bytes(corpus.header + frame)
    with pytest.raises(InputError, match="not written with"):
        small_corpus.read_frames(0, [40], [len(frame)])
    (tmp_path / "dictionary.zstd").write_bytes(corpus.dictionary)
    with pytest.raises(InputError, match="not the one"):
        TokenCorpus.open(spark, str(tmp_path))


def test_texts_are_tokenized_in_batches(spark, tmp_path):
    class BatchOnlyEncoder(TokenEncoder):
        def encode(self, text):
            assert text in self._prepared
            return super().encode(text)

    texts = TEXTS[:50]
    encoder = BatchOnlyEncoder(resolve_vocabulary_path(STORAGE_VOCABULARY), 2)
    written_corpus = write_token_files(
        documents_from_texts(spark, texts), encoder, str(tmp_path), shards=1
    )
    assert_corpus_matches(spark, written_corpus, list(enumerate(texts)))
