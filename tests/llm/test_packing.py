"""Test sequence packing against exhaustive subset-sum search and by reconstructing documents."""

import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest

from starsift.llm.bin_slack import find_min_slack_multiset, generate_packing_patterns
from starsift.llm.packing import pack_documents, build_padded_sequences
from starsift.llm.queries import PACKING_VOCABULARY
from starsift.llm.tokens import TokenEncoder, resolve_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents_from_texts,
    reference_token_ids,
    make_prose,
    unpacked,
)
from tests.support import rows_of, collect_sorted


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(resolve_vocabulary_path(PACKING_VOCABULARY), 2)


def group_contiguous_pieces(
    pieces: list[dict], key: str, offset_column: str
) -> list[list[dict]]:
    """Group pieces by ``key`` and assert that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_column]):
        groups[piece[key]].append(piece)
    for group in groups.values():
        ends = list(accumulate(piece["length"] for piece in group))
        assert [piece[offset_column] for piece in group] == [0, *ends[:-1]]
    return list(groups.values())


def unpack_token_ids(group: list[dict]) -> list[int]:
    return unpacked(b"".join(piece["ids"] for piece in group))


def assert_valid_packing(
    pieces: list[dict], documents: list[tuple], capacity: int
) -> list[int]:
    """Assert that the pieces exactly reconstruct the documents; return each sequence's padding."""
    expected = reference_token_ids(PACKING_VOCABULARY, [text for _, text in documents])
    reconstructed = group_contiguous_pieces(pieces, "row_id", "start")
    assert Counter(
        (group[0]["doc_id"], *unpack_token_ids(group)) for group in reconstructed
    ) == Counter((doc_id, *ids) for (doc_id, _), ids in zip(documents, expected))
    assert all(
        {p["doc_tokens"] for p in group} == {len(unpack_token_ids(group))}
        for group in reconstructed
    )
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset")
    paddings = [capacity - len(unpack_token_ids(sequence)) for sequence in sequences]
    assert (
        paddings == [sequence[-1]["padding"] for sequence in sequences]
        and min(paddings) >= 0
    )
    return paddings


def test_min_slack_multiset_matches_exhaustive_search():
    rng = random.Random(1)
    for _ in range(400):
        length_counts = {
            length: rng.randint(0, 5) for length in rng.sample(range(1, 40), 4)
        }
        capacity = rng.randint(0, 90)
        candidates = product(
            *(range(0, length * n + 1, length) for length, n in length_counts.items())
        )
        selected = find_min_slack_multiset(
            length_counts, sorted(length_counts), capacity
        )
        assert selected <= Counter(length_counts)
        assert sum(selected.elements()) == max(
            s for s in map(sum, candidates) if s <= capacity
        )


def test_patterns_pack_all_items_and_beat_first_fit():
    patterns = list(generate_packing_patterns({5: 1000, 4: 2000, 3: 1000, 2: 2000}, 10))
    packed_counts = Counter()
    for pattern, repeats in patterns:
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == {5: 1000, 4: 2000, 3: 1000, 2: 2000}
    # First fit would put 5 and 4 together and need a third bin.
    assert list(generate_packing_patterns({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]


def test_variable_length_documents_fill_sequences_with_few_splits(spark, encoder):
    texts = [make_prose(seed, 1 + seed * 7 % 90) for seed in range(600)]
    documents = documents_from_texts(spark, texts).repartition(3, "doc_id")
    packed = pack_documents(
        documents, encoder, capacity=512, max_padding=4, pool_tokens=20_000
    )
    pieces = rows_of(packed)
    paddings = assert_valid_packing(pieces, list(enumerate(texts)), 512)
    assert sum(padding > 4 for padding in paddings) <= 1
    assert len(pieces) < 1.02 * len(texts)
    rerun = pack_documents(
        documents, encoder, capacity=512, max_padding=4, pool_tokens=20_000
    )
    assert collect_sorted(rerun) == collect_sorted(packed)


def test_duplicates_that_do_not_fit_evenly_are_split_instead_of_padded(spark, encoder):
    texts = ["word " * 69] * 300
    pieces = rows_of(
        pack_documents(
            documents_from_texts(spark, texts), encoder, capacity=128, max_padding=0
        )
    )
    assert sum(assert_valid_packing(pieces, list(enumerate(texts)), 128)) < 128


def test_all_edge_case_rows_are_packed(odd_documents, encoder):
    pieces = rows_of(pack_documents(odd_documents, encoder))
    assert_valid_packing(
        pieces, [(row["doc_id"], row["text"]) for row in EDGE_CASE_ROWS], 4096
    )


def test_sequences_are_padded_to_their_capacity(spark, encoder):
    packed = pack_documents(
        documents_from_texts(spark, [make_prose(n, 30) for n in range(5)]), encoder, 200
    )
    pieces_by_sequence = {
        g[0]["sequence_id"]: g
        for g in group_contiguous_pieces(rows_of(packed), "sequence_id", "offset")
    }
    sequences = rows_of(build_padded_sequences(packed, pad_id=70_000))
    assert len(sequences) == len(pieces_by_sequence)
    for row in sequences:
        pieces = pieces_by_sequence[row["sequence_id"]]
        assert unpacked(row["ids"]) == (unpack_token_ids(pieces) + [70_000] * 200)[:200]
        assert row["doc_ids"] == [piece["doc_id"] for piece in pieces]


def test_empty_input_returns_no_pieces(no_documents, encoder):
    assert rows_of(pack_documents(no_documents, encoder)) == []


def test_task_memory_is_limited_to_a_few_long_texts_and_one_pool(spark):
    class MemoryCheckingEncoder(TokenEncoder):
        def encode_each(self, texts):
            texts = list(texts)
            assert sum(map(len, texts)) < 5e6
            return map(self.encode, texts)

        def encode(self, text):
            # Dummy token ids, one per character; a full pool takes 16 MB.
            if text.startswith("first"):
                tracemalloc.start()
            allocated_bytes, _ = tracemalloc.get_traced_memory()
            if text.startswith("last"):
                tracemalloc.stop()
            assert allocated_bytes < 29e6
            return bytes(4 * len(text))

    marker_expr = "CASE id WHEN 0 THEN 'first' WHEN 149 THEN 'last' ELSE '' END"
    text_expr = f"IF(id < 150, rpad({marker_expr}, 65536, 'x'), 'x') AS text"
    documents = spark.range(600, numPartitions=4).selectExpr("id AS doc_id", text_expr)
    original_conf = spark.conf.getAll
    checking_encoder = MemoryCheckingEncoder(
        resolve_vocabulary_path(PACKING_VOCABULARY), 2
    )
    pieces = pack_documents(documents, checking_encoder, pool_tokens=1 << 22)
    assert pieces.groupBy().sum("length").first()[0] == 150 * 65536 + 450
    assert spark.conf.getAll == original_conf
