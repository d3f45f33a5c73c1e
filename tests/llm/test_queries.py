"""Test the built-in corpus queries on sample data using SQL, brute force or held-out accuracy."""

import zlib
from collections import Counter
from functools import partial
from itertools import accumulate

import numpy as np
import pytest

from starsift.llm import queries, queries_sql
from starsift.llm.license_templates import NOTICES
from tests.llm.corpora import reference_token_ids
from tests.llm.test_jaccard import brute_force
from tests.support import assert_same_table, run_sql, started_early, read_table_rows

QUERY_NAMES = (
    "packed_pieces document_licenses predicted_languages toxicity_scores quality_scores "
    "near_duplicate_classes highest_inner_products stored_token_digests source_mix"
).split()


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    def run_query(name: str):
        return getattr(queries, name)(spark, sample_dir).toArrow()

    with started_early(
        {name: partial(run_query, name) for name in QUERY_NAMES}
    ) as futures:
        yield lambda name: futures[name].result()


@pytest.fixture(scope="module")
def documents(sample_dir) -> dict[int, dict]:
    rows = read_table_rows(sample_dir, "documents")
    return {row["doc_id"]: row for row in sorted(rows, key=lambda row: row["doc_id"])}


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def token_ids_by_document(documents: dict, vocabulary: str) -> dict[int, list[int]]:
    return dict(
        zip(
            documents,
            reference_token_ids(
                vocabulary, [row["text"] for row in documents.values()]
            ),
        )
    )


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_inner_products_match_reference_sql(results, sample_dir):
    expected = run_sql(queries_sql.HIGHEST_INNER_PRODUCTS, sample_dir)
    assert_same_table(results("highest_inner_products"), expected)


def test_source_mix_meets_reference_sql_targets(results, sample_dir):
    mix = results("source_mix")
    expected = run_sql(queries_sql.SOURCE_TARGETS, sample_dir)
    assert_same_table(mix.select(expected.column_names), expected)
    aggregations = [
        ("taken", "sum"),
        ("target", "max"),
        ("size", "max"),
        ("copies", "max"),
    ]
    for row in mix.group_by("source").aggregate(aggregations).to_pylist():
        assert abs(row["taken_sum"] - row["target_max"]) <= row["size_max"]
        assert row["copies_max"] <= 3


def test_packed_pieces_cover_all_tokens_with_minimal_padding(results, documents):
    ids_by_doc = token_ids_by_document(documents, queries.PACKING_VOCABULARY)
    packed_counts = Counter()
    pieces = results("packed_pieces").sort_by("start").to_pylist()
    for piece in pieces:
        token_ids, start = ids_by_doc[piece["doc_id"]], packed_counts[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (start, len(token_ids))
        assert piece["ids_crc32"] == checksum(token_ids[start:][: piece["length"]])
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        len({piece["sequence_id"] for piece in pieces}) * 4096
        < 1.01 * packed_counts.total()
    )


def test_stored_tokens_match_reference_tokenizer(results, documents):
    ids_by_doc = token_ids_by_document(documents, queries.STORAGE_VOCABULARY)
    starts = [0, *accumulate(map(len, ids_by_doc.values()))]
    assert results("stored_token_digests").sort_by("doc_id").to_pylist() == [
        {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(token_ids),
            "ids_crc32": checksum(token_ids),
        }
        for start, (doc_id, token_ids) in zip(starts, ids_by_doc.items())
    ]


def test_near_duplicate_classes_match_brute_force(results, documents):
    actual = results("near_duplicate_classes").sort_by("doc_id").to_pylist()
    expected = brute_force({doc_id: row["text"] for doc_id, row in documents.items()})
    assert [tuple(row.values()) for row in actual] == expected


def test_detected_licenses_match_verbatim_notices(results, documents):
    family_by_notice = {
        notice: family for family, notices in NOTICES.items() for notice in notices
    }
    rows = results("document_licenses").to_pylist()
    assert len(rows) == len(documents) and len({row["license"] for row in rows}) > 3
    for row in rows:
        text = documents[row["doc_id"]]["text"]
        matched_families = [
            family for notice, family in family_by_notice.items() if notice in text
        ]
        assert row["license"] in (matched_families or ["unknown"])


def test_language_detection_is_accurate_on_held_out_data(results, documents):
    rows = results("predicted_languages").to_pylist()
    assert {r["doc_id"]: r["held_out"] for r in rows} == {
        i: assign_fold(i, 4) == 2 for i in documents
    }
    is_correct = [
        r["lang_pred"] == documents[r["doc_id"]]["lang"] for r in rows if r["held_out"]
    ]
    assert np.mean(is_correct) >= 0.99


@pytest.mark.parametrize(
    ("query", "label", "threshold", "accuracy"),
    [("toxicity_scores", "toxic", 0.5, 0.95), ("quality_scores", "quality", 0.3, 0.98)],
)
def test_classifiers_are_accurate_on_held_out_data(
    results, sample_dir, documents, query, label, threshold, accuracy
):
    rows = {row["doc_id"]: row for row in results(query).to_pylist()}
    assert {i: r["held_out"] for i, r in rows.items()} == {
        i: assign_fold(i, 5) == 0 for i in documents
    }
    assert all(row["predicted"] == (row["score"] >= threshold) for row in rows.values())
    held_out = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if rows[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean([rows[row["doc_id"]]["predicted"] == row[label] for row in held_out])
        >= accuracy
    )
