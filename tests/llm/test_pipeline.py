"""Test each pipeline stage on a synthetic corpus with known bad documents of every kind."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from starsift.llm.queries import PACKING_VOCABULARY
from starsift.scratch import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    make_document,
    make_low_quality_text,
    reference_token_ids,
    make_prose,
)
from tests.support import rows_of, collect_sorted, write_table

CLEAN_TEXTS = {
    n: make_prose(n, 60 + n % 90, ["north", "south"][n % 2]) for n in range(240)
}
LOW_QUALITY_TEXTS = {n: make_low_quality_text(n) for n in range(1000, 1060)}
UNKNOWN_LANGUAGE_TEXTS = {
    2000: None,
    2001: "",
    2002: "1234 5678",
    2003: "ζωή και λόγος " * 20,
}
DUPLICATE_TEXTS = {
    3000: CLEAN_TEXTS[0],
    3001: CLEAN_TEXTS[0],
    3002: CLEAN_TEXTS[80] + " Thon.",
    3003: CLEAN_TEXTS[81].lower(),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        make_document(
            n, text, "south" if n % 2 and n in CLEAN_TEXTS else "north", "abc"[n % 3]
        )
        for n, text in (CLEAN_TEXTS | LOW_QUALITY_TEXTS | DUPLICATE_TEXTS).items()
    ]
    rows += [
        make_document(n, text, lang=None) for n, text in UNKNOWN_LANGUAGE_TEXTS.items()
    ]
    write_table(data_dir / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    labels = [
        {"doc_id": n, "quality": int(n in CLEAN_TEXTS)}
        for n in CLEAN_TEXTS | LOW_QUALITY_TEXTS
    ]
    write_table(data_dir / "labels.parquet", LABELS_SCHEMA, labels)
    return str(data_dir)


def run_all_stages(spark, docs, data_dir: str) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, data_dir))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_produces_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *stage_dfs, packed_df = run_all_stages(spark, docs, folder)
    after_language, after_quality, after_dedup, after_mix = (
        Counter(row[0] for row in collect_sorted(df, "doc_id")) for df in stage_dfs
    )
    assert after_language == Counter(
        [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, *DUPLICATE_TEXTS]
    )
    assert after_quality == Counter([*CLEAN_TEXTS, *DUPLICATE_TEXTS])
    assert after_dedup == Counter([*CLEAN_TEXTS])

    words_by_source = Counter()
    for doc_id in after_mix.elements():
        words_by_source["abc"[doc_id % 3]] += len(CLEAN_TEXTS[doc_id].split())
    words_per_share = sum(len(text.split()) for text in CLEAN_TEXTS.values()) / 8
    assert words_by_source == pytest.approx(
        {"a": 5 * words_per_share, "b": 2 * words_per_share, "c": words_per_share},
        abs=150,
    )

    token_counts = Counter()
    for doc_id, length in collect_sorted(packed_df, "doc_id", "length"):
        token_counts[doc_id] += length
    ids_by_doc = dict(
        zip(
            CLEAN_TEXTS,
            reference_token_ids(PACKING_VOCABULARY, list(CLEAN_TEXTS.values())),
        )
    )
    assert token_counts == {
        doc_id: copies * len(ids_by_doc[doc_id]) for doc_id, copies in after_mix.items()
    }
    pipeline_df = corpus_pipeline.run(spark, folder)
    assert (
        sum(length for (length,) in collect_sorted(pipeline_df, "length"))
        == token_counts.total()
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(spark, folder, odd_documents, name):
    result = dict(corpus_pipeline.STAGES)[name](spark, odd_documents, folder)
    input_rows = rows_of(odd_documents)
    output_rows = rows_of(result)
    assert 6 in {row["doc_id"] for row in output_rows}
    if name != "packing":
        assert result.columns == odd_documents.columns
        assert all(row in input_rows for row in output_rows)


def test_run_deletes_intermediate_tables(spark, folder, monkeypatch):
    def passthrough_stage(spark, docs, sf_dir):
        input_paths.append(Path(docs.inputFiles()[0].removeprefix("file://")))
        return docs

    input_paths = []
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("same", passthrough_stage)] * 3)
    assert corpus_pipeline.run(spark, folder).count() == len(
        CLEAN_TEXTS | LOW_QUALITY_TEXTS | UNKNOWN_LANGUAGE_TEXTS | DUPLICATE_TEXTS
    )
    assert [path.exists() for path in input_paths] == [True, False, False]


def test_failed_run_resumes_after_last_completed_stage(folder, store, monkeypatch):
    def failing_stage(spark, docs, sf_dir):
        raise ConnectionError("made-up loss of the cluster")

    first_stage = "clean", lambda spark, docs, sf_dir: docs.where("doc_id < 1000")
    second_stage = "even", lambda spark, docs, sf_dir: docs.where("doc_id % 2 = 0")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, ("even", failing_stage)]
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.run_into(store, folder)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("clean", failing_stage), second_stage]
    )
    results = corpus_pipeline.run_into(store, folder)
    assert {name: df.count() for name, df in results.items()} == {
        "clean": 240,
        "even": 120,
    }


def test_empty_input_produces_empty_output(spark, folder, no_documents):
    assert not any(map(rows_of, run_all_stages(spark, no_documents, folder)))
