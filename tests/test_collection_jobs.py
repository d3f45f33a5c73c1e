"""Tests for the outputs of the ingest, export and merge jobs."""

import json

import pytest
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.jobs import collect, ingest, merge
from starsift.plans import collection_sql
from starsift.schemas import LANDED_LINES, RAW_REVIEWS, STORE_APPS
from starsift.sinks.files import filter_by_app
from starsift.sources.landing import read_json_records
from starsift.sources.tables import read_table
from tests.support import (
    assert_same_table,
    at,
    csv_rows,
    frame,
    explain_plan,
    run_sql,
    collect_sorted,
)

RUN_AT = at("2025-01-02 03:04:05")


@pytest.fixture(scope="module")
def apps(spark):
    names = {"a": "A Pay", "b": "A-Pay", "c": "Solo", "d": "Quiet"}
    return frame(
        spark, STORE_APPS, [{"app_id": key, "app_name": names[key]} for key in names]
    )


@pytest.fixture(scope="module")
def records(spark):
    raw_reviews = [
        ("c", "old", "pushed out", "2024-01-01"),
        ("c", "edited", "first text", "2024-01-02"),
        ("c", "edited", ' second,\n"text" ', "2024-01-04"),
        ("c", None, None, "2024-01-03"),
        ("a", "x", "of a", None),
        ("b", "x", "of b", None),
        ("unlisted", "x", "of nobody", None),
    ]
    rows = [
        {"ingest_seq": seq, "app_id": app_id, "review_id": review_id, "content": text}
        | {"reviewed_at": day and at(day), "lang": "en", "country": "et"}
        for seq, (app_id, review_id, text, day) in enumerate(raw_reviews)
    ]
    return frame(spark, RAW_REVIEWS, rows)


def test_exports_latest_reviews_per_app(records, apps, tmp_path):
    run = collect.export_latest_reviews(
        records, apps, str(tmp_path), reviews_per_app=3, run_at=RUN_AT
    )
    assert (tmp_path / "csv" / "Solo_reviews_20250102_030405.csv").read_text() == (
        "Bank/App Name,Rating,Date,Review Text,Review ID,Source\n"
        'Solo,0,2024-01-04,"second,\n""text""",edited,Google Play Store\n'
        "Solo,0,2024-01-03,,,Google Play Store\n"
    )
    lines = (
        (tmp_path / "json" / "Solo_reviews_20250102_030405.json")
        .read_text()
        .splitlines()
    )
    assert [json.loads(line)["review_id"] for line in lines] == ["edited", None]
    assert len(list((tmp_path / "csv").glob("A_Pay*"))) == 2
    assert len(csv_rows(tmp_path / "csv")) == run.reviews.count() == 4
    assert collect_sorted(run.report, "app_name", "fetched", "saved") == [
        (None, 5, 4),
        ("A Pay", 1, 1),
        ("A-Pay", 1, 1),
        ("Quiet", 0, 0),
        ("Solo", 3, 2),
    ]
    with pytest.raises(FileExistsError):
        collect.export_latest_reviews(records, apps, str(tmp_path), run_at=RUN_AT)


def test_history_export_overwrites_previous_export(records, apps, store):
    collect.export_history(records.where("app_id = 'c'"), apps, store)
    run = collect.export_history(records, apps, store)
    assert collect_sorted(run.report) == [
        (None, 1, 0, 0, 0),
        ("A Pay", 1, 1, 0, 1),
        ("A-Pay", 1, 1, 0, 1),
        ("Solo", 4, 3, 1, 0),
    ]
    app_df = filter_by_app(store.read(collect.EXPORT_TABLE), "Solo")
    assert "PartitionFilters: [isnotnull(app_folder" in explain_plan(app_df)
    assert collect_sorted(app_df, "review_text") == [
        ("",),
        ("first text",),
        ("pushed out",),
    ]


def test_export_omits_missing_optional_columns(records, apps, store):
    run = collect.export_history(records.drop("content", "reviewed_at"), apps, store)
    assert run.reviews.columns == ["app_name", "rating", "review_id", "source"]
    with pytest.raises(InputError, match="review_id"):
        collect.export_history(records.drop("review_id"), apps, store)


def test_malformed_lines_are_quarantined_with_reason(spark, store):
    # Synthetic lines, intentionally malformed.
    lines = ['{"app_id": "a", "at": "soon"}', " ", "<html>", '{"app_id": 5}']
    lines_df = frame(
        spark, LANDED_LINES, [{"file_name": "f", "raw_line": line} for line in lines]
    )
    assert ingest.ingest_lines(lines_df, store).count() == 1
    assert collect_sorted(store.read(ingest.QUARANTINE_TABLE)) == [
        ("f", "no app_id", '{"app_id": 5}'),
        ("f", "not one JSON object", "<html>"),
    ]
    counts = {"records": 1, "rejected_lines": 2, "unreadable_times": 1}
    assert store.snapshot().marks["ingest"] == counts


def test_ingest_seq_follows_json_line_order(spark, tmp_path):
    lines = (json.dumps({"app_id": "a", "score": i}) for i in range(500))
    (tmp_path / "fetch.jsonl").write_text("\n".join(lines))
    rows = collect_sorted(
        read_json_records(spark, str(tmp_path)), "ingest_seq", "score"
    )
    assert [score for _, score in rows] == list(range(500))


def test_upsert_is_idempotent_across_replayed_and_overlapping_batches(
    spark, odd_dir, store
):
    records = read_table(spark, odd_dir, "raw_reviews")
    seq = F.col("ingest_seq")
    for batch_filter in (seq < 900, seq < 900, seq.between(500, 6000), seq > 6000):
        current_df = merge.upsert_fetched_records(records.where(batch_filter), store)
    assert_same_table(
        current_df.toArrow(), run_sql(collection_sql.MERGE_FETCH_RUNS, odd_dir)
    )
    null_key_rows = collect_sorted(records.where("review_id IS NULL"), "ingest_seq")
    assert collect_sorted(store.read(merge.QUARANTINE), "ingest_seq") == null_key_rows


def test_small_upsert_rewrites_only_affected_month_partitions(spark, store):
    def make_row(seq: int, review_id: str, month: int, text: str) -> dict:
        review = {"app_id": "a", "review_id": review_id, "content": text}
        return review | {"ingest_seq": seq, "fetched_at": at(f"2025-{month:02}-15")}

    history = [make_row(month, f"r{month}", month, "first") for month in (1, 2, 3)]
    files_before = set(
        merge.upsert_fetched_records(
            frame(spark, RAW_REVIEWS, history), store
        ).inputFiles()
    )
    batch = [make_row(4, "r2", 4, "edited"), make_row(5, "r4", 4, "first")]
    current_df = merge.upsert_fetched_records(frame(spark, RAW_REVIEWS, batch), store)
    (replaced_file,) = files_before - set(current_df.inputFiles())
    assert "2025-02" in replaced_file and len(files_before) == 3
    assert [folder for folder in store.unused_folders() if folder in replaced_file]
    assert collect_sorted(current_df, "review_id", "edits") == [
        ("r1", 0),
        ("r2", 1),
        ("r3", 0),
        ("r4", 0),
    ]

    with store.transaction() as txn:
        txn.compact(merge.CURRENT_TABLE)
    current_df = merge.upsert_fetched_records(
        frame(spark, RAW_REVIEWS, [make_row(6, "r1", 5, "edited")]), store
    )
    assert collect_sorted(current_df, "review_id", "edits") == [
        ("r1", 1),
        ("r2", 1),
        ("r3", 0),
        ("r4", 0),
    ]
