"""Tests that every file in a folder on disk is read, regardless of its name or size."""

import random

import pytest

from starsift.jobs.folder_run import run_folder
from starsift.jobs.insights import write_insights_report
from starsift.jobs.sentiment import score_exports
from starsift.sources.folders import read_files, watch_files
from starsift.streaming.landing import SCORING_LOG, score_arriving_exports
from tests.support import csv_rows, collect_sorted

HEADER = "Bank/App Name,Review Text,Rating\n"


def stored(folder, file_contents: dict[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in file_contents.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_hidden_files_are_scored_and_empty_files_are_reported(spark, scorer, tmp_path):
    file_contents = dict.fromkeys(
        ["a.csv", "_b_reviews_1.csv", ".c.csv"], f"{HEADER}A,good,5\n"
    )
    folder = stored(tmp_path / "in", file_contents | {"empty.csv": ""})
    run = score_exports(read_files(spark, folder), scorer, str(tmp_path / "out"))
    assert collect_sorted(run.skipped) == [("empty.csv", "no header")]
    assert sorted(path.name for path in (tmp_path / "out" / "scored").iterdir()) == [
        ".c_cleaned.csv",
        "_b_reviews_1_cleaned.csv",
        "a_cleaned.csv",
    ]


def test_file_stream_scores_each_file_once(spark, scorer, store, tmp_path):
    batches = [
        {"_a.csv": f"{HEADER}A,good,5\n"},
        {},
        {"empty.csv": "", "b.csv": HEADER},
    ]
    for file_contents in batches:
        files = watch_files(spark, stored(tmp_path / "in", file_contents))
        score_arriving_exports(files, scorer, store).awaitTermination()
    assert collect_sorted(
        store.read(SCORING_LOG), "file_name", "records", "reason"
    ) == [
        ("_a.csv", 1, None),
        ("b.csv", 0, None),
        ("empty.csv", None, "no header"),
    ]


def test_run_folder_reports_status_of_every_csv_file(
    spark, lexicon, lemmatizer, tmp_path
):
    file_contents = {
        "_A_reviews_1.csv": "Review Text,Rating\neasy,5\n,3\n",
        "nameless.csv": f"{HEADER}A,easy,5\n,easy,4\n",
        "unrated.csv": "Review Text\nslow login\n",
        "header.csv": HEADER,
        "empty.csv": "",
        "notes.txt": "not an export",
    }
    input_dir = stored(tmp_path / "in", file_contents)
    output_dir = tmp_path / "out"
    assert collect_sorted(
        run_folder(spark, input_dir, str(output_dir), lexicon, lemmatizer)
    ) == [
        ("_A_reviews_1.csv", "ok", 2, 0.7, 1, 2),
        ("empty.csv", "broken", 0, None, 0, 0),
        ("header.csv", "ok", 0, None, 0, 0),
        ("nameless.csv", "ok", 2, 0.7, 1, 0),
        ("unrated.csv", "no_rating_column", 0, None, 1, 0),
    ]
    assert [
        row["file_name"] for row in csv_rows(output_dir / "themes" / "skipped")
    ] == ["empty.csv"]
    assert "easy" in [
        row["item"] for row in csv_rows(output_dir / "insights" / "report")
    ]
