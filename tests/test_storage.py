"""Tests for transactional tables, named file I/O and the shared scratch directory."""

import random
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starsift import scratch
from starsift.errors import ConcurrentWriteError, InputError
from starsift.parallel import run_concurrently
from starsift.schemas import SCORED_REVIEWS
from starsift.sinks import files, named_files
from starsift.sources.folders import read_files
from starsift.sources.tables import read_table
from tests.support import (
    assert_same_table,
    csv_rows,
    frame,
    explain_plan,
    read_table_rows,
    collect_sorted,
)


def test_transaction_commits_atomically(spark, store):
    with store.transaction() as txn:
        txn.append("a", spark.range(2))
        txn.append("b", txn.read("a").where("id = 1"))
        assert store.snapshot().names() == []
    assert (collect_sorted(store.read("a")), collect_sorted(store.read("b"))) == (
        [(0,), (1,)],
        [(1,)],
    )


def test_failed_write_rolls_back_transaction(spark, store):
    with store.transaction() as txn:
        txn.append("a", spark.range(1))
    failing_df = spark.range(50).selectExpr(
        "if(id < 49, id, raise_error('made-up failure')) AS id"
    )
    with pytest.raises(PySparkException), store.transaction() as txn:
        txn.replace("a", spark.range(5))
        txn.append("b", failing_df)
    assert store.snapshot().names() == ["a"] and collect_sorted(store.read("a")) == [
        (0,)
    ]


def test_reader_snapshot_is_isolated_from_later_commits(spark, store):
    with store.transaction() as txn:
        txn.append("a", spark.range(1))
        txn.append("a", spark.range(1, 2))
    snapshot_df = store.read("a")
    for i in range(11):
        with store.transaction() as txn:
            assert txn.marks.get("last", -1) == i - 1
            txn.marks["last"] = i
    with store.transaction() as txn:
        txn.append("a", spark.range(2, 3))
        txn.compact("a")
    assert len(store.snapshot().folders("a")) == 1
    assert (
        spark.read.parquet(*store.unused_folders()).count()
        == len(store.unused_folders())
        == 3
    )
    assert (snapshot_df.count(), store.read("a").count()) == (2, 3)


def test_stale_transaction_raises_concurrent_write_error(store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as slow_txn:
        slow_txn.marks["writer"] = "slow"
        with store.transaction() as fast_txn:
            fast_txn.marks["writer"] = "fast"
    assert store.snapshot().marks == {"writer": "fast"}


def test_append_enforces_table_schema(spark, store):
    with pytest.raises(FileNotFoundError, match="No table 'a'"):
        store.read("a")
    with pytest.raises(InputError, match="id:bigint"), store.transaction() as txn:
        txn.create("a", spark.range(1).schema)
        txn.append("a", spark.range(1).select(F.col("id").cast("string")))


def test_named_files_round_trip_preserves_names(spark, tmp_path):
    names = [".dot.csv", "_1_Bank.csv", "a b+c%20.csv", "plain.csv", "x=1 [2].csv"]
    lines = [
        (name, record_no, f"{name} {record_no}")
        for record_no in (2, 1)
        for name in names
    ]
    output_dir = str(tmp_path / "with space")
    lines_df = spark.createDataFrame(lines, ["file_name", "record_no", "line"])
    named_files.write_text_files(lines_df, output_dir)
    actual = collect_sorted(read_files(spark, output_dir), "file_name", "body")
    assert actual == [(name, f"{name} 1\n{name} 2\n") for name in names]


def test_unsafe_file_names_stay_inside_output_directory(spark, tmp_path):
    names = ["../up.csv", "a:b.csv", "a/b.csv", "ጥ" * 100 + ".csv", "ጥ" * 101 + ".csv"]
    lines = [(name, 0, f"name\n{name}") for name in names]
    lines_df = spark.createDataFrame(lines, ["file_name", "record_no", "line"])
    named_files.write_text_files(lines_df, str(tmp_path / "out"))
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert sorted(row["name"] for row in csv_rows(tmp_path / "out")) == sorted(names)


def test_special_characters_round_trip_through_csv_and_json(spark, tmp_path):
    # Generate random texts from characters that are likely to break parsing or escaping.
    rng, special_chars = (
        random.Random(6),
        "a #\",\\'\r\n\t\x00\x1a\x85\u2028\ufeff\uffff😀",
    )
    texts = [
        "".join(rng.choices(special_chars, k=rng.randint(1, 5))) for _ in range(5000)
    ]
    rows = [
        {"row_id": i, "review_text": text, "source": text}
        for i, text in enumerate(texts)
    ]
    reviews = frame(spark, SCORED_REVIEWS, rows)
    files.write_csv_by_app(reviews, f"{tmp_path}/csv")
    files.write_json(reviews, f"{tmp_path}/json")
    for file_format, read in {"csv": files.read_csv, "json": files.read_json}.items():
        actual_df = read(spark, f"{tmp_path}/{file_format}", SCORED_REVIEWS)
        assert_same_table(
            actual_df.select(reviews.columns).toArrow(), reviews.toArrow()
        )


def test_read_files_rejects_missing_paths_and_duplicate_names(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_files(spark, [str(tmp_path), str(tmp_path / "absent.csv")])
    for subdir in ("monday", "tuesday"):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "same.csv").write_text("Rating\n")
    with pytest.raises(InputError, match="same.csv"):
        read_files(spark, str(tmp_path))


def test_filter_by_app_prunes_csv_partitions(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "csv"
    app = 'The "Q", 24/7'
    files.write_csv_by_app(
        read_table(spark, odd_dir, "scored_reviews"), str(output_dir)
    )
    app_rows = [
        row
        for row in read_table_rows(odd_dir, "scored_reviews")
        if row["app_name"] == app
    ]
    filtered_df = files.filter_by_app(
        files.read_csv(spark, str(output_dir), SCORED_REVIEWS), app
    )
    assert "PartitionFilters: [isnotnull(app_folder" in explain_plan(filtered_df)
    assert filtered_df.count() == len(app_rows)
    (partition_dir,) = output_dir.glob("app_folder=The*")
    written = {
        int(row["row_id"]): row["review_text"] for row in csv_rows(partition_dir)
    }
    assert written == {row["row_id"]: row["review_text"] or "" for row in app_rows}


def test_scratch_tables_use_checkpoint_directory_and_are_cleaned_up(spark):
    with scratch.temporarily(spark.range(3)) as scratch_df:
        path = Path(urlsplit(scratch_df.inputFiles()[0]).path)
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.parent.exists()


def test_intermediates_are_deleted_after_step_and_result_on_context_exit(spark):
    def get_input_paths(df) -> list[Path]:
        return [Path(urlsplit(uri).path) for uri in df.inputFiles()]

    def run_step():
        (df,) = run_concurrently(spark, lambda: scratch.materialize(spark.range(3)))
        temp_paths.extend(get_input_paths(df))
        return df.where("id > 0")

    temp_paths = []
    with scratch.working_tables():
        result = scratch.materialize_step(run_step)
        assert (
            temp_paths and not any(map(Path.exists, temp_paths)) and result.count() == 2
        )
    assert not any(map(Path.exists, get_input_paths(result)))


def test_cluster_requires_checkpoint_directory():
    class FakeClusterSession:
        conf = {}
        master = "yarn"
        sparkContext = property(lambda self: self)

        def getCheckpointDir(self):
            return None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(FakeClusterSession())


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(2).count())
        )
    assert finished == [2]
