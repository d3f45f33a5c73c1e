"""Tests for the outputs of the sentiment job, the insights job and the end-to-end pipeline."""

import pytest
from pyspark import TaskContext

from starsift.errors import InputError
from starsift.jobs.end_to_end import EndToEndPipeline
from starsift.jobs.insights import write_insights_report
from starsift.jobs.sentiment import score_exports
from starsift.operators.scoring import BatchScorer
from starsift.plans import insights_sql
from starsift.sources.folders import read_files
from starsift.sources.tables import read_table
from tests.support import (
    assert_same_table,
    csv_rows,
    files_frame,
    run_sql,
    collect_sorted,
)

# Synthetic exports, two of them intentionally malformed.
EXPORTS = {
    "B_reviews_1.csv": 'Note,Review Text,Rating\nkept,"bad,\r\nslow login",1.9\n,,x\n',
    "other.csv": "Rating,Bank/App Name,Review Text\n1,A,easy\n",
    "header_only.csv": "Review Text,Rating\n",
    "broken.csv": 'Review Text,Rating\n"open',
    "unrated.csv": "Review Text\ngood\n",
    "leftover.csv.tmp": "",
}


def test_scoring_writes_one_output_file_per_valid_input(spark, scorer, tmp_path):
    run = score_exports(files_frame(spark, EXPORTS), scorer, str(tmp_path))
    added_cols = "sentiment_score,sentiment_label"
    assert dict(
        collect_sorted(read_files(spark, run.scored_folder), "file_name", "body")
    ) == {
        "B_reviews_1_cleaned.csv": f"Note,Review Text,Rating,Bank/App Name,{added_cols}\n"
        'kept,"bad,\r\nslow login",1,B,-0.75,NEGATIVE\n,,0,B,,\n',
        "other_cleaned.csv": f"Rating,Bank/App Name,Review Text,{added_cols}\n1,A,easy,0.7,POSITIVE\n",
        "header_only_cleaned.csv": f"Review Text,Rating,Bank/App Name,{added_cols}\n",
    }
    summary = csv_rows(tmp_path / "summary")
    assert [
        (row["Bank/App Name"], row["Rating"], row["review_count"]) for row in summary
    ] == [
        ("A", "1", "1"),
        ("B", "0", "0"),
        ("B", "1", "1"),
    ]
    assert collect_sorted(run.skipped) == [
        ("broken.csv", "ends inside quotes"),
        ("unrated.csv", "no column 'Rating'"),
    ]
    with pytest.raises(FileExistsError):
        score_exports(files_frame(spark, EXPORTS), scorer, str(tmp_path))


def test_task_retries_do_not_drop_or_duplicate_reviews(spark, tmp_path):
    def fail_on_first_attempt(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")
        return [("POSITIVE", 1.0)] * len(texts)

    run = score_exports(
        files_frame(spark, EXPORTS), BatchScorer(fail_on_first_attempt), str(tmp_path)
    )
    output_rows = csv_rows(run.scored_folder)
    assert sorted(row["sentiment_score"] for row in output_rows) == ["", "1.0", "1.0"]


def test_insights_job_builds_report_from_scored_files(spark, scorer, lexicon, tmp_path):
    scored_dir = score_exports(
        files_frame(spark, EXPORTS), scorer, str(tmp_path / "in")
    ).scored_folder
    (tmp_path / "in" / "scored" / "cut_cleaned.csv").write_text('Rating\n"')
    output_dir = tmp_path / "out"
    report_text = write_insights_report(
        read_files(spark, scored_dir), lexicon, str(output_dir)
    ).as_text()
    assert [
        (row["section"], row["item"]) for row in csv_rows(output_dir / "report")
    ] == [
        ("best_app", "A"),
        ("bias", "one_star_share"),
        ("bias", "mean_length"),
        ("driver", "easy"),
        ("pain_point", "bad"),
        ("pain_point", "login"),
        ("pain_point", "slow"),
        ("recommendation", "performance"),
        ("recommendation", "authentication"),
        ("recommendation", "interface"),
    ]
    assert all(row["message"] in report_text for row in csv_rows(output_dir / "report"))
    assert [row["median"] for row in csv_rows(output_dir / "sentiment_boxes")] == [
        "0.7",
        "-0.75",
    ]
    assert [row["reviews"] for row in csv_rows(output_dir / "rating_bars")] == [
        "0",
        "1",
        "1",
        "1",
    ]
    assert [row["scored"] for row in csv_rows(output_dir / "sentiment_trend")] == [
        "1",
        "1",
    ]
    assert [row["weight"] for row in csv_rows(output_dir / "word_clouds")] == [
        "1.0"
    ] * 4
    assert [row["file_name"] for row in csv_rows(output_dir / "skipped")] == [
        "cut_cleaned.csv"
    ]


@pytest.mark.parametrize(
    ("negation", "side"), [(False, "driver"), (True, "pain_point")]
)
def test_not_good_is_a_complaint_only_with_negation(
    spark, lexicon, tmp_path, negation, side
):
    files = files_frame(spark, {"a_cleaned.csv": "Review Text\nnot good\n"})
    result = write_insights_report(files, lexicon, str(tmp_path), negation)
    expected = [(side, "good"), (side, "not")]
    assert collect_sorted(result.word_clouds, "side", "keyword") == expected
    assert (
        collect_sorted(result.report.where("section != 'bias'"), "section", "item")
        == expected
    )


class FailingModel:
    """Stub scorer or lemmatizer that raises an error to simulate a pipeline failure."""

    def predict(self, reviews, text):
        raise ConnectionError("made-up stop")

    tokenize = predict


def test_pipeline_resumes_after_failure(spark, odd_dir, lexicon, lemmatizer, store):
    records, apps = (
        read_table(spark, odd_dir, name) for name in ("raw_reviews", "store_apps")
    )
    with pytest.raises(InputError, match="content"):
        EndToEndPipeline(records.drop("content"), apps, lexicon, lemmatizer).run(store)
    with pytest.raises(ConnectionError):
        EndToEndPipeline(records, apps, lexicon, FailingModel()).run(store)
    assert store.snapshot().marks["finished_stages"] == ["export", "scoring"]

    expected = run_sql(insights_sql.END_TO_END_RUN, odd_dir)
    resumed_df = EndToEndPipeline(
        records, apps, lexicon, lemmatizer, FailingModel()
    ).run(store)
    rerun_df = EndToEndPipeline(
        records, apps, lexicon, FailingModel(), FailingModel()
    ).run(store)
    assert_same_table(resumed_df.toArrow(), expected)
    assert_same_table(rerun_df.toArrow(), expected)
    for table in (
        "sentiment_summary",
        "themed_reviews",
        "theme_terms",
        "banks",
        "report",
    ):
        assert store.read(table).count() > 0
