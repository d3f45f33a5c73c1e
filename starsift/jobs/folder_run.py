"""Run the sentiment, theme, insights and load jobs on one folder and report per-file results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.filesystem import require_empty_folder
from starsift.functions import naming
from starsift.jobs.insights import write_insights_report
from starsift.jobs.load import load_files
from starsift.jobs.sentiment import score_exports
from starsift.jobs.themes import extract_themes_from_exports
from starsift.operators.lemmas import Lemmatizer
from starsift.operators.polarity import Lexicon
from starsift.operators.scoring import LexiconScorer, Scorer
from starsift.parallel import run_concurrently
from starsift.scratch import materialize
from starsift.sinks.files import write_report
from starsift.sinks.store import Store
from starsift.sources import csv_files, exports
from starsift.sources.folders import read_files


def run_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    lexicon: Lexicon,
    lemmatizer: Lemmatizer,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Run all four jobs on the exports in ``folder`` and return a report with a row per CSV file.

    The jobs write to ``sentiment``, ``themes``, ``insights`` and ``warehouse`` under ``output``,
    each with its own list of skipped or rejected files. The insights and load jobs read the
    sentiment job's scored files. The report, also written to ``files``, has each file's ``status``
    and its ``scored``, ``themed`` and ``loaded`` record counts. ``scorer`` defaults to
    lexicon-based scoring.
    """
    require_empty_folder(spark, output)
    files = csv_files.ending_in(read_files(spark, folder), naming.CSV_SUFFIX)

    def score_report_and_load() -> DataFrame:
        sentiment_run = score_exports(
            files, scorer or LexiconScorer(lexicon), f"{output}/sentiment"
        )
        scored_files = read_files(spark, sentiment_run.scored_folder)
        _, load_result, score_stats = run_concurrently(
            spark,
            lambda: write_insights_report(scored_files, lexicon, f"{output}/insights"),
            lambda: load_files(scored_files, Store(spark, f"{output}/warehouse")),
            lambda: materialize(_summarize_scores_by_file(scored_files)),
        )
        loaded_counts = load_result.log.select(
            "file_name", F.col("reviews_inserted").alias("loaded")
        )
        return score_stats.join(loaded_counts, "file_name").withColumnRenamed(
            "file_name", "scored_name"
        )

    file_stats, app_themes, statuses = run_concurrently(
        spark,
        score_report_and_load,
        lambda: extract_themes_from_exports(files, lemmatizer, f"{output}/themes"),
        lambda: materialize(
            exports.validate_exports(files).select("file_name", "status")
        ),
    )
    themed_counts = app_themes.reviews.groupBy("file_name").agg(
        F.count("*").alias("themed")
    )
    file_report = (
        statuses.withColumn(
            "scored_name", naming.replace_extension("file_name", naming.SCORED_SUFFIX)
        )
        .withColumn("scored_name", naming.safe_file_name("scored_name"))
        .join(file_stats, "scored_name", "left")
        .join(themed_counts, "file_name", "left")
        .select("file_name", "status", "scored", "mean_sentiment", "themed", "loaded")
        .fillna(0, ["scored", "themed", "loaded"])
    )
    return write_report(file_report, f"{output}/files", ["file_name"])


def _summarize_scores_by_file(scored_files: DataFrame) -> DataFrame:
    records = csv_files.records_of(exports.parse_scored_exports(scored_files))
    return (
        exports.with_scored_columns(records)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("scored"),
            F.avg("sentiment_score").alias("mean_sentiment"),
        )
    )
