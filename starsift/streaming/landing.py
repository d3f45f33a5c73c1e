"""Streaming file ingestion: load JSON Lines into the export table and score CSV exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.jobs.sentiment import score_file_records, write_scored_files
from starsift.operators.collection import select_export_columns, with_app_name
from starsift.operators.scoring import Scorer
from starsift.operators.skew import ensure_min_parallelism
from starsift.parallel import run_concurrently
from starsift.schemas import EXPORT, NEGATIVE, POSITIVE
from starsift.scratch import materialize, temporarily
from starsift.sinks.store import Store, Transaction
from starsift.sources import landing
from starsift.sources.csv_pieces import read_chunks
from starsift.streaming.commits import commit_batches

LANDED_EXPORT = "landed_export"
REJECTED_LINES = "rejected_lines"
SCORING_LOG = "scoring_log"

UNLISTED_APP = "unlisted app"


def ingest_landing(
    lines: DataFrame, apps: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append the listed apps' records to ``landed_export``, other lines to ``rejected_lines``."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        kind = F.col("kind")
        enriched = with_app_name(
            landing.parse_lines(ensure_min_parallelism(batch)), apps, keep_unlisted=True
        )
        is_unlisted = (kind == landing.RECORD) & F.isnull("app_name")
        classified = enriched.withColumn(
            "kind", F.when(is_unlisted, UNLISTED_APP).otherwise(kind)
        )
        with temporarily(landing.clear_raw_line_unless_rejected(classified)) as parsed:
            export_df = select_export_columns(
                parsed.where(kind == landing.RECORD), "file_name"
            )
            txn.append(LANDED_EXPORT, export_df.select("file_name", *EXPORT.names))
            txn.append(REJECTED_LINES, landing.rejected_lines(parsed))

    return commit_batches(lines, store, "ingest_landing", process_batch, interval)


def score_arriving_exports(
    files: DataFrame, scorer: Scorer, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Write each new CSV file's scored copy under ``scored`` and its outcome to ``scoring_log``.

    ``files`` is a stream of ``file_name`` and ``body``, or a listing from ``watch_files``.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        if "body" not in batch.columns:
            processed_files = txn.read(SCORING_LOG, batch.schema)
            batch = read_chunks(
                materialize(batch.join(processed_files, "file_name", "left_anti"))
            )
        with temporarily(score_file_records(batch, scorer)) as scored:
            run_concurrently(
                batch.sparkSession,
                lambda: write_scored_files(scored, f"{store.path}/scored"),
                lambda: txn.append(SCORING_LOG, _summarize_file_outcomes(scored)),
            )

    return commit_batches(files, store, "score_exports", process_batch, interval)


def _summarize_file_outcomes(scored: DataFrame) -> DataFrame:
    is_valid = F.isnull("reason")
    label = F.col("sentiment_label")
    return (
        scored.withColumnRenamed("problem", "reason")
        .groupBy("file_name", "reason")
        .agg(
            F.when(is_valid, "scored").otherwise("skipped").alias("status"),
            F.when(is_valid, F.count("record_no")).alias("records"),
            F.when(is_valid, F.count_if(label == POSITIVE)).alias("positive_reviews"),
            F.when(is_valid, F.count_if(label == NEGATIVE)).alias("negative_reviews"),
            F.avg("sentiment_score").alias("mean_sentiment"),
        )
    )
