"""CLI commands for streaming jobs that watch a folder and update tables incrementally."""

from argparse import Namespace

from pyspark.sql import SparkSession

from starsift import schemas
from starsift.cli import options as O
from starsift.errors import InputError
from starsift.sinks.store import Store
from starsift.sources.folders import watch_files, watch_lines, watch_parquet
from starsift.streaming import fetches, landing, running_totals, warehouse

# Maps each target table to the function that starts its stream and the loaders for extra inputs.
_RECORD_STREAMS = {
    fetches.FIRST_ARRIVALS: (fetches.keep_first_arrivals, ()),
    fetches.LATEST_REVIEWS: (fetches.keep_newest, ()),
    fetches.DAILY_COUNTS: (fetches.keep_daily_counts, ()),
    fetches.SENTIMENT_SUMMARY: (fetches.keep_sentiment_summary, (O.apps, O.scorer)),
    running_totals.DAILY_SENTIMENT: (running_totals.keep_daily_sentiment, (O.scorer,)),
    running_totals.TOP_KEYWORDS: (running_totals.keep_top_keywords, (O.lexicon,)),
}
_SCORED_STREAMS = {
    running_totals.BIAS_WARNINGS: running_totals.keep_bias_warnings,
    "warehouse": warehouse.load_arriving_reviews,
}


def _watch_landing(spark: SparkSession, given: Namespace) -> None:
    """Parse, clean and tag JSON Lines as they arrive in the landing folder."""
    lines = watch_lines(spark, given.folder, given.batch_files)
    store = Store(spark, given.store)
    landing.ingest_landing(
        lines, O.apps(spark, given), store, given.every
    ).awaitTermination()


def _watch_exports(spark: SparkSession, given: Namespace) -> None:
    """Score each new CSV file in the export folder once."""
    files = watch_files(spark, given.folder)
    store = Store(spark, given.store)
    scorer = O.scorer(spark, given)
    landing.score_arriving_exports(files, scorer, store, given.every).awaitTermination()


def _watch_records(spark: SparkSession, given: Namespace) -> None:
    """Update a table incrementally as fetched records arrive in Parquet files."""
    start_stream, input_loaders = _RECORD_STREAMS[given.keep]
    if (O.apps in input_loaders and not given.apps) or (
        O.lexicon in input_loaders and not given.lexicon
    ):
        raise InputError(f"Keeping {given.keep} needs --{input_loaders[0].__name__}")
    records = watch_parquet(spark, given.folder, schemas.RAW_REVIEWS, given.batch_files)
    extra_inputs = (loader(spark, given) for loader in input_loaders)
    start_stream(
        records, *extra_inputs, Store(spark, given.store), given.every
    ).awaitTermination()


def _watch_scored(spark: SparkSession, given: Namespace) -> None:
    """Update bias warnings or the warehouse as scored reviews arrive in Parquet files."""
    scored_reviews = watch_parquet(
        spark, given.folder, schemas.SCORED_REVIEWS, given.batch_files
    )
    _SCORED_STREAMS[given.keep](
        scored_reviews, Store(spark, given.store), given.every
    ).awaitTermination()


def _keep_option(streams: dict) -> O.Options:
    return {
        "--keep": {
            "required": True,
            "choices": list(streams),
            "help": "what to keep current",
        }
    }


_WATCH_OPTIONS = (
    {"folder": {"help": "the folder in which new files appear"}}
    | O.STORE
    | O.optional(
        "--every", "keep running, such as '5 minutes'; by default stop when caught up"
    )
)
_MICRO_BATCH_OPTIONS = _WATCH_OPTIONS | O.number(
    "--batch-files", "files per commit, or 0 for all", 0, least=0
)

COMMANDS = (
    O.Command("watch-landing", _watch_landing, _MICRO_BATCH_OPTIONS | O.APPS),
    O.Command("watch-exports", _watch_exports, _WATCH_OPTIONS | O.SCORER),
    O.Command(
        "watch-records",
        _watch_records,
        _MICRO_BATCH_OPTIONS
        | _keep_option(_RECORD_STREAMS)
        | O.optional("--apps", "the listed apps")
        | O.SCORER,
    ),
    O.Command(
        "watch-scored",
        _watch_scored,
        _MICRO_BATCH_OPTIONS | _keep_option(_SCORED_STREAMS),
    ),
)
