"""CLI commands for batch jobs and predefined queries."""

import os
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from starsift.cli import options as O
from starsift.errors import InputError
from starsift.filesystem import require_empty_folder
from starsift.jobs import (
    collect,
    ingest,
    insights,
    learning,
    load,
    merge,
    repair,
    sentiment,
    themes,
)
from starsift.jobs.database_load import load_files_into
from starsift.jobs.end_to_end import EndToEndPipeline
from starsift.jobs.folder_run import run_folder
from starsift.operators import collection, warehouse
from starsift.plans.catalog import all_queries
from starsift.sinks.database import Database
from starsift.sinks.files import write_parquet, write_report
from starsift.sinks.store import Store
from starsift.sinks.warehouse import BANKS, REVIEWS
from starsift.sources import exports, landing
from starsift.sources.folders import read_files, read_lines

# Read from environment variables because command-line arguments are visible to other users.
_CREDENTIALS = {"user": "STARSIFT_DB_USER", "password": "STARSIFT_DB_PASSWORD"}

_PREVIEW_ROWS = 60


def _check_landing(spark: SparkSession, given: Namespace) -> None:
    """Report malformed, incomplete and duplicate lines per landing file, and profile JSON keys."""
    lines = read_lines(spark, given.inputs)
    require_empty_folder(spark, given.output)
    _show_preview(
        write_report(
            landing.build_quality_report(lines), f"{given.output}/files", ["file_name"]
        )
    )
    _show_preview(
        write_report(
            landing.profile_field_types(lines), f"{given.output}/keys", ["field_name"]
        )
    )


def _check_exports(spark: SparkSession, given: Namespace) -> None:
    """Validate each exported file and report whether it can be scored."""
    validation_results = exports.validate_exports(read_files(spark, given.inputs))
    require_empty_folder(spark, given.output)
    _show_preview(
        write_report(validation_results, f"{given.output}/files", ["file_name"])
    )


def _ingest(spark: SparkSession, given: Namespace) -> None:
    """Ingest JSON Lines landing files into a typed table and quarantine malformed lines."""
    ingest.ingest_lines(read_lines(spark, given.inputs), Store(spark, given.store))


def _collect(spark: SparkSession, given: Namespace) -> None:
    """Export each app's latest reviews for one locale as CSV and JSON."""
    records = O.records(spark, given)
    apps = O.apps(spark, given)
    locale = (given.language, given.country)
    _show_preview(
        collect.export_latest_reviews(
            records, apps, given.output, given.per_app, *locale
        ).report
    )


def _export_history(spark: SparkSession, given: Namespace) -> None:
    """Clean and export the full review history."""
    store = Store(spark, given.store)
    _show_preview(
        collect.export_history(
            O.records(spark, given), O.apps(spark, given), store
        ).report
    )


def _merge(spark: SparkSession, given: Namespace) -> None:
    """Upsert fetched records into the current reviews table, tracking edit counts."""
    records = landing.read_parquet_records(spark, given.records)
    merge.upsert_fetched_records(records, Store(spark, given.store), given.commits)


def _score_sentiment(spark: SparkSession, given: Namespace) -> None:
    """Score exported CSV files and summarize them by app and rating."""
    files = O.exports(spark, given)
    _show_preview(
        sentiment.score_exports(files, O.scorer(spark, given), given.output).summary
    )


def _extract_themes(spark: SparkSession, given: Namespace) -> None:
    """Extract each app's keywords and themes from exported CSV files."""
    files = O.exports(spark, given)
    lemmatizer = O.lemmatizer(spark, given)
    result = themes.extract_themes_from_exports(
        files, lemmatizer, given.output, given.themes, given.seed
    )
    _show_preview(result.model.names())


def _fit_themes(spark: SparkSession, given: Namespace) -> None:
    """Fit a theme model on scored reviews across all apps and save it."""
    reviews = O.read_archive(spark, given)
    lemmatizer = O.lemmatizer(spark, given)
    model = themes.fit_and_save_common_themes(
        reviews, lemmatizer, given.model, given.themes, given.seed
    )
    _show_preview(model.names())


def _assign_themes(spark: SparkSession, given: Namespace) -> None:
    """Label fetched records using a saved theme model, without refitting it."""
    records = O.records(spark, given)
    lemmatizer = O.lemmatizer(spark, given)
    write_parquet(
        themes.label_with_saved_themes(records, lemmatizer, given.model), given.output
    )


def _report_insights(spark: SparkSession, given: Namespace) -> None:
    """Report drivers, pain points, recommendations, bias warnings and chart data for scored CSVs."""
    files = read_files(spark, given.inputs)
    lexicon = O.lexicon(spark, given)
    print(
        insights.write_insights_report(
            files, lexicon, given.output, given.negation
        ).as_text()
    )


def _load(spark: SparkSession, given: Namespace) -> None:
    """Load scored CSV files into the warehouse, atomically per file."""
    _show_preview(
        load.load_files(read_files(spark, given.inputs), Store(spark, given.store)).log
    )


def _load_database(spark: SparkSession, given: Namespace) -> None:
    """Load scored CSV files over JDBC, using STARSIFT_DB_USER and STARSIFT_DB_PASSWORD."""
    credentials = {
        name: os.environ[env_var]
        for name, env_var in _CREDENTIALS.items()
        if env_var in os.environ
    }
    database = Database(spark, given.url, credentials, given.connections)
    _show_preview(load_files_into(database, read_files(spark, given.inputs)))


def _load_archive(spark: SparkSession, given: Namespace) -> None:
    """Insert scored reviews that are not yet in the warehouse."""
    job = load.upsert_scores if given.update_scores else load.load_new_reviews
    job(O.read_archive(spark, given), Store(spark, given.store))


def _audit(spark: SparkSession, given: Namespace) -> None:
    """Audit the warehouse for unknown banks, duplicate names or loads, and unscored reviews."""
    snapshot = Store(spark, given.store).snapshot()
    _show_preview(warehouse.audit(snapshot.read(BANKS), snapshot.read(REVIEWS)))


def _repair(spark: SparkSession, given: Namespace) -> None:
    """Merge banks with the same name and deduplicate stored reviews."""
    repair.deduplicate_warehouse(Store(spark, given.store))


def _backfill(spark: SparkSession, given: Namespace) -> None:
    """Backfill sentiment scores for reviews that were loaded without them."""
    repair.backfill_scores(Store(spark, given.store), O.scorer(spark, given))


def _compact(spark: SparkSession, given: Namespace) -> None:
    """Compact tables fragmented by small loads and list unreferenced folders."""
    store = Store(spark, given.store)
    with store.transaction() as txn:
        for table in txn.names():
            txn.compact(table)
    print("\n".join(store.unused_folders()))


def _train(spark: SparkSession, given: Namespace) -> None:
    """Train a classifier on labelled reviews and evaluate it on the most recent 20 percent."""
    _show_preview(
        learning.train_and_evaluate(
            O.read_archive(spark, given), given.output
        ).evaluation
    )


def _learn_lexicon(spark: SparkSession, given: Namespace) -> None:
    """Learn word polarities from labelled reviews and list them alongside an existing lexicon."""
    learning.learn_lexicon(
        O.read_archive(spark, given), O.read_lexicon(spark, given), given.output
    )


def _run_pipeline(spark: SparkSession, given: Namespace) -> None:
    """Export, score, extract themes, load and report; rerun to resume after an interruption."""
    pipeline = EndToEndPipeline(
        O.records(spark, given),
        O.apps(spark, given),
        O.lexicon(spark, given),
        O.lemmatizer(spark, given),
        O.scorer(spark, given),
        given.themes,
        given.seed,
    )
    _show_preview(pipeline.run(Store(spark, given.store)))


def _run_folder(spark: SparkSession, given: Namespace) -> None:
    """Score, extract themes, report and load a folder of exports, tracking each file's status."""
    models = O.lexicon(spark, given), O.lemmatizer(spark, given), O.scorer(spark, given)
    _show_preview(run_folder(spark, given.folder, given.output, *models))


def _query(spark: SparkSession, given: Namespace) -> None:
    """Run a predefined query on a data folder, or list the queries if no name is given."""
    queries = all_queries()
    if given.name is None:
        print(
            "\n".join(f"{name:32} {query.__doc__}" for name, query in queries.items())
        )
    elif given.name not in queries:
        raise InputError(f"No query named '{given.name}'; 'starsift query' lists them")
    elif given.output:
        write_parquet(queries[given.name](spark, given.data), given.output)
    else:
        _show_preview(queries[given.name](spark, given.data))


def _show_preview(df: DataFrame) -> None:
    df.orderBy(*df.columns[:2]).show(_PREVIEW_ROWS, truncate=60)


_THEME_MODEL = O.required("--model", "folder of the theme model")

COMMANDS = (
    O.Command("check-landing", _check_landing, O.paths("landed JSON Lines") | O.OUTPUT),
    O.Command("check-exports", _check_exports, O.paths("exported files") | O.OUTPUT),
    O.Command("ingest", _ingest, O.paths("landed JSON Lines") | O.STORE),
    O.Command(
        "collect",
        _collect,
        O.RECORDS
        | O.APPS
        | O.OUTPUT
        | O.number("--per-app", "newest records per app", collection.REVIEWS_PER_APP)
        | O.optional("--language", "language of the reviews", collection.LANGUAGE)
        | O.optional("--country", "country of the store", collection.COUNTRY),
    ),
    O.Command("history", _export_history, O.RECORDS | O.APPS | O.STORE),
    O.Command(
        "merge",
        _merge,
        O.required("--records", "fetched records in Parquet, with a lasting ingest_seq")
        | O.STORE
        | O.number("--commits", "steps to commit in", 1),
    ),
    O.Command("sentiment", _score_sentiment, O.EXPORTS | O.OUTPUT | O.SCORER),
    O.Command("themes", _extract_themes, O.EXPORTS | O.OUTPUT | O.THEMING),
    O.Command("fit-themes", _fit_themes, O.ARCHIVE | _THEME_MODEL | O.THEMING),
    O.Command(
        "assign-themes",
        _assign_themes,
        O.RECORDS | _THEME_MODEL | O.OUTPUT | O.LEMMATIZER,
    ),
    O.Command(
        "insights",
        _report_insights,
        O.paths("scored CSV files") | O.OUTPUT | O.LEXICON | O.NEGATION,
    ),
    O.Command("load", _load, O.paths("scored CSV files") | O.STORE),
    O.Command(
        "load-database",
        _load_database,
        O.paths("scored CSV files")
        | O.required("--url", "JDBC address of the database")
        | O.number("--connections", "connections to use at once", 8),
    ),
    O.Command(
        "load-archive",
        _load_archive,
        O.ARCHIVE
        | O.STORE
        | O.flag("--update-scores", "also give stored reviews newer scores"),
    ),
    O.Command("audit", _audit, O.STORE),
    O.Command("repair", _repair, O.STORE),
    O.Command("backfill", _backfill, O.STORE | O.SCORER),
    O.Command("compact", _compact, O.STORE),
    O.Command("train", _train, O.ARCHIVE | O.OUTPUT),
    O.Command("learn-lexicon", _learn_lexicon, O.ARCHIVE | O.LEXICON | O.OUTPUT),
    O.Command(
        "run-all",
        _run_pipeline,
        O.RECORDS | O.APPS | O.STORE | O.SCORER | O.LEXICON | O.THEMING,
    ),
    O.Command(
        "run-folder",
        _run_folder,
        {"folder": {"help": "exported CSV files"}}
        | O.OUTPUT
        | O.SCORER
        | O.LEXICON
        | O.LEMMATIZER,
    ),
    O.Command(
        "query",
        _query,
        {"name": {"nargs": "?", "help": "the query"}}
        | O.optional("--data", "folder with one Parquet table per input", ".")
        | O.optional(
            "--output", "write the whole result as Parquet instead of showing its start"
        ),
    ),
)
