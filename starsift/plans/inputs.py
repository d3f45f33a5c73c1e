"""Factories for the lexicon, lemmatizer and storage that queries build from a data directory."""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import SparkSession

from starsift.operators.lemmas import TableLemmatizer
from starsift.operators.polarity import Lexicon
from starsift.operators.scoring import LexiconScorer
from starsift.scratch import new_scratch_path
from starsift.sinks.database import Database, trial_database
from starsift.sinks.store import Store
from starsift.sinks.warehouse import BANKS, REVIEWS, create_warehouse
from starsift.sources.tables import read_table, table_path

DATABASE_URL = "spark.starsift.database.url"


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon(read_table(spark, data_dir, "polarity_lexicon"))


def lexicon_scorer(spark: SparkSession, data_dir: str) -> LexiconScorer:
    return LexiconScorer(lexicon(spark, data_dir))


def lemmatizer(spark: SparkSession, data_dir: str) -> TableLemmatizer:
    return TableLemmatizer(
        read_table(spark, data_dir, "stop_words"),
        read_table(spark, data_dir, "word_lemmas"),
    )


def create_store(spark: SparkSession, prefix: str) -> Store:
    """Create an empty store in the session's shared scratch directory."""
    return Store(spark, new_scratch_path(spark, prefix))


def new_warehouse(spark: SparkSession, data_dir: str) -> Store:
    """Create a warehouse seeded with ``banks`` and ``stored_reviews`` from ``data_dir``."""
    return create_warehouse(
        create_store(spark, "warehouse"),
        table_path(data_dir, "banks"),
        table_path(data_dir, "stored_reviews"),
    )


@contextmanager
def database(spark: SparkSession, data_dir: str) -> Iterator[Database]:
    """Yield the database at the session's ``DATABASE_URL``, or a temporary one if it is unset.

    Empty tables are seeded with ``banks`` and ``stored_reviews`` from ``data_dir``.
    """
    url = spark.conf.get(DATABASE_URL, None)
    with nullcontext(Database(spark, url)) if url else trial_database(spark) as db:
        db.create_tables()
        for table, source_name in ((BANKS, "banks"), (REVIEWS, "stored_reviews")):
            if db.is_empty(table):
                db.copy_into(table, read_table(spark, data_dir, source_name))
        yield db
