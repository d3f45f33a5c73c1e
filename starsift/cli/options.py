"""Shared CLI options and helpers that load the inputs and models they specify."""

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.errors import InputError
from starsift.models.classifier import ClassifierScorer
from starsift.models.pretrained import OnnxSentimentModel, SpacyLemmas
from starsift.operators import lemmas, scoring, themes
from starsift.operators.polarity import Lexicon
from starsift.sources import landing
from starsift.sources.exports import only_latest
from starsift.sources.folders import read_files
from starsift.sources.tables import read_with_schema

# Maps the name of an option to its argparse settings.
Options = dict[str, dict]


class Command(NamedTuple):
    """A subcommand that uses its handler's docstring as help text."""

    name: str
    run: Callable[[SparkSession, Namespace], None]
    options: Options

    def add_to(self, subparsers) -> None:
        help_text = self.run.__doc__
        parser = subparsers.add_parser(self.name, help=help_text, description=help_text)
        parser.set_defaults(run=self.run)
        for name, settings in self.options.items():
            parser.add_argument(name, **settings)


def required(name: str, help_text: str) -> Options:
    return {name: {"required": True, "help": help_text}}


def optional(name: str, help_text: str, default: str | None = None) -> Options:
    return {
        name: {
            "default": default,
            "help": f"{help_text} ({default})" if default else help_text,
        }
    }


def number(name: str, help_text: str, default: int, least: int = 1) -> Options:
    def parse_int(text: str) -> int:
        if int(text) < least:
            raise ArgumentTypeError(f"must be at least {least}")
        return int(text)

    return {
        name: {
            "type": parse_int,
            "default": default,
            "help": f"{help_text} ({default})",
        }
    }


def flag(name: str, help_text: str) -> Options:
    return {name: {"action": "store_true", "help": help_text}}


def paths(help_text: str) -> Options:
    return {"inputs": {"nargs": "+", "metavar": "PATH", "help": help_text}}


OUTPUT = required("--output", "folder for the results")
STORE = required("--store", "folder of the tables to keep")
APPS = required("--apps", "Parquet or CSV with app_id and app_name")
LEXICON = required("--lexicon", "Parquet or CSV with term and polarity")
ARCHIVE = required("--reviews", "scored reviews in Parquet")
RECORDS = required("--records", "fetched records") | flag(
    "--json", "the records are JSON Lines, not Parquet"
)
EXPORTS = paths("exported CSV files") | flag(
    "--latest", "take only each app's newest export"
)
NEGATION = flag(
    "--negation", "let no, not and never turn the next word of the lexicon around"
)
SCORER = (
    optional("--lexicon", "score with this Parquet or CSV of term and polarity")
    | NEGATION
    | optional("--classifier", "score with this model from the train command")
    | optional("--onnx-model", "score with the pretrained model in this folder")
    | number("--batch-size", "texts per call of a pretrained model", scoring.BATCH_SIZE)
)
LEMMATIZER = (
    optional(
        "--stop-words", "Parquet or CSV with word; by default Spark's English list"
    )
    | optional("--lemmas", "Parquet or CSV with surface and lemma")
    | optional("--spacy-model", "clean with this spaCy model instead of the two lists")
)
THEMING = (
    LEMMATIZER
    | number("--themes", "how many themes to find", themes.THEMES)
    | number("--seed", "seed of the clustering", themes.SEED, least=0)
)


def exports(spark: SparkSession, given: Namespace) -> DataFrame:
    files = read_files(spark, given.inputs)
    return only_latest(files) if given.latest else files


def records(spark: SparkSession, given: Namespace) -> DataFrame:
    read_records = (
        landing.read_json_records if given.json else landing.read_parquet_records
    )
    return read_records(spark, given.records)


def apps(spark: SparkSession, given: Namespace) -> DataFrame:
    return read_with_schema(spark, given.apps, schemas.STORE_APPS)


def read_archive(spark: SparkSession, given: Namespace) -> DataFrame:
    return read_with_schema(spark, given.reviews, schemas.SCORED_REVIEWS)


def read_lexicon(spark: SparkSession, given: Namespace) -> DataFrame:
    return read_with_schema(spark, given.lexicon, schemas.POLARITY_LEXICON)


def lexicon(spark: SparkSession, given: Namespace) -> Lexicon:
    return Lexicon(read_lexicon(spark, given))


def scorer(spark: SparkSession, given: Namespace) -> scoring.Scorer:
    """Build the scorer. Order of precedence: pretrained model, classifier, lexicon."""
    if given.onnx_model:
        return scoring.BatchScorer(
            OnnxSentimentModel(given.onnx_model), given.batch_size
        )
    if given.classifier:
        return ClassifierScorer.load(spark, given.classifier)
    if given.lexicon:
        return scoring.LexiconScorer(lexicon(spark, given), given.negation)
    raise InputError("Choose a scorer with --lexicon, --classifier or --onnx-model")


def lemmatizer(spark: SparkSession, given: Namespace) -> lemmas.Lemmatizer:
    """Build the lemmatizer. A spaCy model takes precedence over the stop word and lemma tables."""
    if given.spacy_model:
        return lemmas.ModelLemmatizer(SpacyLemmas(given.spacy_model))
    stop_words = lemmas.english_stop_words(spark)
    if given.stop_words:
        stop_words = read_with_schema(spark, given.stop_words, schemas.STOP_WORDS)
    lemma_lookup = (
        read_with_schema(spark, given.lemmas, schemas.WORD_LEMMAS)
        if given.lemmas
        else None
    )
    return lemmas.TableLemmatizer(stop_words, lemma_lookup)
