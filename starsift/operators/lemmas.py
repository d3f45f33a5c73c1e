"""Tokenization, stop word removal and lemmatization of review text."""

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.errors import InputError, require_columns
from starsift.functions.arrays import prevent_inlining
from starsift.functions.text import has_text, latin_words, null_to_empty
from starsift.operators.joins import has_rows
from starsift.operators.scoring import call_in_batches
from starsift.operators.word_batch import lemmatize_latin_words
from starsift.operators.word_table import MAX_INLINE_ENTRIES, WordTable


class Lemmatizer(Protocol):
    """Tokenization interface used by the theme jobs."""

    def tokenize(self, reviews: DataFrame, text_col: str) -> DataFrame:
        """Return the reviews with ``tokens``: the lemmas of ``text_col``, in order."""


class TableLemmatizer:
    """Removes ``stop_words``, then applies the ``lemmas`` lookup once to each remaining word.

    Both lookups use the surface form, so a lemma that is short or is itself a stop word is kept.
    """

    def __init__(
        self,
        stop_words: DataFrame,
        lemmas: DataFrame | None = None,
        max_inline: int = MAX_INLINE_ENTRIES,
    ):
        self._stop_words = WordTable(stop_words.select("word", F.lit(True)), max_inline)
        self._lemmas = None
        if lemmas is not None:
            self._lemmas = WordTable(lemmas.select("surface", "lemma"), max_inline)

    def tokenize(self, reviews: DataFrame, text_col: str) -> DataFrame:
        stop_words = self._stop_words.in_memory
        lemmas = self._lemmas and self._lemmas.in_memory
        if stop_words is None or (self._lemmas and lemmas is None):
            return self._tokenize_by_join(reviews, text_col)

        @F.arrow_udf("array<string>")
        def lemmatize(texts: pa.Array) -> pa.Array:
            return lemmatize_latin_words(texts, stop_words, lemmas)

        # Spark cannot plan a Python UDF whose argument is an expression with nested lambdas.
        lowered = reviews.withColumn(
            "tokens", prevent_inlining(F.lower(null_to_empty(text_col)))
        )
        return lowered.withColumn("tokens", lemmatize("tokens"))

    def _tokenize_by_join(self, reviews: DataFrame, text_col: str) -> DataFrame:
        without_stop_words = self._stop_words.map_words(
            reviews,
            "tokens",
            latin_words(text_col),
            lambda word, stop: F.when(stop.isNull(), word),
        )
        if self._lemmas is None:
            return without_stop_words
        return self._lemmas.map_words(
            without_stop_words,
            "tokens",
            "tokens",
            lambda word, lemma: F.coalesce(lemma, word),
        )


class ModelLemmatizer:
    """Runs a language model that takes a batch of full texts and returns the lemmas of each."""

    def __init__(
        self,
        model: Callable[[list[str]], Sequence[Sequence[str]]],
        batch_size: int = 256,
    ):
        self._model = model
        self._batch_size = batch_size

    def tokenize(self, reviews: DataFrame, text_col: str) -> DataFrame:
        model, batch_size = self._model, self._batch_size

        @F.arrow_udf("array<string>")
        def lemmatize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                results = call_in_batches(model, batch.to_pylist(), batch_size)
                yield pa.array(
                    [tokens or [] for tokens in results], pa.list_(pa.string())
                )

        return reviews.withColumn(
            "tokens", lemmatize(F.when(has_text(text_col), F.col(text_col)))
        )


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words, for callers without a custom list."""
    stop_words = sorted(set(StopWordsRemover.loadDefaultStopWords("english")))
    return spark.range(1).select(F.explode(F.lit(stop_words)).alias("word"))


def clean_documents(
    reviews: DataFrame, lemmatizer: Lemmatizer, text_col: str = "review_text"
) -> DataFrame:
    """Tokenize reviews, drop those without ``tokens``, and join the tokens as ``cleaned_text``."""
    require_columns(reviews, [text_col], "Cleaning text")
    return documents_of(lemmatizer.tokenize(reviews, text_col))


def documents_of(tokenized: DataFrame) -> DataFrame:
    """Like ``clean_documents``, but for reviews that already have a ``tokens`` column."""
    return (
        tokenized.withColumn("tokens", prevent_inlining(F.col("tokens")))
        .where(F.size("tokens") > 0)
        .withColumn("cleaned_text", F.array_join("tokens", " "))
    )


def require_nonempty_documents(documents: DataFrame) -> DataFrame:
    """Return ``documents`` unchanged, or raise ``InputError`` if none remain after cleaning."""
    if not has_rows(documents):
        raise InputError("No review has any text left after cleaning")
    return documents
