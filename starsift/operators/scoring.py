"""Sentiment scoring with a pluggable scorer."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.errors import require_columns
from starsift.functions.text import has_text
from starsift.operators.polarity import MEASURES, Lexicon
from starsift.schemas import NEGATIVE, POSITIVE

BATCH_SIZE = 32

# Maps a list of texts to one (label, confidence) pair per text, in order.
BatchModel = Callable[[list[str]], Sequence[tuple[str, float]]]


class Scorer(Protocol):
    """Scoring interface for batch and streaming jobs; ``score_reviews`` handles blank texts."""

    def predict(self, reviews: DataFrame, text_col: str) -> DataFrame:
        """Return the reviews with ``sentiment_label`` and ``confidence`` for ``text_col``."""


def score_reviews(
    reviews: DataFrame, scorer: Scorer, text_col: str = "review_text"
) -> DataFrame:
    """Set ``sentiment_label``, ``confidence`` and the signed ``sentiment_score``.

    The score is the confidence, negated unless the label is POSITIVE. All three are null for a
    null or blank text.
    """
    require_columns(reviews, [text_col], "Scoring")
    label = F.when(has_text(text_col), F.col("sentiment_label"))
    confidence = F.when(has_text(text_col), F.col("confidence"))
    scores = {
        "sentiment_label": label,
        "confidence": confidence,
        "sentiment_score": F.when(label == POSITIVE, confidence).otherwise(-confidence),
    }
    unscored = reviews.drop(*scores)
    return (
        scorer.predict(unscored, text_col)
        .withColumns(scores)
        .select(*unscored.columns, *scores)
    )


class LexiconScorer:
    """The default scorer: the polarity's sign sets the label and its magnitude the confidence."""

    def __init__(self, lexicon: Lexicon, negation: bool = False):
        self._lexicon = lexicon
        self._negation = negation

    def predict(self, reviews: DataFrame, text_col: str) -> DataFrame:
        polarity = F.col("polarity")
        prediction_cols = {
            "sentiment_label": F.when(polarity >= 0, POSITIVE).otherwise(NEGATIVE),
            "confidence": (1 + F.abs(polarity)) / 2,
        }
        # Temporarily rename input columns that would collide with the lexicon's output columns.
        temp_names = {name: f"_own_{name}" for name in MEASURES}
        return (
            self._lexicon.with_polarity(
                reviews.withColumnsRenamed(temp_names),
                temp_names.get(text_col, text_col),
                self._negation,
            )
            .withColumns(prediction_cols)
            .drop(*MEASURES)
            .withColumnsRenamed(
                {temp_name: name for name, temp_name in temp_names.items()}
            )
        )


class BatchScorer:
    """Runs a user-supplied Python model on the executors, ``batch_size`` full texts at a time.

    Only the text column is sent to Python workers, and blank texts never reach the model. The model
    is pickled, so it should load large weights lazily.
    """

    def __init__(self, model: BatchModel, batch_size: int = BATCH_SIZE):
        if batch_size < 1:
            raise ValueError("batch_size must be at least 1")
        self._model = model
        self._batch_size = batch_size

    def predict(self, reviews: DataFrame, text_col: str) -> DataFrame:
        model, batch_size = self._model, self._batch_size
        result_type = pa.struct(
            [("sentiment_label", pa.string()), ("confidence", pa.float64())]
        )

        @F.arrow_udf("sentiment_label string, confidence double")
        def run_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                results = call_in_batches(model, batch.to_pylist(), batch_size)
                yield pa.array([pair and tuple(pair) for pair in results], result_type)

        predictions = run_model(F.when(has_text(text_col), F.col(text_col)))
        return reviews.withColumn("_verdict", predictions).select(
            *reviews.columns, "_verdict.*"
        )


def call_in_batches(model: Callable, texts: list[str | None], batch_size: int) -> list:
    """Run ``model`` in batches and return one result per text, or None where the text is None.

    Texts are deduplicated, then batched by length because a neural model pads every input to the
    longest in its batch.
    """
    unique_texts = dict.fromkeys(text for text in texts if text is not None)
    results = {}
    for batch in itertools.batched(sorted(unique_texts, key=len), batch_size):
        outputs = list(model(list(batch)))
        if len(outputs) != len(batch):
            raise ValueError(
                f"The model returned {len(outputs)} results for {len(batch)} texts"
            )
        results.update(zip(batch, outputs))
    return [results.get(text) for text in texts]
