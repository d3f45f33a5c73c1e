"""Shared helpers for binary text classifiers: collecting training examples and scoring rows."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.characters import map_text_chunks


class TrainingExamples(NamedTuple):
    """Training data. Add ``prior_shift`` to the model's log-odds to correct for class balancing."""

    features: pa.ChunkedArray
    labels: np.ndarray
    prior_shift: float


def collect_examples(sample: DataFrame, features: Column) -> TrainingExamples:
    """Collect ``features`` from a ``sample_labelled_documents`` result in deterministic order."""
    sort_key = F.xxhash64("text").alias("key")
    table = sample.select(
        sort_key, "label", "stands_for", features.alias("features")
    ).toArrow()
    table = table.sort_by([("key", "ascending"), ("label", "ascending")])
    labels = table["label"].to_numpy().astype(int)
    class_weights = np.ones(2)
    class_weights[labels] = table["stands_for"].to_numpy()
    return TrainingExamples(
        table["features"], labels, float(np.log(class_weights[1] / class_weights[0]))
    )


def text_score(predict_proba: Callable[[list[str]], np.ndarray]) -> Column:
    """Score each row's full ``text`` with ``predict_proba``. Only that column is sent to Python."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(map_text_chunks(texts, predict_proba))

    return score("text")


def with_prediction(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least ``threshold``, else 0."""
    scored = documents.withColumn("score", score)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
