"""Training jobs: fit a classifier or a polarity lexicon on labelled reviews."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.errors import require_columns
from starsift.filesystem import require_empty_folder
from starsift.models.classifier import (
    ClassifierScorer,
    compute_confusion_matrix,
    filter_labelled_reviews,
    split_by_date,
)
from starsift.operators.polarity import learn_polarities
from starsift.operators.scoring import score_reviews
from starsift.sinks.files import write_parquet, write_report

log = logging.getLogger(__name__)

_REQUIRED_COLUMNS = ("review_text", "sentiment_label")


@dataclass(frozen=True)
class TrainingRun:
    """The trained scorer, its test set predictions, and the confusion matrix with accuracy."""

    scorer: ClassifierScorer
    predictions: DataFrame
    evaluation: DataFrame


def train_and_evaluate(reviews: DataFrame, output: str) -> TrainingRun:
    """Train a scorer on the older reviews and evaluate it on the most recent 20%.

    Writes ``model`` (loadable with ``ClassifierScorer.load``), ``predictions`` and ``evaluation``.
    """
    require_columns(reviews, [*_REQUIRED_COLUMNS, "review_date"], "Training")
    require_empty_folder(reviews.sparkSession, output)
    train_set, test_set = split_by_date(filter_labelled_reviews(reviews))
    scorer = ClassifierScorer.train(train_set)
    scorer.save(f"{output}/model")
    scored = score_reviews(
        test_set.withColumn("true_label", F.col("sentiment_label")), scorer
    )
    predictions = write_parquet(
        scored.withColumnRenamed("sentiment_label", "predicted_label"),
        f"{output}/predictions",
    )
    evaluation = write_report(
        compute_confusion_matrix(predictions),
        f"{output}/evaluation",
        ["true_label", "predicted_label"],
    )
    if metrics := evaluation.first():
        log.info(
            "%.1f%% of the held-out reviews were labelled right", 100 * metrics.accuracy
        )
    return TrainingRun(scorer, predictions, evaluation)


def train_on_all(reviews: DataFrame, model_path: str) -> None:
    """Train a scorer on every labelled review and save it."""
    require_columns(reviews, _REQUIRED_COLUMNS, "Training")
    ClassifierScorer.train(filter_labelled_reviews(reviews)).save(model_path)


def learn_lexicon(
    reviews: DataFrame, base_polarities: DataFrame, output: str
) -> DataFrame:
    """Write word polarities learned from the labels as a table that ``Lexicon`` accepts."""
    require_columns(reviews, _REQUIRED_COLUMNS, "Learning a lexicon")
    return write_parquet(learn_polarities(reviews, base_polarities), output)
