"""A text classifier trained on labelled reviews, as a cheap alternative to a large model."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.functions.text import has_text, terms, words
from starsift.operators.joins import has_rows
from starsift.operators.skew import coalesce_for_sketch
from starsift.schemas import NEGATIVE, POSITIVE

HASHED_FEATURES = 1 << 18
TRAINING_PERCENT = 80


class ClassifierScorer:
    """Naive Bayes sentiment classifier over hashed unigrams and bigrams.

    Training aggregates counts into a fixed-size model in a single pass, so it scales to large
    datasets and produces the same model regardless of partitioning.
    """

    def __init__(self, model: NaiveBayesModel):
        self._model = model

    @classmethod
    def train(cls, examples: DataFrame) -> "ClassifierScorer":
        """Fit ``sentiment_label`` on ``review_text``; see ``filter_labelled_reviews``."""
        label = F.col("sentiment_label")
        for required_label in (POSITIVE, NEGATIVE):
            if not has_rows(examples.where(label == required_label)):
                raise InputError(
                    f"Cannot train a scorer: no example is labelled {required_label}"
                )
        train_df = examples.select(
            "review_text", (label == POSITIVE).cast("double").alias("label")
        )
        estimator = NaiveBayes(
            featuresCol="_features",
            probabilityCol="_odds",
            predictionCol="",
            rawPredictionCol="",
        )
        return cls(
            estimator.fit(_with_features(coalesce_for_sketch(train_df), "review_text"))
        )

    def predict(self, reviews: DataFrame, text_col: str) -> DataFrame:
        predictions = self._model.transform(_with_features(reviews, text_col))
        positive_prob = F.col("_positive")
        return predictions.withColumn(
            "_positive", vector_to_array(F.col("_odds"))[1]
        ).select(
            *reviews.columns,
            F.when(positive_prob >= 0.5, POSITIVE)
            .otherwise(NEGATIVE)
            .alias("sentiment_label"),
            F.greatest(positive_prob, 1 - positive_prob).alias("confidence"),
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self._model.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClassifierScorer":
        """Load a model written by ``save``."""
        return cls(NaiveBayesModel.read().session(spark).load(path))


def filter_labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews that have text and a POSITIVE or NEGATIVE label."""
    is_labelled = F.col("sentiment_label").isin(POSITIVE, NEGATIVE)
    return reviews.where(is_labelled & has_text("review_text"))


def split_by_date(
    examples: DataFrame, training_percent: int = TRAINING_PERCENT
) -> tuple[DataFrame, DataFrame]:
    """Split examples chronologically into a training set and a strictly newer test set.

    The cutoff is the earliest date by which ``training_percent`` of the dated examples were
    written. Examples with a null date go to the training set.
    """
    # An exact percentile stores one count per distinct value, which here is one per calendar day.
    ordering = "WITHIN GROUP (ORDER BY unix_date(review_date))"
    (cutoff,) = examples.agg(
        F.expr(f"percentile_disc({training_percent / 100}) {ordering}")
    ).first()
    is_held_out = (F.unix_date("review_date") > F.lit(cutoff)).eqNullSafe(True)
    return examples.where(~is_held_out), examples.where(is_held_out)


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count reviews by ``true_label`` and ``predicted_label``, adding the overall ``accuracy``."""
    correct = F.when(
        F.col("true_label") == F.col("predicted_label"), F.col("reviews")
    ).otherwise(0)
    counts = predictions.groupBy("true_label", "predicted_label").agg(
        F.count("*").alias("reviews")
    )
    return counts.withColumn(
        "accuracy", counts.agg(F.sum(correct) / F.sum("reviews")).scalar()
    )


def _with_features(reviews: DataFrame, text_col: str) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="_terms",
        outputCol="_features",
        numFeatures=HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(reviews.withColumn("_terms", terms(words(text_col))))
