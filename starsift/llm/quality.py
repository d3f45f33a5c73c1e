"""Score document quality with an additive model trained on labelled documents."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.additive_model import AdditiveModel, fit_additive_model
from starsift.llm.characters import map_text_chunks
from starsift.llm.sampling import sample_labelled_documents
from starsift.llm.scores import collect_examples, text_score, with_prediction
from starsift.llm.text_features import FEATURES, text_features

# Below 0.5 because dropping a good document costs more than keeping a borderline one.
THRESHOLD = 0.3


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 20_000,
) -> AdditiveModel:
    """Train on a class-balanced sample of at most ``max_documents`` documents labelled 0 or 1.

    Features are extracted on the executors; only the 16 features per text are collected for
    fitting. The intercept is adjusted to the class priors of the full label set. Null labels are
    ignored. With no labels, every text scores 0.5.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        values = map_text_chunks(texts, text_features).ravel()
        offsets = np.arange(0, len(values) + 1, len(FEATURES), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, values)

    sample = sample_labelled_documents(
        documents, labels.where(F.col(label_col).isin(0, 1)), label_col, max_documents
    )
    examples = collect_examples(sample, extract_features("text"))
    feature_matrix = (
        pc.list_flatten(examples.features).to_numpy().reshape(-1, len(FEATURES))
    )
    model = fit_additive_model(feature_matrix, examples.labels)
    return replace(model, intercept=model.intercept + examples.prior_shift)


def score_quality(
    documents: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that the full text is high quality, and ``predicted``.

    Null text is scored as empty text, whose features are all 0. Feature values outside the training
    range fall into the outermost bins, and identical texts get identical scores. All rows are kept
    and no shuffle is needed. Existing columns with these names are overwritten.
    """
    return with_prediction(documents, _predict_quality(model), threshold)


def filter_by_quality(
    documents: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` classifies as high quality, unchanged."""
    return documents.where(_predict_quality(model) >= threshold)


def _predict_quality(model: AdditiveModel) -> Column:
    return text_score(lambda texts: model.probabilities(text_features(texts)))
