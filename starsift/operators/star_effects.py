"""Ridge regression of star ratings on keywords, estimating each effect with the others fixed."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import prevent_inlining
from starsift.operators import tfidf
from starsift.operators.lemmas import Lemmatizer
from starsift.operators.summaries import filter_not_null
from starsift.scratch import materialize, temporarily

# Position of the intercept, a constant feature in every review. Its coefficient is the base rating.
_INTERCEPT_POSITION = -1


def keyword_star_effects(
    reviews: DataFrame,
    lemmatizer: Lemmatizer,
    vocabulary_size: int = tfidf.KEYWORD_VOCABULARY,
    penalty: float = 1.0,
) -> DataFrame:
    """Return ``reviews``, ``star_effect`` and ``base_rating`` per app and frequent ``term``.

    The fit minimizes the squared error of the app's ratings from 1 to 5, plus ``penalty`` times the
    squared effects. It needs only the review count and rating sum for each pair of terms, so Spark
    aggregates those and one task solves a linear system that does not grow with the review count.
    """
    keys = ["app_name"]
    rated = filter_not_null(reviews, *keys).where(F.col("rating").between(1, 5))
    tokenized = lemmatizer.tokenize(rated, "review_text").select(
        *keys, "rating", "tokens"
    )
    with temporarily(tokenized) as documents:
        vocabulary = materialize(tfidf.fit_vocabulary(documents, vocabulary_size, keys))
        features = prevent_inlining(
            F.array_prepend("positions", _INTERCEPT_POSITION)
        ).alias("held")
        pair_stats = (
            tfidf.with_vectors(documents, vocabulary, keys)
            .select(*keys, "rating", features)
            .withColumn("one", F.explode("held"))
            .withColumn("other", F.explode("held"))
            .where("one <= other")
            .groupBy(*keys, "one", "other")
            .agg(F.count("*").alias("reviews"), F.sum("rating").alias("stars"))
        )
        effects = materialize(
            pair_stats.groupBy(*keys).applyInArrow(
                lambda app_stats: _solve_ridge_regression(app_stats, penalty),
                "app_name string, position int, star_effect double, base_rating double",
            )
        )
    terms = vocabulary.withColumn("position", F.col("term_rank") - 1)
    return terms.join(effects, [*keys, "position"]).select(
        *keys, "term", F.col("documents").alias("reviews"), "star_effect", "base_rating"
    )


def _solve_ridge_regression(pair_stats: pa.Table, penalty: float) -> pa.Table:
    i, j = (
        pair_stats[name].to_numpy() - _INTERCEPT_POSITION for name in ("one", "other")
    )
    size = j.max() + 1
    gram_matrix = np.zeros((size, size))
    rating_sums = np.zeros((size, size))
    gram_matrix[i, j] = gram_matrix[j, i] = pair_stats["reviews"].to_numpy()
    rating_sums[i, j] = pair_stats["stars"].to_numpy()
    penalty_matrix = np.diag([0.0] + [penalty] * (size - 1))
    coefficients = np.linalg.solve(gram_matrix + penalty_matrix, rating_sums.diagonal())
    return pa.table(
        {
            "app_name": pa.repeat(pair_stats["app_name"][0], size),
            "position": np.arange(size, dtype=np.int32) + _INTERCEPT_POSITION,
            "star_effect": coefficients,
            "base_rating": np.full(size, coefficients[0]),
        }
    )
