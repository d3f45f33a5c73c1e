"""Themes: K-means clusters of the reviews' TF-IDF vectors, named by their top-weighted terms."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.operators import kmeans, tfidf
from starsift.operators.ranking import top_n_per_group
from starsift.operators.summaries import filter_not_null, percent_positive
from starsift.scratch import materialize
from starsift.sinks.store import Store

log = logging.getLogger(__name__)

# Default theme count and random seed, and the number of terms in a theme's description and name.
THEMES = 5
SEED = 42
TERMS_PER_THEME = 10
TERMS_PER_NAME = 5

EXAMPLES_PER_THEME = 5
_MAX_LOGGED_SHORTFALLS = 5


@dataclass(frozen=True)
class ThemeModel:
    """A vocabulary and theme centroids, fitted globally or for each value of column ``per``."""

    vocabulary: DataFrame
    clusters: DataFrame
    themes: int
    per: str | None = None

    @property
    def by(self) -> list[str]:
        """The grouping columns that identify a corpus: ``[per]``, or empty for a global model."""
        return [self.per] if self.per else []

    def vectorize(self, documents: DataFrame) -> DataFrame:
        """Add each document's TF-IDF vector using the model's vocabulary."""
        return tfidf.with_vectors(documents, self.vocabulary, self.by)

    def assign(self, vectorized: DataFrame) -> DataFrame:
        """Add ``theme`` and the ``distance`` to its centroid; null if the corpus has no themes."""
        documents = vectorized.select("*", _corpus_column(self.per))
        labelled = kmeans.with_nearest_centroid(
            documents, self.clusters, self.themes, tfidf.THEME_VOCABULARY
        )
        return labelled.select(
            *vectorized.columns, F.col("cluster").alias("theme"), "distance"
        )

    def terms(self) -> DataFrame:
        """Return each vocabulary term's ``weight`` in each centroid, ranked within the theme."""
        centroids = self.clusters.select(
            "corpus", F.posexplode("centres").alias("theme", "centre")
        )
        weights = centroids.select(
            *(F.col("corpus").alias(name) for name in self.by),
            "theme",
            F.posexplode("centre").alias("position", "weight"),
        )
        rank_window = Window.partitionBy(*self.by, "theme").orderBy(
            F.desc("weight"), "term"
        )
        return (
            weights.join(
                tfidf.term_positions(self.vocabulary, self.by), [*self.by, "position"]
            )
            .select(*self.by, "theme", "term", "weight")
            .withColumn("term_rank", F.row_number().over(rank_window))
        )

    def describing_terms(self) -> DataFrame:
        """Return each theme's top ten ``terms`` by weight."""
        return self.terms().where(F.col("term_rank") <= TERMS_PER_THEME)

    def names(self) -> DataFrame:
        """Build each theme's ``name`` from its top five terms by weight."""
        return build_theme_names(self.terms(), self.by)

    def shortfalls(self) -> DataFrame:
        """Return corpora with fewer ``themes`` than requested due to too few distinct vectors."""
        theme_counts = self.clusters.select("corpus", F.size("centres").alias("themes"))
        return theme_counts.where(F.col("themes") < self.themes)

    def save(self, path: str) -> None:
        """Write the vocabulary, idf values and centroids, atomically replacing any saved model."""
        with Store(self.vocabulary.sparkSession, path).transaction() as txn:
            txn.replace("vocabulary", self.vocabulary)
            txn.replace("clusters", self.clusters)
            txn.marks.update(themes=self.themes, per=self.per)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ThemeModel":
        """Load a model written by ``save``, to label new reviews without refitting."""
        snapshot = Store(spark, path).snapshot()
        return cls(
            snapshot.read("vocabulary"), snapshot.read("clusters"), **snapshot.marks
        )


def fit_themes(
    documents: DataFrame,
    key: Sequence[str],
    themes: int = THEMES,
    seed: int = SEED,
    per: str | None = None,
) -> tuple[ThemeModel, DataFrame]:
    """Fit a model to materialized documents with ``tokens`` and a unique ``key``.

    Returns the model and the vectorized documents, which can be passed to ``assign``.
    With ``per``, each value of that column gets its own vocabulary and themes.
    """
    vocabulary, vectorized = _vectorize(documents, per)
    clusters = kmeans.fit_clusters(
        vectorized, key, [themes], tfidf.THEME_VOCABULARY, seed
    )
    model = ThemeModel(vocabulary, clusters, themes, per)
    for corpus, count in model.shortfalls().take(_MAX_LOGGED_SHORTFALLS):
        log.warning(
            "Only %d of %d themes for %s",
            count,
            themes,
            corpus if per else "all reviews",
        )
    return model, vectorized.drop("corpus")


def sweep_theme_counts(
    documents: DataFrame,
    key: Sequence[str],
    k_values: Sequence[int] = range(2, 9),
    seed: int = SEED,
) -> DataFrame:
    """Fit a model for each of ``k_values`` and return every theme's size, inertia and centroid.

    Models that yield fewer themes than requested are excluded.
    """
    vocabulary, vectorized = _vectorize(documents.select(*key, "tokens"), None)
    models = kmeans.fit_clusters(
        vectorized, key, k_values, tfidf.THEME_VOCABULARY, seed
    )
    theme = F.col("theme")
    return (
        models.where(F.size("centres") == F.col("clusters"))
        .select("*", F.posexplode("centres").alias("theme", "centre"))
        .select(
            F.col("clusters").alias("theme_count"),
            theme,
            F.col("documents")[theme].alias("documents"),
            F.col("inertia")[theme].alias("inertia"),
            F.slice("centre", 1, vocabulary.count()).alias("centre"),
        )
    )


def build_theme_names(terms: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build each theme's ``name`` by concatenating its five top-ranked ``terms``."""
    ranked_terms = F.sort_array(F.collect_list(F.struct("term_rank", "term")))["term"]
    return (
        terms.where(F.col("term_rank") <= TERMS_PER_NAME)
        .groupBy(*group_cols, "theme")
        .agg(F.array_join(ranked_terms, ", ").alias("name"))
    )


def get_representative_texts(
    themed_reviews: DataFrame, n: int = EXAMPLES_PER_THEME
) -> DataFrame:
    """Return example texts for the ``n`` distinct vectors nearest to each theme's centroid.

    Each vector is represented by its most frequent text, preferring the shortest on ties.
    ``reviews`` counts all reviews with that vector, regardless of their exact text. Texts with no
    vocabulary terms are excluded: they are close to every centroid but do not illustrate the theme.
    """
    vector = F.struct(
        "positions", F.transform("weights", lambda weight: F.round(weight, 9))
    )
    text_sort_key = F.struct(-F.col("copies"), F.length("review_text"), "review_text")
    distinct_vectors = (
        themed_reviews.where(F.size("positions") > 0)
        .groupBy("theme", F.xxhash64(vector).alias("vector"), "review_text")
        .agg(F.count("*").alias("copies"), F.min("distance").alias("distance"))
        .groupBy("theme", "vector")
        .agg(
            F.min(text_sort_key)["review_text"].alias("review_text"),
            F.sum("copies").alias("reviews"),
            F.min("distance").alias("distance"),
        )
    )
    nearest = top_n_per_group(
        distinct_vectors, ["theme"], ["distance", "review_text"], n, "example_rank"
    )
    return nearest.select("theme", "example_rank", "review_text", "reviews", "distance")


def sentiment_by_theme(themed_reviews: DataFrame) -> DataFrame:
    """Compute the review count, share of the app's reviews and sentiment per app and theme."""
    app_review_count = F.sum("reviews").over(Window.partitionBy("app_name"))
    return (
        filter_not_null(themed_reviews, "app_name")
        .groupBy("app_name", "theme")
        .agg(
            F.count("*").alias("reviews"),
            F.avg("sentiment_score").alias("mean_sentiment"),
            percent_positive().alias("percent_positive"),
        )
        .select(
            "app_name",
            "theme",
            "reviews",
            app_review_count.alias("app_reviews"),
            (F.col("reviews") / app_review_count).alias("share"),
            "mean_sentiment",
            "percent_positive",
        )
    )


def _corpus_column(per: str | None) -> Column:
    return (F.col(per) if per else F.lit("")).alias("corpus")


def _vectorize(documents: DataFrame, per: str | None) -> tuple[DataFrame, DataFrame]:
    group_cols = [per] if per else []
    documents = filter_not_null(documents, *group_cols)
    vocabulary = materialize(
        tfidf.fit_vocabulary(documents, tfidf.THEME_VOCABULARY, group_cols)
    )
    vectorized = tfidf.with_vectors(documents, vocabulary, group_cols).drop("tokens")
    return vocabulary, materialize(vectorized.select("*", _corpus_column(per)))
