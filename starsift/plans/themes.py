"""Queries for cleaned text, TF-IDF and themes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs.themes import (
    label_with_saved_themes,
    fit_and_save_common_themes,
    extract_themes_from_exports,
    write_theme_terms,
)
from starsift.operators import tfidf
from starsift.operators.lemmas import clean_documents, require_nonempty_documents
from starsift.operators.summaries import filter_not_null
from starsift.operators.themes import (
    SEED,
    THEMES,
    fit_themes,
    sentiment_by_theme,
    sweep_theme_counts,
    get_representative_texts,
)
from starsift.plans import inputs
from starsift.scratch import materialize, new_scratch_path
from starsift.sources.tables import read_table, read_texts

_KEY = ["row_id"]


def clean_theme_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize reviews and remove stop words, dropping reviews with no remaining tokens."""
    documents = require_nonempty_documents(
        _read_documents(spark, data_dir, "cleaned_text")
    )
    return documents.select(
        "row_id", "cleaned_text", F.size("tokens").alias("token_count")
    )


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count and document frequency of every lemma unigram and bigram."""
    gram_size = F.when(F.col("term").contains(" "), 2).otherwise(1)
    return tfidf.count_terms(_read_documents(spark, data_dir)).select(
        "term", gram_size.alias("gram_size"), "occurrences", "documents"
    )


def tfidf_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500-term theme vocabulary with inverse document frequencies."""
    return tfidf.fit_vocabulary(
        _read_documents(spark, data_dir), tfidf.THEME_VOCABULARY
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's TF-IDF vector over the 500-term vocabulary, one row per entry."""
    documents = _materialize_documents(spark, data_dir)
    vocabulary = materialize(tfidf.fit_vocabulary(documents, tfidf.THEME_VOCABULARY))
    return tfidf.term_weights(
        tfidf.with_vectors(documents, vocabulary), vocabulary, _KEY
    )


def tfidf_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords across all reviews by summed TF-IDF weight."""
    return tfidf.find_keywords(_materialize_documents(spark, data_dir))


def tfidf_top_terms_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's top ten keywords by summed TF-IDF weight, using one corpus per app."""
    group_cols = ["app_name"]
    return tfidf.find_keywords(
        filter_not_null(
            _materialize_documents(spark, data_dir, *group_cols), *group_cols
        ),
        group_cols,
    )


def themes(
    spark: SparkSession, data_dir: str, count: int = THEMES, seed: int = SEED
) -> DataFrame:
    """Cluster the reviews of all apps together and return each review's theme."""
    model, vectorized = fit_themes(
        _materialize_documents(spark, data_dir), _KEY, count, seed
    )
    return model.assign(vectorized).select("row_id", "theme")


def theme_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each theme's terms, ranked by centroid weight."""
    model, _ = fit_themes(_materialize_documents(spark, data_dir), _KEY)
    write_theme_terms(model, new_scratch_path(spark, "theme-terms"))
    return model.terms()


def theme_sentiment_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review volume and sentiment by app and common theme."""
    documents = _materialize_documents(
        spark, data_dir, "app_name", "sentiment_score", "sentiment_label"
    )
    model, vectorized = fit_themes(documents, _KEY)
    return sentiment_by_theme(model.assign(vectorized))


def theme_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most representative texts of each theme, to help interpret it."""
    model, vectorized = fit_themes(
        _materialize_documents(spark, data_dir, "review_text"), _KEY
    )
    return get_representative_texts(model.assign(vectorized))


def assign_saved_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a theme to every fetched record using a saved model fitted on the archive."""
    model_dir = new_scratch_path(spark, "theme-model")
    lemmatizer = inputs.lemmatizer(spark, data_dir)
    fit_and_save_common_themes(
        read_texts(spark, data_dir, "scored_reviews"), lemmatizer, model_dir
    )
    records = read_texts(spark, data_dir, "raw_reviews").select("ingest_seq", "content")
    return label_with_saved_themes(records, lemmatizer, model_dir).drop("content")


def theme_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster size and dispersion for two to eight themes, to help choose the count."""
    return sweep_theme_counts(_materialize_documents(spark, data_dir), _KEY)


def theme_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record in the export folder with its cleaned text and per-app theme."""
    files = read_table(spark, data_dir, "export_files")
    result = extract_themes_from_exports(
        files, inputs.lemmatizer(spark, data_dir), new_scratch_path(spark, "themes")
    )
    return result.reviews.select(
        "file_name", "app_name", "review_id", "cleaned_text", "theme"
    )


def _read_documents(spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
    reviews = read_texts(spark, data_dir, "scored_reviews")
    documents = clean_documents(reviews, inputs.lemmatizer(spark, data_dir))
    return documents.select(*_KEY, "tokens", *also)


def _materialize_documents(spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
    """Materialize ``_read_documents`` for reuse in vocabulary fitting and vectorization."""
    return materialize(_read_documents(spark, data_dir, *also))
