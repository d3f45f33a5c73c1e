"""Theme jobs: extract keywords and themes per app, or common themes across all apps."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.errors import require_columns
from starsift.filesystem import require_empty_folder
from starsift.functions import naming
from starsift.operators import tfidf
from starsift.operators.lemmas import (
    Lemmatizer,
    clean_documents,
    documents_of,
    require_nonempty_documents,
)
from starsift.operators.summaries import filter_not_null
from starsift.operators.themes import (
    SEED,
    THEMES,
    ThemeModel,
    fit_themes,
    build_theme_names,
)
from starsift.parallel import run_concurrently
from starsift.schemas import TEXT_HEADER
from starsift.scratch import materialize, working_tables
from starsift.sinks.files import report_skipped, write_report
from starsift.sinks.named_files import write_csv_files
from starsift.sources import csv_files
from starsift.sources.exports import parse_exports, with_export_columns


@dataclass(frozen=True)
class AppThemes:
    """Each app's theme model, reviews with their assigned ``theme``, and top ten keywords."""

    model: ThemeModel
    reviews: DataFrame
    keywords: DataFrame

    def short_of_themes(self) -> DataFrame:
        """Return apps whose reviews are too few or too similar for the requested theme count."""
        return self.model.shortfalls().withColumnRenamed("corpus", "app_name")


def extract_themes_from_exports(
    files: DataFrame,
    lemmatizer: Lemmatizer,
    output: str,
    themes: int = THEMES,
    seed: int = SEED,
) -> AppThemes:
    """Extract keywords and themes per app from the files that have a text column.

    Writes ``themed/X_themed.csv`` for each input ``X.csv`` (original columns, ``cleaned_text`` and
    ``theme``), plus ``keywords``, ``theme_terms``, ``theme_names``, ``few_themes`` and ``skipped``.
    """
    require_empty_folder(files.sparkSession, output)
    records = csv_files.spread_records(
        files, partial(parse_exports, required=[TEXT_HEADER])
    )
    tokenized = lemmatizer.tokenize(with_export_columns(records), "review_text")
    tokenized = materialize(
        tokenized.select(*records.columns, "app_name", "review_id", "tokens")
    )
    report_skipped(csv_files.skipped_files(tokenized), f"{output}/skipped")

    documents = require_nonempty_documents(
        documents_of(filter_not_null(tokenized, "app_name"))
    )
    app_themes = fit_themes_per_app(documents, ["file_name", "record_no"], themes, seed)
    run_concurrently(
        files.sparkSession,
        lambda: _write_themed_files(app_themes.reviews, f"{output}/themed"),
        lambda: write_report(
            app_themes.keywords, f"{output}/keywords", ["app_name", "term_rank"]
        ),
        lambda: write_theme_terms(app_themes.model, output),
        lambda: write_report(
            app_themes.short_of_themes(), f"{output}/few_themes", ["app_name"]
        ),
    )
    return app_themes


def fit_themes_per_app(
    documents: DataFrame,
    key_columns: Sequence[str],
    themes: int = THEMES,
    seed: int = SEED,
) -> AppThemes:
    """Fit themes and extract keywords per app, vectorizing the documents once for both."""
    model, vectorized = fit_themes(documents, key_columns, themes, seed, per="app_name")
    vectors = tfidf.truncate_vectors(vectorized, tfidf.KEYWORD_VOCABULARY)
    keywords = tfidf.top_terms(vectors, model.vocabulary, model.by)
    return AppThemes(model, model.assign(vectorized), keywords)


def fit_and_save_common_themes(
    reviews: DataFrame,
    lemmatizer: Lemmatizer,
    model_path: str,
    themes: int = THEMES,
    seed: int = SEED,
) -> ThemeModel:
    """Cluster reviews across all apps and save the model. Requires a ``row_id`` column."""
    require_columns(reviews, ["row_id"], "Finding themes")
    with working_tables():
        documents = materialize(
            clean_documents(reviews, lemmatizer).select("row_id", "tokens")
        )
        model, _ = fit_themes(documents, ["row_id"], themes, seed)
        model.save(model_path)
    return ThemeModel.load(reviews.sparkSession, model_path)


def label_with_saved_themes(
    records: DataFrame, lemmatizer: Lemmatizer, model_path: str
) -> DataFrame:
    """Return records with at least one token, adding ``known_terms``, ``theme`` and ``distance``.

    ``lemmatizer`` must be the one that the model was fitted with.
    """
    model = ThemeModel.load(records.sparkSession, model_path)
    themed = model.assign(
        model.vectorize(clean_documents(records, lemmatizer, "content"))
    )
    known_terms = F.size("positions").alias("known_terms")
    return themed.select(*records.columns, known_terms, "theme", "distance")


def write_theme_terms(model: ThemeModel, output: str) -> None:
    """Write each theme's top ten terms to ``theme_terms`` and its name to ``theme_names``."""
    theme_key = [*model.by, "theme"]
    theme_terms = write_report(
        model.describing_terms(), f"{output}/theme_terms", [*theme_key, "term_rank"]
    )
    write_report(
        build_theme_names(theme_terms, model.by), f"{output}/theme_names", theme_key
    )


def _write_themed_files(themed: DataFrame, folder: str) -> None:
    extra_columns = {name: F.col(name) for name in ("cleaned_text", "theme")}
    file_name = naming.replace_extension("file_name", naming.THEMED_SUFFIX)
    write_csv_files(
        csv_files.with_cells(themed, extra_columns).withColumn("file_name", file_name),
        folder,
    )
