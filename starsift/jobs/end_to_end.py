"""Resumable end-to-end pipeline, from landed records to the warehouse and report."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.errors import require_columns
from starsift.jobs.collect import EXPORT_REPORT, EXPORT_TABLE, stage_history
from starsift.jobs.insights import derive_insights
from starsift.jobs.load import REVIEW_VALUES
from starsift.jobs.themes import fit_themes_per_app
from starsift.operators import keywords
from starsift.operators.lemmas import Lemmatizer, clean_documents
from starsift.operators.polarity import Lexicon
from starsift.operators.scoring import LexiconScorer, Scorer, score_reviews
from starsift.operators.summaries import filter_not_null, sentiment_summary
from starsift.operators.themes import SEED, THEMES
from starsift.operators.warehouse import with_bank_name
from starsift.parallel import run_concurrently
from starsift.schemas import SCORED_EXPORT
from starsift.scratch import materialize, temporarily, working_tables
from starsift.sinks.store import Store, Transaction
from starsift.sinks.warehouse import BANKS, REVIEWS, WarehouseChange

log = logging.getLogger(__name__)

SCORED_TABLE = "scored_reviews"
APP_KEYWORDS_TABLE = "drivers_and_pain_points"

_REVIEW_KEY = ["app_name", "review_id"]
_FINISHED_STAGES_KEY = "finished_stages"


@dataclass(frozen=True)
class EndToEndPipeline:
    """The pipeline and its inputs. ``scorer`` defaults to lexicon-based scoring."""

    records: DataFrame
    apps: DataFrame
    lexicon: Lexicon
    lemmatizer: Lemmatizer
    scorer: Scorer | None = None
    themes: int = THEMES
    seed: int = SEED

    def run(self, store: Store) -> DataFrame:
        """Run the stages not yet finished in ``store`` and return the ``summarize_run`` result.

        Each stage's tables are committed atomically with its completion marker. A store therefore
        holds a single run; new records require a new store.
        """
        stages: dict[str, Callable[[Transaction], None]] = {
            "export": self._export,
            "scoring": self._score,
            "themes": self._find_themes,
            "load": self._load,
            "report": self._report,
        }
        for name, stage in stages.items():
            with working_tables(), store.transaction() as txn:
                finished_stages = txn.marks.setdefault(_FINISHED_STAGES_KEY, [])
                if name in finished_stages:
                    log.info("Skipping the finished stage '%s'", name)
                else:
                    stage(txn)
                    finished_stages.append(name)
        return summarize_run(store)

    def _export(self, txn: Transaction) -> None:
        require_columns(
            self.records, ["content", "score", "reviewed_at"], "The whole run"
        )
        stage_history(txn, self.records, self.apps)

    def _score(self, txn: Transaction) -> None:
        scorer = self.scorer or LexiconScorer(self.lexicon)
        scored = score_reviews(txn.read(EXPORT_TABLE), scorer).select(
            *SCORED_EXPORT.names
        )
        txn.replace(
            "sentiment_summary", sentiment_summary(txn.replace(SCORED_TABLE, scored))
        )

    def _find_themes(self, txn: Transaction) -> None:
        documents = clean_documents(txn.read(SCORED_TABLE), self.lemmatizer)
        documents = materialize(
            documents.select(*_REVIEW_KEY, "cleaned_text", "tokens")
        )
        app_themes = fit_themes_per_app(documents, _REVIEW_KEY, self.themes, self.seed)
        themed = app_themes.reviews.select(*_REVIEW_KEY, "cleaned_text", "theme")
        run_concurrently(
            themed.sparkSession,
            lambda: txn.replace("themed_reviews", themed),
            lambda: txn.replace("keywords", app_themes.keywords),
            lambda: txn.replace("theme_terms", app_themes.model.describing_terms()),
        )

    def _load(self, txn: Transaction) -> None:
        scored = txn.read(SCORED_TABLE)
        require_columns(scored, ["app_name", *REVIEW_VALUES], "Loading reviews")
        incoming = scored.select(F.col("app_name").alias("bank_name"), *REVIEW_VALUES)
        txn.append(REVIEWS, WarehouseChange(txn).new_review_rows(incoming))

    def _report(self, txn: Transaction) -> None:
        scored = txn.read(SCORED_TABLE)
        require_columns(scored, ["app_name", "review_text"], "The insights report")
        with temporarily(
            keywords.count_mentions_by_app(scored, self.lexicon)
        ) as app_mentions:
            total_mentions = app_mentions.groupBy("side", "keyword").agg(
                F.sum("mentions").alias("mentions")
            )
            run_concurrently(
                scored.sparkSession,
                lambda: derive_insights(
                    scored, keywords.rank_keywords(total_mentions), txn.replace
                ),
                lambda: txn.replace(
                    APP_KEYWORDS_TABLE,
                    keywords.rank_keywords(app_mentions, ["app_name"]),
                ),
            )


def summarize_run(store: Store) -> DataFrame:
    """Summarize a finished run per app: fetched and loaded counts, sentiment and top keywords."""
    snapshot = store.snapshot()
    fetched_counts = filter_not_null(snapshot.read(EXPORT_REPORT), "app_name").select(
        "app_name", F.col("records").alias("fetched")
    )
    load_stats = (
        with_bank_name(snapshot.read(REVIEWS), snapshot.read(BANKS))
        .groupBy(F.col("bank_name").alias("app_name"))
        .agg(
            F.count("*").alias("loaded"),
            F.avg("sentiment_score").alias("mean_sentiment"),
        )
    )
    keyword_aggs = (
        F.max(F.when(F.col("side") == side, F.col("keyword"))).alias(f"top_{side}")
        for side in (keywords.DRIVER, keywords.PAIN_POINT)
    )
    top_keywords = (
        snapshot.read(APP_KEYWORDS_TABLE)
        .where("keyword_rank = 1")
        .groupBy("app_name")
        .agg(*keyword_aggs)
    )
    return fetched_counts.join(load_stats, "app_name", "left").join(
        top_keywords, "app_name", "left"
    )
