"""Streaming queries that maintain running totals.

There is no watermark: a late record must still update its own day or month. State grows with the
number of groups, not of records. Text is scored per micro-batch, so a lexicon of any size
can be joined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.times import month_start
from starsift.operators import bias, keywords
from starsift.operators.collection import with_clean_columns
from starsift.operators.joins import has_rows
from starsift.operators.polarity import Lexicon
from starsift.operators.scoring import Scorer, score_reviews
from starsift.operators.summaries import filter_not_null
from starsift.sinks.store import Store, Transaction
from starsift.streaming.commits import commit_batches

DAILY_SENTIMENT = "daily_sentiment"
TOP_KEYWORDS = "top_keywords"
BIAS_WARNINGS = "bias_warnings"

MAX_CANDIDATES = 500

_KEYWORD_COUNTS = "keyword_counts"
# Exact counts of the candidate keywords. A row with a null keyword holds the upper bound on the
# count of any non-candidate on its side.
_KEYWORD_CANDIDATES = "keyword_contenders"


def keep_daily_sentiment(
    records: DataFrame, scorer: Scorer, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts and mean sentiment per day, app and rating in ``daily_sentiment``."""
    group_key = ["review_date", "app_id", "rating"]

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        batch_totals = (
            score_reviews(with_clean_columns(batch), scorer)
            .groupBy(*group_key)
            .agg(
                F.count("*").alias("records"),
                F.count("sentiment_score").alias("review_count"),
                F.avg("sentiment_score").alias("mean_sentiment"),
            )
        )
        score_sum = F.sum(F.col("mean_sentiment") * F.col("review_count"))
        updated_totals = (
            txn.read(DAILY_SENTIMENT, batch_totals.schema)
            .unionByName(batch_totals)
            .groupBy(*group_key)
            .agg(
                *(F.sum(name).alias(name) for name in ("records", "review_count")),
                F.try_divide(score_sum, F.sum("review_count")).alias("mean_sentiment"),
            )
        )
        txn.replace(DAILY_SENTIMENT, updated_totals)

    dated_records = filter_not_null(records, "reviewed_at").select(
        "app_id", "content", "score", "reviewed_at"
    )
    return commit_batches(
        dated_records, store, DAILY_SENTIMENT, process_batch, interval
    )


def keep_top_keywords(
    records: DataFrame,
    lexicon: Lexicon,
    store: Store,
    interval: str | None = None,
    contenders: int = MAX_CANDIDATES,
) -> StreamingQuery:
    """Maintain the all-time top ten drivers and top ten pain points in ``top_keywords``.

    Each batch's counts are appended to a table, but running totals are updated only for each side's
    top ``contenders`` candidates. An upper bound tracks the highest possible count of any other
    keyword. All stored counts are re-aggregated only when that bound reaches the top ten, which
    becomes rarer over time.
    """
    if contenders <= keywords.TOP_KEYWORDS:
        raise ValueError("There must be more contenders than places")

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        mentions = keywords.side_mentions(batch, lexicon, "content")
        batch_counts = txn.append(_KEYWORD_COUNTS, keywords.count_mentions(mentions))
        candidates = None
        if _KEYWORD_CANDIDATES in txn.names():
            candidates = txn.replace(
                _KEYWORD_CANDIDATES,
                _update_candidates(txn.read(_KEYWORD_CANDIDATES), batch_counts),
            )
        if candidates is None or _needs_candidate_refresh(candidates):
            totals = txn.replace(
                _KEYWORD_COUNTS, _sum_mentions(txn.read(_KEYWORD_COUNTS))
            )
            candidates = txn.replace(
                _KEYWORD_CANDIDATES, _select_candidates(totals, contenders)
            )
        txn.replace(TOP_KEYWORDS, keywords.rank_keywords(candidates))

    return commit_batches(
        records.select("content"), store, TOP_KEYWORDS, process_batch, interval
    )


def keep_bias_warnings(
    scored: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain active warnings per app and month in ``bias_warnings``, removing resolved ones."""
    group_key = ["app_name", "review_month"]
    metrics = bias.compute_bias_metrics(
        scored.withColumn("review_month", month_start("review_date")), group_key
    )

    def process_batch(txn: Transaction, all_groups: DataFrame) -> None:
        warnings = bias.get_bias_warnings(all_groups)
        txn.replace(
            BIAS_WARNINGS,
            warnings.select(*group_key, "check_name", "measured", "reviews"),
        )

    return commit_batches(
        metrics, store, BIAS_WARNINGS, process_batch, interval, "complete"
    )


def _sum_mentions(counts: DataFrame) -> DataFrame:
    return counts.groupBy("side", "keyword").agg(F.sum("mentions").alias("mentions"))


def _select_candidates(totals: DataFrame, contenders: int) -> DataFrame:
    """Select each side's top candidates, using the next keyword's count as the upper bound."""
    keyword = F.when(F.col("keyword_rank") <= contenders, F.col("keyword")).alias(
        "keyword"
    )
    return keywords.rank_keywords(totals, n=contenders + 1).select(
        "side", keyword, "mentions"
    )


def _update_candidates(candidates: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Add batch counts to the candidates, and the top non-candidate count to the upper bound."""
    lookup = F.broadcast(
        candidates.select("side", "keyword", F.col("keyword").alias("contender"))
    )
    grouped = batch_counts.join(lookup, ["side", "keyword"], "left").groupBy(
        "side", "contender"
    )
    return _sum_mentions(candidates.union(grouped.agg(F.max("mentions"))))


def _needs_candidate_refresh(candidates: DataFrame) -> bool:
    """Return whether an upper bound ranks in the top keywords. Its null keyword wins any tie."""
    return has_rows(keywords.rank_keywords(candidates).where(F.isnull("keyword")))
