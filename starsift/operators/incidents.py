"""Incident analysis per app: sentiment by release, complaint spikes and top complaints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.advice import RULES, Rule, mentions_topic, get_pain_point_rules
from starsift.operators.polarity import Lexicon, is_clearly_negative
from starsift.operators.ranking import top_n_per_group
from starsift.operators.summaries import filter_not_null, valid_rating, percent_positive

# A day is a spike if it has at least MIN_COMPLAINTS complaints and at least SPIKE_FACTOR times
# the daily mean of the preceding BASELINE_DAYS.
BASELINE_DAYS = 28
MIN_COMPLAINTS = 3
SPIKE_FACTOR = 3

# An app needs a week of history to establish a baseline. A review dated over a year before any
# other, such as one with a placeholder date, does not count as the start of that history.
MIN_HISTORY_DAYS = 7
MAX_GAP_DAYS = 365

EXAMPLES_PER_TOPIC = 3


def sentiment_by_release(scored: DataFrame) -> DataFrame:
    """Aggregate ratings and sentiment per app version, with the sentiment gap to other versions."""
    releases = (
        filter_not_null(scored, "app_name", "app_version")
        .groupBy("app_name", "app_version")
        .agg(
            F.count("*").alias("reviews"),
            F.avg(valid_rating()).alias("mean_rating"),
            F.avg("sentiment_score").alias("mean_sentiment"),
            percent_positive().alias("percent_positive"),
            F.count("sentiment_score").alias("scores"),
            F.sum("sentiment_score").alias("score_sum"),
        )
    )
    app_window = Window.partitionBy("app_name")
    other_totals = (
        F.sum(name).over(app_window) - F.col(name) for name in ("score_sum", "scores")
    )
    gap = F.col("mean_sentiment") - F.try_divide(*other_totals)
    return releases.withColumn("sentiment_gap", gap).drop("scores", "score_sum")


def detect_complaint_spikes(
    reviews: DataFrame,
    lexicon: Lexicon,
    baseline_days: int = BASELINE_DAYS,
    min_complaints: int = MIN_COMPLAINTS,
    factor: float = SPIKE_FACTOR,
    min_history_days: int = MIN_HISTORY_DAYS,
) -> DataFrame:
    """Return days when an app's clearly negative reviews spike above baseline, as in an outage.

    ``usual_complaints`` is the daily mean over the preceding ``baseline_days`` calendar days,
    including days without reviews but excluding those before the app's first review. No spikes
    are reported during an app's first ``min_history_days``.
    """
    window = Window.partitionBy("app_name").orderBy(F.unix_date("review_date"))
    complaints = F.col("complaints")
    prior_total = F.col("earlier")
    prior_days = F.col("observed")
    first_day = F.min("review_date").over(window.rangeBetween(-MAX_GAP_DAYS, 0))
    baseline_cols = {
        "earlier": F.zeroifnull(
            F.sum(complaints).over(window.rangeBetween(-baseline_days, -1))
        ),
        "history": F.datediff("review_date", first_day),
    }
    return (
        lexicon.measure(filter_not_null(reviews, "app_name", "review_date"))
        .groupBy("app_name", "review_date")
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(is_clearly_negative()).alias("complaints"),
        )
        .withColumns(baseline_cols)
        .where(F.col("history") >= max(min_history_days, 1))
        .withColumn("observed", F.least("history", F.lit(baseline_days)))
        .where(
            (complaints >= min_complaints)
            & (complaints * prior_days >= prior_total * factor)
        )
        .withColumn("usual_complaints", prior_total / prior_days)
        .drop(*baseline_cols, "observed")
    )


def get_most_upvoted_complaints(
    reviews: DataFrame,
    lexicon: Lexicon,
    n: int = EXAMPLES_PER_TOPIC,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return the ``n`` most upvoted clearly negative reviews per app and pain point ``topic``."""
    topics = (
        F.when(mentions_topic(rule), rule.rule_id)
        for rule in get_pain_point_rules(rules)
    )
    columns = ("review_id", "thumbs_up", "review_text")
    complaints = (
        lexicon.measure(reviews)
        .where(is_clearly_negative())
        .select(
            "app_name",
            F.explode(F.array_compact(F.array(*topics))).alias("topic"),
            *columns
        )
    )
    order_by = [F.desc_nulls_last("thumbs_up"), F.asc_nulls_last("review_id")]
    ranked = top_n_per_group(
        complaints, ["app_name", "topic"], order_by, n, "example_rank"
    )
    return ranked.select("app_name", "topic", "example_rank", *columns)
