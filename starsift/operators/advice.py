"""Rule-based recommendations from drivers and pain points, and complaint counts by topic."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.times import month_start
from starsift.operators.keywords import DRIVER, PAIN_POINT
from starsift.operators.polarity import Lexicon, is_clearly_negative
from starsift.operators.summaries import filter_not_null


class Rule(NamedTuple):
    """A recommendation triggered when any of ``keywords`` is a top keyword for ``side``."""

    rule_id: str
    side: str
    keywords: tuple[str, ...]
    message: str


# Recommendation rules and their trigger keywords, in output order.
RULES = (
    Rule(
        "performance",
        PAIN_POINT,
        ("slow", "lag"),
        "Users find the app slow: measure start-up and screen times and fix the worst.",
    ),
    Rule(
        "authentication",
        PAIN_POINT,
        ("login", "password"),
        "Signing in is a hurdle: shorten it, and offer fingerprint or face unlock.",
    ),
    Rule(
        "updates",
        PAIN_POINT,
        ("update",),
        "Updates cause complaints: roll them out in stages and say what changed.",
    ),
    Rule(
        "interface",
        DRIVER,
        ("easy", "simple"),
        "Ease of use wins praise: keep the screens simple as features are added.",
    ),
    Rule(
        "support",
        DRIVER,
        ("service", "support"),
        "Good service gets noticed: add ways to reach support and answer sooner.",
    ),
)

BEST_APP = "best_app"
BEST_APP_MESSAGE = "%s has the most favourable reviews: study what it does well."


def recommend(
    keywords: DataFrame, best_app: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return recommendations for the top ``keywords``, followed by one to study ``best_app``."""
    best_app_recommendation = best_app.select(
        F.lit(len(rules)).alias("rule_no"),
        F.lit(BEST_APP).alias("rule_id"),
        F.format_string(BEST_APP_MESSAGE, "app_name").alias("message"),
        F.array("app_name").alias("evidence"),
    )
    return _with_line_numbers(
        _match_rules(keywords, [], rules).unionByName(best_app_recommendation), []
    )


def recommend_by_keywords(
    keywords: DataFrame, group_cols: Sequence[str] = (), rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the rules triggered by each group's top ``keywords``, with the matching keywords."""
    return _with_line_numbers(_match_rules(keywords, group_cols, rules), group_cols)


def _match_rules(
    keywords: DataFrame, group_cols: Sequence[str], rules: Sequence[Rule]
) -> DataFrame:
    match_exprs = (
        F.when(
            (F.col("side") == rule.side) & F.col("keyword").isin(*rule.keywords),
            F.struct(
                F.lit(rule_no).alias("rule_no"),
                F.lit(rule.rule_id).alias("rule_id"),
                F.lit(rule.message).alias("message"),
            ),
        )
        for rule_no, rule in enumerate(rules)
    )
    return (
        keywords.select(
            *group_cols, "keyword", F.inline(F.array_compact(F.array(*match_exprs)))
        )
        .groupBy(*group_cols, "rule_no", "rule_id", "message")
        .agg(F.sort_array(F.collect_set("keyword")).alias("evidence"))
    )


def _with_line_numbers(
    matched_rules: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Number each group's recommendations in rule order. A group has at most one per rule."""
    lines = F.sort_array(
        F.collect_list(F.struct("rule_no", "rule_id", "evidence", "message"))
    )
    return (
        matched_rules.groupBy(*group_cols)
        .agg(lines.alias("lines"))
        .select(*group_cols, F.posexplode("lines").alias("place", "line"))
        .select(*group_cols, (F.col("place") + 1).alias("line_no"), "line.*")
        .drop("rule_no")
    )


def get_pain_point_rules(rules: Sequence[Rule]) -> list[Rule]:
    return [rule for rule in rules if rule.side == PAIN_POINT]


def mentions_topic(rule: Rule) -> Column:
    """Return whether a review's ``words`` array contains any of the rule's keywords."""
    return F.arrays_overlap("words", F.lit(list(rule.keywords)))


def count_complaints_by_topic(
    reviews: DataFrame, lexicon: Lexicon, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Count clearly negative reviews per app and month, in total and for each pain point rule."""
    topic_counts = (
        F.count_if(is_clearly_negative() & mentions_topic(rule)).alias(
            f"about_{rule.rule_id}"
        )
        for rule in get_pain_point_rules(rules)
    )
    return (
        lexicon.measure(filter_not_null(reviews, "app_name", "review_date"))
        .groupBy("app_name", month_start("review_date").alias("review_month"))
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(is_clearly_negative()).alias("complaints"),
            *topic_counts,
        )
    )
