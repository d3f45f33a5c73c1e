"""Keyword counts, and the drivers and pain points of clearly positive and negative reviews."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.text import is_keyword, normalize_word_separators, words
from starsift.operators.counting import count_items
from starsift.operators.polarity import (
    UNROUNDED_POLARITY_THRESHOLD,
    Lexicon,
    is_clearly_negative,
    is_clearly_positive,
    is_neutral,
)
from starsift.operators.ranking import top_n_per_group
from starsift.operators.skew import sketch_merge_salt
from starsift.operators.summaries import filter_not_null
from starsift.operators.word_batch import Occurrences

# Values of the side column: satisfaction drivers (positive) and pain points (negative).
DRIVER = "driver"
PAIN_POINT = "pain_point"

TOP_KEYWORDS = 10

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the total count.
_SKETCH_ERROR_FACTOR = 3.5


def count_keywords(reviews: DataFrame) -> DataFrame:
    """Count each keyword's ``mentions`` and the ``reviews`` and ``apps`` it appears in."""
    return (
        _count_keywords(reviews, words("review_text"), ["app_name"])
        .groupBy("keyword")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.sum("reviews").alias("reviews"),
            F.count("app_name").alias("apps"),
        )
    )


def side_mentions(
    reviews: DataFrame,
    lexicon: Lexicon,
    text_col: str = "review_text",
    negation: bool = False,
) -> DataFrame:
    """Return ``side`` and ``keyword`` for every keyword occurrence in a non-neutral review."""
    # Use explode_outer: with explode, Spark would tokenize each text again to check for emptiness.
    return (
        _classify_polar_reviews(reviews, lexicon, text_col, negation)
        .select("side", F.explode_outer("words").alias("keyword"))
        .where(is_keyword(F.col("keyword")))
    )


def count_mentions(mentions: DataFrame) -> DataFrame:
    """Count ``mentions`` per side and keyword from batch or streaming ``side_mentions`` output."""
    return mentions.groupBy("side", "keyword").agg(F.count("*").alias("mentions"))


def count_mentions_by_app(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count each keyword's ``mentions`` and the ``reviews`` containing it, per app and side."""
    reviews = filter_not_null(reviews, "app_name")
    group_cols = ["app_name", "side"]
    if lexicon.in_memory is None:
        return _count_keywords(
            _classify_polar_reviews(reviews, lexicon, "review_text"),
            F.col("words"),
            group_cols,
        )
    return (
        reviews.select(
            "app_name", normalize_word_separators("review_text").alias("text")
        )
        .mapInArrow(
            partial(_count_in_batches, lexicon.in_memory),
            "app_name string, side string, keyword string, mentions long, reviews long",
        )
        .where(is_keyword(F.col("keyword")))
        .groupBy(*group_cols, "keyword")
        .agg(F.sum("mentions").alias("mentions"), F.sum("reviews").alias("reviews"))
    )


def rank_keywords(
    counts: DataFrame, group_cols: Sequence[str] = (), n: int = TOP_KEYWORDS
) -> DataFrame:
    """Return the ``n`` most mentioned keywords per group and side, breaking ties by code point."""
    leading_cols = [*group_cols, "side", "keyword_rank", "keyword"]
    ranked = top_n_per_group(
        counts,
        [*group_cols, "side"],
        [F.desc("mentions"), "keyword"],
        n,
        "keyword_rank",
    )
    return ranked.select(
        *leading_cols, *(c for c in ranked.columns if c not in leading_cols)
    )


def top_keywords(
    reviews: DataFrame, lexicon: Lexicon, n: int = TOP_KEYWORDS, negation: bool = False
) -> DataFrame:
    """Return the top drivers and pain points overall. With ``negation``, "not good" is negative."""
    return rank_keywords(
        count_mentions(side_mentions(reviews, lexicon, negation=negation)), n=n
    )


def top_keywords_by_app(
    reviews: DataFrame, lexicon: Lexicon, n: int = TOP_KEYWORDS
) -> DataFrame:
    """Return the top drivers and pain points for each app."""
    return rank_keywords(count_mentions_by_app(reviews, lexicon), ["app_name"], n)


def compute_word_cloud_weights(keywords: DataFrame) -> DataFrame:
    """Compute word cloud weights by normalizing mentions to the maximum for each side."""
    max_mentions = F.max("mentions").over(Window.partitionBy("side"))
    return keywords.select(
        "side", "keyword", (F.col("mentions") / max_mentions).alias("weight")
    )


def estimate_frequent_keywords(
    mentions: DataFrame, min_share: float = 0.005, max_error: float = 0.0004
) -> DataFrame:
    """Find all keywords with at least ``min_share`` of a side's mentions, using a sketch.

    Counts are off by at most ``max_error`` of the side's mentions, so keywords up to twice that
    below ``min_share`` may also be returned. Each task shuffles one fixed-size sketch per side
    instead of counts for the whole vocabulary.
    """
    num_counters = int(_SKETCH_ERROR_FACTOR / max_error)
    num_candidates = int(1 / (min_share - 2 * max_error))
    sketch = F.call_function("approx_top_k_accumulate", "keyword", F.lit(num_counters))
    merged_sketch = F.call_function(
        "approx_top_k_combine", "sketch", F.lit(num_counters)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(num_candidates)
    )
    return (
        mentions.select("*", sketch_merge_salt())
        .groupBy("side", "lane")
        .agg(sketch.alias("sketch"), F.count("*").alias("count"))
        .groupBy("side")
        .agg(top_k.alias("top"), F.sum("count").alias("side_mentions"))
        .select("side", F.inline("top").alias("keyword", "mentions"), "side_mentions")
        .where(F.col("mentions") >= (min_share - max_error) * F.col("side_mentions"))
    )


def _classify_polar_reviews(
    reviews: DataFrame, lexicon: Lexicon, text_col: str, negation: bool = False
) -> DataFrame:
    side = F.when(is_clearly_positive(), DRIVER).when(is_clearly_negative(), PAIN_POINT)
    return (
        lexicon.measure(reviews, text_col, negation)
        .where(~is_neutral())
        .withColumn("side", side)
    )


def _count_in_batches(
    lexicon: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = Occurrences.of_spaced_words(batch["text"])
        polarities = tokens.mean_values(lexicon, len(batch))
        sides = pa.array([DRIVER, PAIN_POINT]).take((polarities < 0).astype(int))
        is_polar = ~(np.abs(polarities) < UNROUNDED_POLARITY_THRESHOLD)[tokens.rows]
        polar_tokens = Occurrences(
            tokens.words, tokens.rows[is_polar], tokens.numbers[is_polar]
        )
        groups = {"app_name": batch["app_name"], "side": sides}
        yield from polar_tokens.totals(groups, ["keyword", "mentions", "reviews"])


def _count_keywords(
    reviews: DataFrame, tokens: Column, group_cols: Sequence[str]
) -> DataFrame:
    counts = count_items(reviews, tokens, group_cols).toDF(
        *group_cols, "keyword", "mentions", "reviews"
    )
    return counts.where(is_keyword(F.col("keyword")))
