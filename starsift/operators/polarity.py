"""Lexicon-based polarity: the mean score, between -1 and 1, of a text's matched words."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import prevent_inlining, let, total
from starsift.functions.text import normalize_word_separators, words
from starsift.operators.word_batch import Occurrences
from starsift.operators.word_table import MAX_INLINE_ENTRIES, WordTable
from starsift.schemas import NEGATIVE, POSITIVE

# A review is clearly positive above +threshold and clearly negative below -threshold.
POLARITY_THRESHOLD = 0.2

# Words that flip the sign of the next word's polarity.
NEGATIONS = ("no", "not", "never")

# Rounding keeps the order of summation from moving a review across a threshold.
POLARITY_DECIMALS = 9

# The smallest mean that rounds to a clearly positive polarity.
UNROUNDED_POLARITY_THRESHOLD = float(f"{POLARITY_THRESHOLD:.{POLARITY_DECIMALS}f}5")

MEASURES = ("words", "matched_words", "negated_words", "polarity")


class Lexicon:
    """A ``term`` to ``polarity`` lookup table, reusable across DataFrames and batches."""

    def __init__(self, entries: DataFrame, max_inline: int = MAX_INLINE_ENTRIES):
        self._table = WordTable(entries.select("term", "polarity"), max_inline)
        self.in_memory = self._table.in_memory

    def with_polarity(
        self, reviews: DataFrame, text_col: str = "review_text", negation: bool = False
    ) -> DataFrame:
        """Like ``measure``, but add only ``polarity``, avoiding word arrays where possible."""
        lookup = self.in_memory
        if negation or lookup is None:
            return self.measure(reviews, text_col, negation).drop(*MEASURES[:-1])

        @F.arrow_udf("double")
        def mean_polarity(texts: pa.Array) -> pa.Array:
            return pa.array(
                Occurrences.of_spaced_words(texts).mean_values(lookup, len(texts))
            )

        polarity = F.round(
            mean_polarity(normalize_word_separators("_text")), POLARITY_DECIMALS
        )
        # Spark cannot plan a Python UDF whose argument is an expression with nested lambdas.
        return (
            reviews.withColumn("_text", prevent_inlining(F.col(text_col)))
            .withColumn("polarity", prevent_inlining(polarity))
            .drop("_text")
        )

    def measure(
        self, reviews: DataFrame, text_col: str = "review_text", negation: bool = False
    ) -> DataFrame:
        """Add ``words``, ``matched_words``, ``negated_words`` and ``polarity``.

        Polarity is 0 if no word matches the lexicon. With ``negation``, a matched word directly
        after one of ``NEGATIONS`` has its sign flipped.
        """
        with_words = reviews.withColumn("words", words(text_col))
        if negation:
            matched = self._match_with_negation(with_words)
            scores = F.col("_matches.value")
            negated_count = F.size(F.filter("_matches", lambda match: match["negated"]))
        else:
            matched = self._table.look_up(with_words, "_matches", "words")
            scores = F.col("_matches")
            negated_count = F.lit(0)
        mean = F.coalesce(F.try_divide(total(scores), F.size(scores)), F.lit(0.0))
        return (
            matched.withColumns(
                {"matched_words": F.size(scores), "negated_words": negated_count}
            )
            .withColumn("polarity", prevent_inlining(F.round(mean, POLARITY_DECIMALS)))
            .drop("_matches")
        )

    def _match_with_negation(self, with_words: DataFrame) -> DataFrame:
        previous_words = F.array_prepend("words", "").alias("before")
        bigrams = F.arrays_zip(F.col("words").alias("word"), previous_words)

        def apply_negation(bigram: Column, score: Column) -> Column:
            negated = bigram["before"].isin(*NEGATIONS)
            match = F.struct(
                F.when(negated, -score).otherwise(score).alias("value"),
                negated.alias("negated"),
            )
            return F.when(score.isNotNull(), match)

        return self._table.map_words(
            with_words,
            "_matches",
            bigrams,
            lambda bigram, value: let(
                value, lambda score: apply_negation(bigram, score)
            ),
            key=lambda bigram: bigram["word"],
        )


def is_clearly_positive() -> Column:
    return F.col("polarity") > POLARITY_THRESHOLD


def is_clearly_negative() -> Column:
    return F.col("polarity") < -POLARITY_THRESHOLD


def is_neutral() -> Column:
    return F.col("polarity").between(-POLARITY_THRESHOLD, POLARITY_THRESHOLD)


def count_polarity_bands_by_app(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count each app's clearly positive, clearly negative and neutral reviews."""
    return (
        lexicon.measure(reviews.where(F.col("app_name").isNotNull()))
        .groupBy("app_name")
        .agg(
            F.count_if(is_clearly_positive()).alias("positive_reviews"),
            F.count_if(is_clearly_negative()).alias("negative_reviews"),
            F.count_if(is_neutral()).alias("neutral_reviews"),
            F.avg("polarity").alias("mean_polarity"),
        )
    )


def compute_label_agreement(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute per-app agreement between the lexicon and model labels where neither is neutral."""
    label = F.col("sentiment_label")
    labelled = reviews.where(
        F.col("app_name").isNotNull() & label.isin(POSITIVE, NEGATIVE)
    )
    counts = (
        lexicon.measure(labelled)
        .groupBy("app_name")
        .agg(
            F.count_if((label == POSITIVE) & is_clearly_positive()).alias(
                "both_positive"
            ),
            F.count_if((label == NEGATIVE) & is_clearly_negative()).alias(
                "both_negative"
            ),
            F.count_if((label == POSITIVE) & is_clearly_negative()).alias(
                "only_model_positive"
            ),
            F.count_if((label == NEGATIVE) & is_clearly_positive()).alias(
                "only_lexicon_positive"
            ),
            F.count_if(is_neutral()).alias("lexicon_neutral"),
        )
    )
    agreements = F.col("both_positive") + F.col("both_negative")
    disagreements = F.col("only_model_positive") + F.col("only_lexicon_positive")
    return counts.withColumn(
        "agreement", F.try_divide(agreements, agreements + disagreements)
    )


def learn_polarities(
    reviews: DataFrame, lexicon_df: DataFrame, min_reviews: int = 5
) -> DataFrame:
    """Estimate each word's polarity from its document frequency in positive vs. negative reviews.

    Both rates use add-one smoothing. ``listed_polarity`` is the existing value in ``lexicon_df``.
    """
    label = F.col("sentiment_label")
    labelled = reviews.where(label.isin(POSITIVE, NEGATIVE))
    label_counts = (
        F.count_if(label == POSITIVE).alias("positive_reviews"),
        F.count_if(label == NEGATIVE).alias("negative_reviews"),
    )
    total_positive, total_negative = labelled.agg(*label_counts).first()
    positive_rate = (F.col("positive_reviews") + 1) / (total_positive + 2)
    negative_rate = (F.col("negative_reviews") + 1) / (total_negative + 2)
    existing_polarities = lexicon_df.select(
        "term", F.col("polarity").alias("listed_polarity")
    )
    return (
        labelled.select(
            label, F.explode(F.array_distinct(words("review_text"))).alias("term")
        )
        .groupBy("term")
        .agg(*label_counts)
        .where(F.col("positive_reviews") + F.col("negative_reviews") >= min_reviews)
        .withColumn(
            "polarity",
            (positive_rate - negative_rate) / (positive_rate + negative_rate),
        )
        .join(existing_polarities, "term", "left")
    )
