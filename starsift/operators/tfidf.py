"""TF-IDF over lemma unigrams and bigrams, computed globally or per group.

Documents have a ``tokens`` column. With ``group_cols``, each group is a separate corpus with its
own vocabulary and document frequencies. A document's sparse vector is two arrays of equal length:
the ``positions`` of its terms in the vocabulary, and their ``weights``.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.arrays import (
    prevent_inlining,
    let,
    run_end_indices,
    l2_normalize,
)
from starsift.functions.text import terms
from starsift.operators.joins import join_lookup
from starsift.operators.ranking import top_n_per_group
from starsift.operators.term_batch import GLOBAL_CORPUS, Vectorizer, partial_counts
from starsift.operators.word_table import WordTable
from starsift.schemas import LONG, STRING, schema
from starsift.scratch import materialize

# Vocabulary sizes for keyword extraction and clustering, and the number of keywords reported.
KEYWORD_VOCABULARY = 100
THEME_VOCABULARY = 500
TOP_TERMS = 10

# About 60 apps' vocabularies. Beyond that, they are joined instead of shipped to every task.
_MAX_INLINE_TERMS = 30_000

# Round scores before ranking so that floating-point summation order does not break ties.
_RANKING_DECIMALS = 6


def count_terms(documents: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count each term's total ``occurrences`` and the ``documents`` that contain it."""
    return _aggregate_term_counts(documents, group_cols).where(
        F.col("term") != GLOBAL_CORPUS
    )


def fit_vocabulary(
    documents: DataFrame, size: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``size`` most frequent terms with ``term_rank``, counts and smoothed ``idf``.

    Ties are broken by code point order, so a smaller vocabulary is a prefix of a larger one.
    Downstream steps read the vocabulary more than once, so it should be materialized.
    """
    counts = _aggregate_term_counts(documents, group_cols)
    is_term = F.col("term") != GLOBAL_CORPUS
    ranked = top_n_per_group(
        counts, group_cols, [is_term, F.desc("occurrences"), "term"], size + 1, "place"
    )
    idf = F.log((1 + F.col("corpus_size")) / (1 + F.col("documents"))) + 1
    return (
        ranked.withColumn(
            "corpus_size", F.max("documents").over(Window.partitionBy(*group_cols))
        )
        .where(F.col("place") > 1)
        .select(
            *group_cols,
            (F.col("place") - 1).alias("term_rank"),
            "term",
            "occurrences",
            "documents",
            idf.alias("idf"),
        )
    )


def term_positions(vocabulary: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the mapping from vector ``position`` to ``term``."""
    return vocabulary.select(*group_cols, _position(), "term")


def with_vectors(
    documents: DataFrame,
    vocabulary: DataFrame,
    group_cols: Sequence[str] = (),
    max_inline: int = _MAX_INLINE_TERMS,
) -> DataFrame:
    """Add each document's L2-normalized TF-IDF vector as ``positions`` and ``weights``.

    Both are empty for a document without vocabulary terms.
    """
    # concat_ws skips nulls, so the empty prefix distinguishes a null key from an empty string.
    corpus = F.concat_ws("\n", F.lit(""), *group_cols)
    entries = vocabulary.select(
        corpus.alias("corpus"), "term", _position(), "idf"
    ).dropna()
    collected_entries = entries.limit(max_inline + 1).toArrow()
    if len(collected_entries) > max_inline:
        return _with_joined_vectors(documents, vocabulary, group_cols)
    vectorizer = Vectorizer(collected_entries)

    @F.arrow_udf("positions array<int>, weights array<double>")
    def vectorize(corpora: pa.Array, tokens: pa.Array) -> pa.Array:
        return vectorizer.vectors(corpora, tokens)

    # Spark cannot plan a Python UDF whose argument is an expression with nested lambdas.
    return (
        documents.withColumn("_tokens", prevent_inlining(F.col("tokens")))
        .withColumn("_vector", vectorize(corpus, "_tokens"))
        .withColumns(
            {name: F.col("_vector")[name] for name in ("positions", "weights")}
        )
        .drop("_tokens", "_vector")
    )


def truncate_vectors(vectorized: DataFrame, size: int) -> DataFrame:
    """Truncate vectors to the first ``size`` vocabulary terms and renormalize them."""
    masked_weights = F.zip_with(
        "positions", "weights", lambda pos, weight: F.when(pos < size, weight)
    )
    return vectorized.withColumns(
        {
            "positions": F.filter("positions", lambda pos: pos < size),
            "weights": l2_normalize(F.array_compact(masked_weights)),
        }
    )


def term_weights(
    vectorized: DataFrame, vocabulary: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Explode vectors into one row per document and ``term``, with its ``weight``."""
    joined = join_lookup(
        _entries(vectorized, key), term_positions(vocabulary), "position"
    )
    return joined.select(*key, "term", "weight")


def top_terms(
    vectorized: DataFrame,
    vocabulary: DataFrame,
    group_cols: Sequence[str] = (),
    n: int = TOP_TERMS,
) -> DataFrame:
    """Return the top ``n`` terms by ``score``, the sum of their weights over all documents."""
    scores = (
        _entries(vectorized, group_cols)
        .groupBy(*group_cols, "position")
        .agg(F.sum("weight").alias("score"))
        .join(term_positions(vocabulary, group_cols), [*group_cols, "position"])
    )
    order_by = [F.round("score", _RANKING_DECIMALS).desc(), "term"]
    ranked = top_n_per_group(scores, group_cols, order_by, n, "term_rank")
    return ranked.select(*group_cols, "term_rank", "term", "score")


def find_keywords(
    documents: DataFrame,
    group_cols: Sequence[str] = (),
    n: int = TOP_TERMS,
    vocabulary_size: int = KEYWORD_VOCABULARY,
) -> DataFrame:
    """Fit a vocabulary to materialized documents and return their ``top_terms``."""
    vocabulary = materialize(fit_vocabulary(documents, vocabulary_size, group_cols))
    return top_terms(
        with_vectors(documents, vocabulary, group_cols), vocabulary, group_cols, n
    )


def _position() -> Column:
    return (F.col("term_rank") - 1).alias("position")


def _entries(vectorized: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    entries = F.inline(F.arrays_zip("positions", "weights")).alias("position", "weight")
    return vectorized.select(*key_cols, entries)


def _aggregate_term_counts(
    documents: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    tokenized = documents.select(*group_cols, "tokens")
    count_schema = schema(term=STRING, occurrences=LONG, documents=LONG)
    return (
        tokenized.mapInArrow(
            partial_counts, StructType([*tokenized.schema[:-1], *count_schema])
        )
        .groupBy(*group_cols, "term")
        .agg(*(F.sum(name).alias(name) for name in ("occurrences", "documents")))
    )


def _with_joined_vectors(
    documents: DataFrame, vocabulary: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    def build_join_key(term: Column) -> Column:
        return F.concat_ws("\n", term, *group_cols) if group_cols else term

    def compute_weights(matches: Column, run_ends: Column) -> Column:
        def compute_tfidf(end: Column, i: Column) -> Column:
            return (end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))) * matches[end][
                "idf"
            ]

        return l2_normalize(F.transform(run_ends, compute_tfidf))

    entries = vocabulary.select(
        build_join_key(F.col("term")), F.struct(_position(), "idf")
    )
    # After sorting, each term's matches form a run whose length is the term frequency.
    matched = (
        WordTable(entries, max_inline=0)
        .look_up(documents, "_found", terms("tokens"), build_join_key)
        .withColumn("_found", F.sort_array("_found"))
    )
    weights = let(
        F.col("_found"),
        lambda matches: let(
            run_end_indices(matches["position"]),
            lambda ends: compute_weights(matches, ends),
        ),
    )
    return matched.withColumns(
        {"positions": F.array_distinct("_found.position"), "weights": weights}
    ).drop("_found")
