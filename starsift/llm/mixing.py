"""Mix sources to target weights by systematic sampling, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import null_to_empty
from starsift.llm.running_totals import with_exclusive_running_total
from starsift.llm.sampling import uniform
from starsift.operators.joins import join_lookup
from starsift.scratch import materialize

# Sum expected copies as decimals so that the totals do not depend on partitioning.
_COPIES_TYPE = "decimal(18, 12)"


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = (
        documents.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    )
    ranked = with_exclusive_running_total(
        sources, "rank", F.lit(1), ["unnamed", "source"]
    )
    weight_index = (F.col("rank") % len(weights)).cast("int")
    return ranked.select(
        "source", F.lit([float(w) for w in weights])[weight_index].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count so that per-source word counts follow ``weights``.

    The mix targets ``budget`` times the corpus word count. Each source's target is capped at
    ``max_repeats`` times its size, and the excess is redistributed by weight. A document's expected
    copy count is its source's target / size. These counts are accumulated per source and shifted by
    a per-source offset derived from ``seed``; a document is sampled once per integer its interval
    crosses. Sorting by size bounds each source's deviation from its target by its longest document.

    Returns one row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``copies``. Size ties are broken by a hash of the id, so the result is deterministic.

    Null text has size 0, and a null source is its own group. Sources with no words or no positive
    weight are not sampled. Rows with the same ``source`` and ``doc_id`` (including nulls) count as
    one document with their sizes summed. Other columns are ignored; empty input gives empty output.
    """
    doc_sizes = materialize(
        documents.groupBy("doc_id", "source").agg(
            F.sum(word_count("text")).alias("size")
        )
    )
    targets = _compute_source_targets(doc_sizes, weights, budget, max_repeats)
    rate = F.least(
        F.zeroifnull(F.try_divide("target", "source_size")), F.lit(max_repeats)
    )
    expected_copies = (
        join_lookup(doc_sizes.withColumn("key", F.struct("source")), targets, "key")
        .withColumns(
            {
                "expected": rate.cast(_COPIES_TYPE),
                "draw": F.xxhash64("doc_id", F.lit(seed)),
            }
        )
        .drop("key")
    )
    running_totals = with_exclusive_running_total(
        expected_copies,
        "before",
        F.col("expected"),
        ["size", "draw", "doc_id"],
        by=["source"],
    )
    position = F.col("before") + uniform(F.lit(seed), "source").cast(_COPIES_TYPE)
    copies = F.floor(position + F.col("expected")) - F.floor(position)
    return running_totals.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``documents``, unchanged, by its copy count from ``plan_mix``."""
    join_key = F.struct("doc_id", "source").alias("key")
    copy_counts = materialize(plan.where("copies > 0").select(join_key, "copies"))
    joined = join_lookup(
        documents.select(join_key, F.struct("*").alias("row")), copy_counts, "key"
    )
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Compute ``source_size`` and ``target`` per source. ``key`` is a struct for null-safe joins."""
    sizes_and_weights = doc_sizes.select("source", "size").unionByName(
        weights.select("source", F.col("weight").cast("double")),
        allowMissingColumns=True,
    )
    sources = materialize(
        sizes_and_weights.groupBy(F.struct("source").alias("key")).agg(
            F.zeroifnull(F.sum("size")).alias("source_size"),
            F.greatest(F.max("weight"), F.lit(0.0)).alias("weight"),
        )
    )
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")

    # Water-filling: raise the words per unit of weight until no additional source hits its cap.
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        words_per_weight = (budget * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped
    return sources.select(
        "key", "source_size", F.least(weight * words_per_weight, cap).alias("target")
    )
