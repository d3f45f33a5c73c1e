"""Bounded training samples. Hash-based sampling keeps reruns and task retries deterministic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.arrays import prevent_inlining
from starsift.functions.text import null_to_empty
from starsift.operators.joins import join_lookup
from starsift.operators.skew import get_default_parallelism


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Sample at most ``max_documents`` documents, balancing the classes as far as possible.

    Returns ``text``, ``label`` and the sample weight ``stands_for``. Sampling is by id, so only the
    selected texts are shuffled. Rows with a null id or label are dropped, null text is treated as
    empty, each id contributes one text, and duplicate texts count once per label.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    # Within each label, about n documents have an approximate rank below n.
    approx_rank = uniform("doc_id") * F.col("count")
    sampled_labels = (
        join_lookup(valid_labels, valid_labels.groupBy("label").count(), "label")
        .where(approx_rank <= max_documents)
        .orderBy(approx_rank, "doc_id", "label")
        .limit(max_documents)
        .withColumn(
            "stands_for",
            F.col("count") / F.count("*").over(Window.partitionBy("label")),
        )
    )
    return (
        documents.select("doc_id", null_to_empty("text").alias("text"))
        .join(F.broadcast(sampled_labels.drop("count").distinct()), "doc_id")
        .groupBy("doc_id", "label", "stands_for")
        .agg(F.max("text").alias("text"))
        .select("text", "label", "stands_for")
        .distinct()
        .repartition(get_default_parallelism(documents))
    )


def sample_texts(
    documents: DataFrame, max_documents: int, excerpt: Column
) -> DataFrame:
    """Sample at most ``max_documents`` distinct, non-null ``excerpt`` values as column ``text``."""
    fraction = max_documents / max(documents.count(), 1)
    sampled = documents.where(uniform("text") < fraction).select(
        prevent_inlining(excerpt).alias("text")
    )
    return (
        sampled.dropna()
        .distinct()
        .orderBy(uniform("text"), "text")
        .limit(max_documents)
    )
