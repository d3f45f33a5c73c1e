"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Compute each text's digest and band hashes in one pass. Exact duplicates collapse into one
   *node*, identified by their smallest ``doc_id``.
2. Shuffle on the band hashes to find buckets with multiple nodes. Oversized buckets are split
   without losing any edges (``rare_grams``).
3. Compare the nodes in each bucket on their full n-gram sets (``tiles``). This emits only per-node
   edge counts and a spanning forest, whose connected components are the duplicate classes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import null_to_empty
from starsift.llm.characters import chunk_texts
from starsift.llm.components import find_connected_components
from starsift.llm.minhash import Banding, compute_shingles
from starsift.llm.rare_grams import assign_rare_ngram_buckets
from starsift.llm.tiles import SimilarityConfig, verify_candidate_edges
from starsift.operators.joins import has_rows, join_lookup
from starsift.operators.ranking import deduplicate_by_order
from starsift.scratch import materialize, materialize_step


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    recall: float = 0.99999,
    cell_grams: int = 1 << 18,
    crowd: int = 8,
) -> DataFrame:
    """Match documents whose word ``n``-gram sets have Jaccard similarity >= ``threshold``.

    Returns one row per document: ``doc_id``; ``class_id``, the smallest id in its connected
    component; ``n_links``, the number of other documents it matches, including exact duplicates;
    and ``n_rows``, the number of input rows with that id.

    Every match is verified. A pair at the threshold is found with probability ``recall``, and more
    similar pairs with higher probability. Each task compares about ``2 * cell_grams`` n-grams at a
    time, and buckets with more than ``crowd`` distinct texts are split first. Neither setting
    reduces recall.

    Text is lowercased and split on whitespace. A text with fewer than ``n`` words is a single
    n-gram; a null or blank text has no n-grams and matches nothing. Rows that share an id count as
    one document, using the text with the greatest digest. Rows with a null id are dropped. Other
    columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    signatures = materialize(
        _compute_signatures(texts, n, Banding.for_recall(threshold, recall))
    )
    nodes = materialize(
        signatures.where("grams > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("grams").alias("grams"),
            F.first("buckets").alias("buckets"),
        )
    )
    config = SimilarityConfig(n, threshold, cell_grams)
    matches = materialize_step(
        lambda: _find_similarity_edges(texts, nodes, config, crowd)
    )
    classes = materialize_step(lambda: _assign_duplicate_classes(nodes, matches))
    members = signatures.select("doc_id", "digest", "n_rows")
    return join_lookup(members, classes, "digest", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
        "n_rows",
    )


def deduplicate_by_class(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep one unchanged row per ``jaccard_join`` class, from the document with the smallest id.

    Rows with a null id belong to no class and are all kept.
    """
    is_canonical = F.col("doc_id") == F.col("class_id")
    duplicates = materialize(classes.where(~is_canonical | (F.col("n_rows") > 1)))
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    unique_rows = join_lookup(rows, duplicates.select("doc_id"), "doc_id", "left_anti")
    repeated_rows = join_lookup(
        rows, duplicates.where(is_canonical).select("doc_id"), "doc_id", "left_semi"
    )
    deduplicated = deduplicate_by_order(
        repeated_rows, ["doc_id"], [_digest("row.text").desc(), F.to_json("row")]
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


def _digest(text_col: str) -> Column:
    return F.unhex(F.substring(F.sha2(null_to_empty(text_col), 256), 1, 32))


def _compute_signatures(texts: DataFrame, n: int, banding: Banding) -> DataFrame:
    """Compute the ``digest``, n-gram count (``grams``), LSH ``buckets`` and ``n_rows`` per id."""

    def compute_chunk_signatures(chunk: list[str]) -> pa.Array:
        shingles = compute_shingles(chunk, n)
        offsets = np.append(0, np.cumsum(shingles.counts > 0)) * banding.bands
        buckets = pa.ListArray.from_arrays(
            offsets.astype(np.int32), banding.buckets(shingles).ravel()
        )
        return pa.StructArray.from_arrays(
            [pa.array(shingles.counts), buckets], ["grams", "buckets"]
        )

    @F.arrow_udf("grams long, buckets array<long>")
    def signature_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_chunk_signatures(chunk) for chunk in chunk_texts(batch)]
        )

    return (
        texts.select(
            "doc_id",
            _digest("text").alias("digest"),
            signature_udf("text").alias("of_text"),
        )
        .groupBy("doc_id")
        .agg(
            F.max(F.struct("digest", "of_text.*")).alias("kept"),
            F.count("*").alias("n_rows"),
        )
        .select("doc_id", "kept.*", "n_rows")
    )


def _find_similarity_edges(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig, crowd: int
) -> DataFrame:
    collisions = materialize(_find_bucket_collisions(nodes, crowd))
    candidates = materialize(_select_candidates(texts, nodes, collisions))
    if has_rows(oversized_bucket_nodes := candidates.where("crowd IS NOT NULL")):
        rebucketed = assign_rare_ngram_buckets(
            oversized_bucket_nodes.withColumnRenamed("crowd", "group"), config
        )
        small_buckets = collisions.where("NOT is_crowded").drop("is_crowded")
        collisions = small_buckets.unionByName(
            rebucketed.withColumn("smallest", F.col("bucket"))
        )
    return verify_candidate_edges(candidates, collisions, config)


def _find_bucket_collisions(nodes: DataFrame, crowd: int) -> DataFrame:
    """Return one row per ``bucket`` and ``node`` for buckets with multiple nodes.

    ``smallest`` is the bucket's minimum node; ``is_crowded`` flags buckets larger than ``crowd``.
    """
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("smallest"), F.count("*").alias("size"))
        .where("size > 1")
        .select("bucket", "smallest", (F.col("size") > crowd).alias("is_crowded"))
    )
    return join_lookup(entries, materialize(shared_buckets), "bucket")


def _select_candidates(
    texts: DataFrame, nodes: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Return the nodes that share a bucket, joined with their ``text``.

    ``crowd`` is the minimum node across a candidate's oversized buckets, or null if it has none.
    """
    group_id = F.min(F.when(F.col("is_crowded"), F.col("smallest")))
    colliding_nodes = collisions.groupBy("node").agg(group_id.alias("crowd"))
    candidates = materialize(colliding_nodes.join(nodes.drop("buckets"), "node"))
    return (
        join_lookup(texts.withColumnRenamed("doc_id", "node"), candidates, "node")
        .where(_digest("text") == F.col("digest"))
        .drop("digest")
        .dropDuplicates(["node"])
    )


def _assign_duplicate_classes(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``class_id`` and ``n_links`` for each ``digest`` with exact or near duplicates."""
    # Most classes fit in one tile or core, so iterate only over the few roots bridged by a node.
    with_tree = matches.withColumn("tree", F.array_min("roots"))
    tree_roots = find_connected_components(
        with_tree.select("tree", F.explode("roots"))
    ).toDF("tree", "root")
    return (
        nodes.join(join_lookup(with_tree, tree_roots, "tree", "left"), "node", "left")
        .select(
            "digest",
            F.coalesce("root", "tree", "node").alias("class_id"),
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        )
        .where("n_links > 0")
    )
