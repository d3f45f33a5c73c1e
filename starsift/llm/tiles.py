"""Exact Jaccard verification of texts that share buckets, without materializing candidate pairs.

1. Each text is assigned to the *group* of the smallest node it shares a bucket with, so
   near-duplicates end up in one group. Large groups are hash-partitioned into *cells* of bounded
   size.
2. Within a large group, texts within half the maximum distance of the same majority n-gram set
   form a *core*. Jaccard distance satisfies the triangle inequality, so all core members are
   linked to each other. This takes one exact comparison per member, regardless of core size.
3. Every other pair of cells whose groups share a bucket, including a cell paired with itself,
   forms a *tile*, which one task verifies with a matrix product. Each candidate pair belongs to
   exactly one tile, regardless of how many buckets it shares.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starsift.llm.characters import chunk_texts
from starsift.llm.minhash import (
    Shingles,
    find_majority_ngrams,
    compute_shingles,
    compute_jaccard_similarities,
)
from starsift.operators.joins import has_rows, join_lookup
from starsift.operators.skew import get_shuffle_partitions
from starsift.scratch import materialize

# Each text counts as at least this many n-grams, which also bounds the number of texts per cell.
_MIN_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for comparing texts by Jaccard similarity.

    ``n`` is the shingle size in words, ``threshold`` is the minimum similarity for a link, and
    ``cell_grams`` is the target number of n-grams per cell.
    """

    n: int
    threshold: float
    cell_grams: int

    def sets_of(self, rows: pa.Table) -> Shingles:
        chunk_shingles = [
            compute_shingles(chunk, self.n) for chunk in chunk_texts(rows["text"])
        ]
        return Shingles(*map(np.concatenate, zip(*chunk_shingles)))


def verify_candidate_edges(
    texts: DataFrame, memberships: DataFrame, comparison: SimilarityConfig
) -> DataFrame:
    """Return each linked ``node`` with its ``links`` count and the ``roots`` it is connected to.

    A root is the smallest node of a core or of a connected component within one tile. ``texts``
    holds each node's ``text``, ``grams`` and ``copies``; links are counted once per copy.
    ``memberships`` lists every ``bucket`` of a node along with the bucket's ``smallest`` node.
    """
    node_groups = memberships.groupBy("node").agg(
        F.xxhash64(F.min("smallest")).alias("group"),
        F.collect_list("bucket").alias("buckets"),
    )
    nodes = materialize(
        texts.select("node", "grams", "copies").join(node_groups, "node")
    )
    cells = assign_cells(nodes, comparison)
    if has_rows(large_group_nodes := cells.where("parts > 1").select("node", "cell")):
        cores = _find_cores(large_group_nodes.join(texts, "node"), comparison)
        nodes_with_core = materialize(nodes.join(cores, "node", "left"))
        regrouped = nodes_with_core.withColumn("group", F.coalesce("core", "group"))
        cells = assign_cells(regrouped, comparison, F.isnotnull("core"))

    core_links = (F.col("all_copies") - F.col("copies")).alias("links")
    return (
        _verify(_build_tiles(cells, texts), comparison)
        .unionByName(cells.where("in_core").select("node", core_links, "root"))
        .groupBy("node")
        .agg(F.sum("links").alias("links"), F.collect_set("root").alias("roots"))
    )


def group_by_cell(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with an explicit partition count to prevent partition coalescing.

    N-gram processing is far more expensive than the input size suggests.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys).groupBy(*keys)


def assign_cells(
    nodes: DataFrame, comparison: SimilarityConfig, in_core: Column | bool = False
) -> DataFrame:
    """Add each node's ``cell`` and its group's cell count, ``parts``.

    Core members also get ``all_copies`` and ``root``.
    """
    nodes = nodes.withColumn("in_core", F.lit(in_core))
    weight = F.sum(F.greatest("grams", F.lit(_MIN_WEIGHT)))
    groups = nodes.groupBy("group", "in_core").agg(
        F.ceil(weight / comparison.cell_grams).alias("parts"),
        F.sum("copies").alias("all_copies"),
        F.min("node").alias("root"),
    )
    large_or_core_groups = materialize(groups.where("parts > 1 OR in_core"))
    return (
        join_lookup(nodes, large_or_core_groups, ["group", "in_core"], "left")
        .fillna(1, "parts")
        .withColumn("cell", F.xxhash64("group", F.pmod(F.xxhash64("node"), "parts")))
    )


def _find_cores(texts: DataFrame, comparison: SimilarityConfig) -> DataFrame:
    """Return the nodes close to their cell's majority n-gram set, with the set's hash as ``core``.

    Cells are random samples of their group, so the cells of a highly similar group produce the
    same core.
    """
    # The epsilon prevents rounding errors from admitting a text just below the threshold.
    core_threshold = (1 + comparison.threshold) / 2 + 1e-9

    def find_cell_core(cell: pa.Table) -> pa.Table:
        shingles = comparison.sets_of(cell)
        majority = find_majority_ngrams(shingles)
        combined = Shingles(
            np.append(shingles.hashes, majority),
            np.append(shingles.counts, len(majority)),
        )
        member_rows, majority_row = np.split(np.arange(cell.num_rows + 1), [-1])
        core_nodes = cell["node"].filter(
            compute_jaccard_similarities(combined, member_rows, majority_row)[:, 0]
            >= core_threshold
        )
        return pa.table(
            {
                "node": core_nodes,
                "core": np.full(len(core_nodes), majority.view(np.int64).sum()),
            }
        )

    cells = group_by_cell(texts.select("cell", "node", "text"), "cell")
    return cells.applyInArrow(find_cell_core, "node long, core long")


def _build_tiles(cells: DataFrame, texts: DataFrame) -> DataFrame:
    """Replicate each node's text for every cell of the groups it shares a bucket with.

    The node's own core is excluded.
    """
    memberships = cells.withColumn("bucket", F.explode("buckets"))
    bucket_groups = memberships.select(
        "bucket", F.struct("group", "parts").alias("host")
    ).distinct()
    candidate_groups = (
        memberships.join(bucket_groups, "bucket")
        .where(~F.col("in_core") | (F.col("group") != F.col("host.group")))
        .groupBy("node")
        .agg(F.first("cell").alias("cell"), F.collect_set("host").alias("hosts"))
    )
    cell_pair = "cell", F.xxhash64("host.group", "part")
    return (
        candidate_groups.join(texts, "node")
        .withColumn("host", F.explode("hosts"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("host.parts") - 1)))
        .withColumns({"low": F.least(*cell_pair), "high": F.greatest(*cell_pair)})
        .select("low", "high", "cell", "node", "copies", "text")
    )


def _verify(tiles: DataFrame, comparison: SimilarityConfig) -> DataFrame:
    """Return the ``links`` count and component ``root`` of each linked node in each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, copies, cells = (
            tile[name].to_numpy() for name in ("node", "copies", "cell")
        )
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()

        left = np.flatnonzero(cells == low)
        right = np.flatnonzero(cells == high)
        is_linked = (
            compute_jaccard_similarities(comparison.sets_of(tile), left, right)
            >= comparison.threshold
        )
        rows, columns = np.nonzero(np.triu(is_linked, 1) if low == high else is_linked)
        src = np.concatenate([left[rows], right[columns]])
        dst = np.concatenate([right[columns], left[rows]])

        links = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
        roots = nodes[_find_component_roots(src, dst, len(nodes))]
        return pa.table({"node": nodes, "links": links, "root": roots}).filter(
            links > 0
        )

    return group_by_cell(tiles, "low", "high").applyInArrow(
        verify_tile, "node long, links long, root long"
    )


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
