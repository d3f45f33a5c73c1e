"""Exact top-k search by inner product with the threshold algorithm (Fagin, Lotem, Naor, 2001)."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.ranking import top_n_per_group
from starsift.operators.skew import get_default_parallelism, get_shuffle_partitions

_QUERY_BATCH_SIZE = 256
# Each vector counts as at least this many components, which also bounds the rows per shard.
_MIN_WEIGHT = 64
_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Map each component x to floor(``scale`` * x); return null if any is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_components: int = 1 << 21,
    block_components: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, excluding the query's own id.

    Both inputs have a ``vec_id`` and an integer array ``vector``. Candidates are hash-partitioned
    into shards and queries into blocks of about the given numbers of components, so memory use is
    independent of dimension. Each task searches one shard for one block, and the per-shard results
    are merged. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by ascending ``vec_id``. If there are fewer than ``k`` candidates, all are
    returned. Rows with a null id, vector or component are dropped. Rows are deduplicated by id,
    keeping the greatest vector. Shorter vectors, including empty ones, are zero-padded. Other
    columns are ignored, and empty input returns no rows. Scores that exceed 64 bits raise
    ``OverflowError``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_shards = max(
        _compute_num_groups(candidates, shard_components),
        get_default_parallelism(candidates),
    )
    n_blocks = _compute_num_groups(queries, block_components)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids = block["vec_id"].to_numpy()
        shard = shard.sort_by("vec_id")
        n_dims = max(
            _max_vector_length(block["vector"]), _max_vector_length(shard["vector"]), 1
        )
        index = SortedLists(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], n_dims)
        )
        query_vectors = _to_matrix(block["vector"], n_dims)
        results = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            results.append(index.search(query_ids[batch], query_vectors[batch], k))
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    blocks = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    shards = _partition_and_replicate(
        candidates, "shard", n_shards, "block", n_blocks
    ).groupBy("shard", "block")
    shard_top_k = blocks.cogroup(shards).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    ranked = top_n_per_group(
        shard_top_k, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """A vector index with one descending list per dimension. Input must be sorted by ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._rows = np.argsort(vectors, axis=0)[::-1]
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self._extremes = np.abs(vectors.astype(float)).max(axis=0, initial=0)
        self.scores_computed = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top ``k`` matches as three rows: query id, vector id and score.

        A query scans each list from the top for non-negative weights and from the bottom for
        negative ones, fully scoring every vector it sees. The query's inner product with the values
        at the current depth is an upper bound for unseen vectors, so it stops once its k-th score
        exceeds that bound. Queries advance together in doubling steps and share the vectors seen,
        so scoring is a matrix product.
        """
        n_vectors = len(self._ids)
        dtype = self._exact_type(queries)
        best_scores = np.full((len(queries), k), _NO_SCORE)
        best_rows = np.zeros((len(queries), k), np.int64)
        active = np.arange(len(queries))
        seen = np.zeros(n_vectors, bool)
        depth = 0
        while len(active) and not seen.all():
            weights = queries[active]
            next_depth = min(2 * depth + 1, n_vectors)
            prev_seen = seen.copy()
            seen[self._rows[depth:next_depth, (weights >= 0).any(axis=0)]] = True
            seen[self._rows[::-1][depth:next_depth, (weights < 0).any(axis=0)]] = True
            new_rows = np.flatnonzero(seen & ~prev_seen)
            depth = next_depth

            products = weights.astype(dtype) @ self._vectors[new_rows].astype(dtype).T
            scores = products.astype(np.int64)
            scores[query_ids[active, None] == self._ids[new_rows]] = _NO_SCORE
            self.scores_computed += scores.size
            best_scores[active], best_rows[active] = _merge_top_k(
                best_scores[active], best_rows[active], scores, new_rows
            )

            highest = self._values[depth - 1]
            lowest = self._values[n_vectors - depth]
            upper_bound = np.maximum(weights * highest, weights * lowest).sum(axis=1)
            # An unseen vector that ties the k-th score could still win the tie-break on id.
            active = active[upper_bound >= best_scores[active, -1]]

        query_idx, rank = np.nonzero(best_scores != _NO_SCORE)
        results = (
            query_ids[query_idx],
            self._ids[best_rows[query_idx, rank]],
            best_scores[query_idx, rank],
        )
        return np.array(results, np.int64)

    def _exact_type(self, queries: np.ndarray) -> type:
        """Choose a dtype that computes the inner products exactly.

        Doubles multiply far faster than integers and are exact below 2 ** 53.
        """
        score_bound = (np.abs(queries.astype(float)) @ self._extremes).max(initial=0)
        if score_bound >= 2.0**63:
            raise OverflowError(
                "Inner products would exceed 64 bits; use a smaller scale"
            )
        return np.float64 if score_bound < 2.0**52 else np.int64


def _merge_top_k(
    best_scores: np.ndarray, best_rows: np.ndarray, scores: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the ``scores`` of newly seen ``rows`` into each query's current top k."""
    n_queries, k = best_scores.shape
    query_idx, candidate_idx = np.nonzero(scores >= best_scores[:, -1:])
    all_queries = np.concatenate([np.repeat(np.arange(n_queries), k), query_idx])
    all_scores = np.concatenate([best_scores.ravel(), scores[query_idx, candidate_idx]])
    all_rows = np.concatenate([best_rows.ravel(), rows[candidate_idx]])
    order = np.lexsort((all_rows, ~all_scores, all_queries))
    query_starts = np.searchsorted(all_queries[order], np.arange(n_queries))
    top_k_idx = order[query_starts[:, None] + np.arange(k)]
    return all_scores[top_k_idx], all_rows[top_k_idx]


def _compute_num_groups(vectors: DataFrame, components_per_group: int) -> int:
    weight = F.sum(F.greatest(F.array_size("vector"), F.lit(_MIN_WEIGHT)))
    return vectors.agg(F.ceil(weight / components_per_group)).first()[0] or 1


def _partition_and_replicate(
    vectors: DataFrame, group_col: str, n_groups: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash valid, deduplicated vectors into ``group_col`` and replicate across ``replica_col``."""
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_vector = F.when(F.forall("vector", lambda x: x.isNotNull()), F.col("vector"))
    return (
        typed.groupBy("vec_id")
        .agg(F.max(valid_vector))
        .toDF("vec_id", "vector")
        .dropna()
        .withColumn(group_col, F.pmod(F.hash("vec_id"), F.lit(n_groups)))
        .withColumn(replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))))
        .repartition(get_shuffle_partitions(vectors), "shard", "block")
    )


def _max_vector_length(vectors: pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py() or 0


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    has_value = np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix
