"""K-means that fits many models at once: one per corpus and cluster count.

MLlib fits one model per job, and its result depends on the partitioning. Here each corpus is
hash-partitioned by document key into blocks of bounded size. Initialization reduces each block to
weighted centroids and then clusters those (Guha et al., 2003). Each iteration joins the models to
all blocks and aggregates cluster statistics; the first also selects the best initialization. Models
stay in a DataFrame throughout, so neither the size nor the number of corpora is limited, and the
same documents always produce the same clusters.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.errors import NotSettledError
from starsift.functions.arrays import prevent_inlining
from starsift.operators.joins import has_rows, is_small, join_lookup
from starsift.operators.ranking import deduplicate_by_order
from starsift.operators.skew import get_shuffle_partitions
from starsift.operators.vector_block import VectorBlock
from starsift.scratch import materialize, temporarily

BLOCK_SIZE = 8192
STARTS = 3
MAX_PASSES = 100

# A model has converged once updating its centroids to the cluster means would shift none by more
# than this distance and would reassign at most this fraction of the documents.
MAX_CENTROID_SHIFT = 0.02
MAX_REASSIGNED_FRACTION = 0.01

# Round centroids so that results do not depend on the order in which partial sums are merged.
_CENTROID_DECIMALS = 10
_MAX_BROADCAST_BYTES = 64 << 20

# A block is one row of about a megabyte, and Parquet is read thousands of rows at a time.
_BLOCKS_PER_FILE = 64
_BLOCKS_PER_MERGE = 256

# Block arrays are serialized to bytes so that each iteration copies them in bulk, not per element.
_BLOCK_ARRAYS = {"lengths": "<i4", "positions": "<i4", "weights": "<f8"}

_MODEL_KEY = ["corpus", "clusters"]


class _ModelState(NamedTuple):
    """Training state: the last evaluated centroids, their statistics, and the next centroids."""

    settled: bool
    centres: list[np.ndarray] | None = None
    documents: np.ndarray | None = None
    inertia: np.ndarray | None = None
    proposed: list[np.ndarray] | None = None

    COLUMNS = (
        "settled boolean, centres array<array<double>>, documents array<long>, "
        "inertia array<double>, proposed array<array<double>>"
    )


class _ClusterStats(NamedTuple):
    """Statistics from assigning documents to a model's proposed centroids.

    ``totals`` is a flat array of each cluster's document count, inertia and vector sum.
    ``moved`` is the number of reassigned documents, and ``spread`` is the total inertia.
    ``far_point`` is the vector farthest from its centroid.
    """

    totals: np.ndarray
    moved: int
    spread: float
    far_gap: float
    far_point: np.ndarray

    COLUMNS = "totals array<double>, moved long, spread double, far_gap double, far_point array<double>"


def fit_clusters(
    documents: DataFrame,
    key: Sequence[str],
    cluster_counts: Sequence[int],
    dimensions: int,
    seed: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Fit a k-means model for each corpus and cluster count.

    ``documents`` must be materialized, with ``corpus``, ``positions``, ``weights`` and a unique
    ``key``. Returns one row per ``corpus`` and requested number of ``clusters``, with the arrays
    ``centres``, ``documents`` and ``inertia``. No cluster is empty; a corpus with too few distinct
    vectors gets one cluster per distinct vector. Raises ``NotSettledError`` if a model has not
    converged after ``MAX_PASSES`` iterations.
    """
    if min(cluster_counts) < 1:
        raise ValueError("The number of clusters must be at least 1")
    block_counts = materialize(
        documents.groupBy("corpus").agg(
            F.ceil(F.count("*") / block_size).alias("blocks")
        )
    )
    num_corpora, max_blocks = block_counts.agg(
        F.count("*"), F.zeroifnull(F.max("blocks"))
    ).first()
    can_broadcast = num_corpora <= broadcast_limit(
        STARTS * sum(cluster_counts), dimensions
    )

    converged = []
    partitioned = _partition_into_blocks(documents, block_counts, key, seed)
    with temporarily(partitioned, _BLOCKS_PER_FILE) as blocks:
        initial_models = _initialize_models(
            blocks, max_blocks, cluster_counts, dimensions, seed
        )
        unconverged = materialize(initial_models)
        for _ in range(MAX_PASSES):
            models = materialize(
                _run_iteration(unconverged, blocks, dimensions, can_broadcast)
            )
            converged.append(
                models.where("settled").drop("start", "settled", "proposed")
            )
            if not has_rows(unconverged := models.where("NOT settled")):
                return reduce(DataFrame.unionByName, converged)
    raise NotSettledError(
        f"Some themes still moved after {MAX_PASSES} passes; try another seed"
    )


def with_nearest_centroid(
    documents: DataFrame, models: DataFrame, num_clusters: int, dimensions: int
) -> DataFrame:
    """Add each document's nearest ``cluster`` in its ``corpus`` and the centroid ``distance``.

    ``models`` has one row per corpus; both columns are null for a corpus without a model. Models
    are broadcast if they fit. Otherwise they are joined to the documents, which is much slower
    because every row then carries a copy of its centroids.
    """
    centroids = models.select("corpus", "centres")
    limit = broadcast_limit(num_clusters, dimensions)
    if is_small(centroids, limit):
        collected = centroids.toArrow()
        centroid_map = dict(
            zip(collected["corpus"].to_pylist(), collected["centres"].to_numpy())
        )
        # Avoid an array type: sending all-null arrays to Python takes time quadratic in batch size.
        df = documents.withColumn("centres", F.lit(None).cast("boolean"))
    else:
        centroid_map = {}
        df = join_lookup(documents, centroids, "corpus", "left", limit)
    broadcast_centroids = documents.sparkSession.sparkContext.broadcast(centroid_map)

    @F.arrow_udf("cluster int, distance double")
    def assign_clusters(
        corpus: pa.Array,
        joined_centroids: pa.Array,
        positions: pa.Array,
        weights: pa.Array,
    ) -> pa.Array:
        labels = np.full(len(corpus), -1, np.int32)
        sq_dists = np.zeros(len(corpus))
        corpus_names = corpus.to_pandas()
        for name, idx in corpus_names.groupby(corpus_names).indices.items():
            (model,) = joined_centroids.slice(idx[0], 1).to_numpy(zero_copy_only=False)
            if (model := broadcast_centroids.value.get(name, model)) is not None:
                arrays = _flatten_vectors(positions.take(idx), weights.take(idx))
                labels[idx], sq_dists[idx] = VectorBlock(*arrays, dimensions).nearest(
                    model
                )
        cols = [labels, np.sqrt(sq_dists)]
        return pa.StructArray.from_arrays(
            cols, ["cluster", "distance"], mask=pa.array(labels < 0)
        )

    # Spark cannot plan a Python UDF whose argument is an expression with nested lambdas.
    return (
        df.withColumn("weights", prevent_inlining(F.col("weights")))
        .withColumn(
            "_nearest", assign_clusters("corpus", "centres", "positions", "weights")
        )
        .select(*documents.columns, "_nearest.*")
    )


def broadcast_limit(centres: int, dimensions: int) -> int:
    """Return how many models can be broadcast, given the number of centroids per model."""
    return _MAX_BROADCAST_BYTES // (8 * centres * dimensions)


def _flatten_vectors(positions: pa.Array, weights: pa.Array) -> list[np.ndarray]:
    """Flatten sparse vectors into the lengths, positions and weights a ``VectorBlock`` expects."""
    arrays = (positions.value_lengths(), positions.flatten(), weights.flatten())
    return [arr.to_numpy() for arr in arrays]


def _partition_into_blocks(
    documents: DataFrame, block_counts: DataFrame, key: Sequence[str], seed: int
) -> DataFrame:
    def serialize(group: pa.Table) -> pa.Table:
        ordered = group.sort_by("lot")
        positions, weights = (
            ordered[name].combine_chunks() for name in ("positions", "weights")
        )
        fields = zip(_BLOCK_ARRAYS.items(), _flatten_vectors(positions, weights))
        serialized = {
            name: [arr.astype(dtype).tobytes()] for (name, dtype), arr in fields
        }
        return pa.table(group.select(["corpus", "block"])[:1].to_pydict() | serialized)

    key_hash = F.xxhash64(F.lit(seed), *key).alias("lot")
    return (
        join_lookup(
            documents.select("corpus", "positions", "weights", key_hash),
            block_counts,
            "corpus",
        )
        .withColumn("block", F.pmod("lot", "blocks"))
        .repartition(get_shuffle_partitions(documents), "block", "corpus")
        .groupBy("block", "corpus")
        .applyInArrow(
            serialize,
            "corpus string, block long, lengths binary, positions binary, weights binary",
        )
    )


def _deserialize_block(row, dimensions: int) -> VectorBlock:
    arrays = (
        np.frombuffer(getattr(row, name), dtype)
        for name, dtype in _BLOCK_ARRAYS.items()
    )
    return VectorBlock(*arrays, dimensions)


def _initialize_models(
    blocks: DataFrame,
    max_blocks: int,
    cluster_counts: Sequence[int],
    dimensions: int,
    seed: int,
) -> DataFrame:
    """Build ``STARTS`` sets of initial centroids per model, each using all of its blocks."""
    schema = "block long, sizes array<double>, proposed array<array<double>>"

    def summarize_block(block: VectorBlock, row) -> tuple:
        rng = np.random.default_rng([abs(seed), row.start, row.block])
        sizes, centroids = block.condense(row.clusters, rng)
        return row.block, sizes, list(centroids.round(_CENTROID_DECIMALS))

    def cluster_documents(row) -> tuple:
        return summarize_block(_deserialize_block(row, dimensions), row)

    def merge_centroids(row) -> tuple:
        return summarize_block(
            VectorBlock.of_dense(np.stack(row.proposed), row.sizes), row
        )

    init_runs = blocks.withColumn("clusters", F.explode(F.lit(list(cluster_counts))))
    init_runs = init_runs.withColumn("start", F.explode(F.lit(list(range(STARTS)))))
    summaries = _map_rows(init_runs, cluster_documents, schema)
    while max_blocks > 1:
        max_blocks = -(-max_blocks // _BLOCKS_PER_MERGE)
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("block", "sizes", "proposed"))
        )
        block_id = F.floor(F.col("block") / _BLOCKS_PER_MERGE).alias("block")
        grouped = summaries.groupBy(*_MODEL_KEY, "start", block_id).agg(
            sorted_parts.alias("parts")
        )
        flattened = {name: F.flatten(f"parts.{name}") for name in ("sizes", "proposed")}
        summaries = _map_rows(
            grouped.withColumns(flattened).drop("parts"), merge_centroids, schema
        )
    element_types = {
        "centres": "array<double>",
        "documents": "long",
        "inertia": "double",
    }
    null_cols = {
        name: F.lit(None).cast(f"array<{dtype}>")
        for name, dtype in element_types.items()
    }
    return summaries.drop("block", "sizes").withColumns(null_cols)


def _run_iteration(
    models: DataFrame, blocks: DataFrame, dimensions: int, can_broadcast: bool
) -> DataFrame:
    """Assign all documents to the proposed centroids and propose the cluster means next.

    Only the initialization with the lowest inertia is kept for each model.
    """
    if can_broadcast:
        models = F.broadcast(models)
        joined = blocks.join(models, "corpus")
    else:
        joined = join_lookup(blocks, models, "corpus", max_rows=0)
    stats = (
        _map_rows(
            joined, partial(_compute_cluster_stats, dimensions), _ClusterStats.COLUMNS
        )
        .groupBy(*_MODEL_KEY, "start")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(F.col("totals")))).alias(
                "totals"
            ),
            F.sum("moved").alias("moved"),
            # Decimal sums are order-independent, so equally good initializations tie exactly.
            F.sum(F.col("spread").cast("decimal(20, 6)")).alias("spread"),
            F.max(F.struct("far_gap", "far_point")).alias("farthest"),
        )
    )
    best = deduplicate_by_order(stats, _MODEL_KEY, ["spread", "start"])
    best = best.select(*_MODEL_KEY, "start", "totals", "moved", "farthest.*")
    return _map_rows(
        best.join(models, [*_MODEL_KEY, "start"]), _update_model, _ModelState.COLUMNS
    )


def _map_rows(
    rows: DataFrame, func: Callable[[tuple], tuple], schema: str
) -> DataFrame:
    """Map each row (a whole block or model) to its model key, ``start`` and ``func(row)``."""

    def map_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                (row.corpus, row.clusters, row.start, *func(row))
                for row in batch.itertuples()
            )

    return rows.mapInPandas(
        map_batches, f"corpus string, clusters int, start int, {schema}"
    )


def _compute_cluster_stats(dimensions: int, row) -> _ClusterStats:
    """Evaluate a model's proposed centroids on one block."""
    block = _deserialize_block(row, dimensions)
    labels, sq_dists = block.nearest(row.proposed)
    previous_labels = labels if row.centres is None else block.nearest(row.centres)[0]
    sizes, sums = block.totals(labels, len(row.proposed))
    totals = np.column_stack([sizes, np.bincount(labels, sq_dists, len(sizes)), sums])
    reassigned = np.count_nonzero(labels != previous_labels)
    return _ClusterStats(
        totals.ravel(),
        reassigned,
        sq_dists.sum(),
        sq_dists.max(),
        block.point(sq_dists.argmax()),
    )


def _update_model(row) -> _ModelState:
    """Compute a model's next state from the statistics aggregated over all its blocks."""
    totals = row.totals.reshape(len(row.proposed), -1)
    sizes = totals[:, 0].round().astype(np.int64)
    inertia = totals[:, 1]
    sums = totals[:, 2:]
    if _centroids_converged(row) and row.moved <= MAX_REASSIGNED_FRACTION * sizes.sum():
        return _ModelState(True, list(row.centres), row.documents, row.inertia)
    means = list((sums[sizes > 0] / sizes[sizes > 0, None]).round(_CENTROID_DECIMALS))
    # Reinitialize an empty cluster at the farthest vector.
    if len(means) < row.clusters and row.far_gap > 0:
        means.append(row.far_point)
    # Centroids equal to their cluster means cannot change, so no further iteration is needed.
    is_fixed_point = np.array_equal(means, list(row.proposed))
    return _ModelState(
        is_fixed_point, list(row.proposed), sizes, inertia, proposed=means
    )


def _centroids_converged(model) -> bool:
    """Check that the proposed centroids match the previous ones within ``MAX_CENTROID_SHIFT``."""
    return (
        model.centres is not None
        and len(model.centres) == len(model.proposed)
        and model.documents.all()
        and max(map(np.linalg.norm, model.centres - model.proposed))
        <= MAX_CENTROID_SHIFT
    )
