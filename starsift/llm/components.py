"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.joins import has_rows, join_lookup
from starsift.scratch import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edge_list`` has two integer columns. Each step aggregates minima and joins them back, so
    adjacency lists are never collected. The number of steps is logarithmic in the component size.
    """
    pairs = edge_list.toDF("a", "b").where("a != b")
    edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = materialize(edges.distinct())
    while has_rows(_find_unconverged_nodes(edges)):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("node", F.col("root").alias("other"))
    reverse = F.struct(F.col("root").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(forward, reverse)))


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Find nodes of degree > 1 with a smaller neighbour. If none, every component is a star."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_stats = by_node.agg(
        F.min("other").alias("least"), F.count("*").alias("neighbours")
    )
    return node_stats.where("least < node AND neighbours > 1")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = join_lookup(edges, min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_lookup(edges, min_neighbours, "node")
    return joined.select(child.alias("node"), F.col("least").alias("root")).distinct()
