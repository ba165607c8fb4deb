"""Connected components by star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamline.sources.scratch import materialize


def find_connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Given edges between nodes ``a`` and ``b``, map each ``node`` to ``root``, the minimum node in its component.

    Root nodes have no output row. The iteration count is logarithmic in component size rather than proportional
    to path length, and no step collects a node's adjacency list.
    """
    directed_edges = undirected_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = materialize(
        directed_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame, key_name: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(key_name)).agg(
        F.min("root").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    with_min_neighbour = edges.join(_min_neighbours(edges, "root"), "root", "left")
    return with_min_neighbour.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    with_min_neighbour = edges.join(_min_neighbours(edges, "node"), "node")
    return with_min_neighbour.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("n"), F.bool_or(F.col("role") == "node").alias("points")
    )
    return degrees.filter(F.col("points") & (F.col("n") > 1)).isEmpty()
