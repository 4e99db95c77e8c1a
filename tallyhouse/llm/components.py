"""Connected components of a graph stored as an edge list DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.rows import stored


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``pairs_df`` has two node columns. Large-star and small-star steps (Kiveris et al. 2014)
    alternate until only stars remain, which takes a number of iterations logarithmic in component
    size. Each step is an aggregation and a join, so no task collects a node's adjacency list.
    """
    node_cols = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    edges_df = stored(edges_df.filter("node > root"))
    while not _is_star_forest(edges_df):
        edges_df = stored(_small_star(stored(_large_star(edges_df))))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = edges_df.join(min_neighbours_df, "root", "left")
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges_df.join(_find_min_neighbours(edges_df), "node")
    return joined_df.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    # Rebalance because AQE cannot split a skewed join that reuses an aggregation's partitioning.
    return edges_df.groupBy("node").agg(F.min("root").alias("least")).hint("rebalance")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "root")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return not degrees_df.filter("side = 0 AND degree > 1").count()
