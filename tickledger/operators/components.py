"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of edges never grows, and the number of iterations is logarithmic in the length
of the longest path.

Wherever an aggregate is joined back, a rebalance hint separates it from the join. This lets
adaptive query execution split a high-degree node or a giant component across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tickledger.workspace import checkpoint


def with_connected_components(
    nodes: DataFrame, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add each node's component ID (the minimum node ID) as `output_col`, plus `group_size`.

    `nodes` has one node ID column and `edges` has two. An isolated node is its own component.
    """
    (node_col,) = nodes.columns
    roots = find_component_roots(edges)
    sizes = roots.groupBy(col("root").alias(output_col)).agg(
        (count("*") + 1).alias("group_size")
    )
    labelled = nodes.join(roots, col(node_col) == col("member"), "left").select(
        node_col, coalesce("root", node_col).alias(output_col)
    )
    with_sizes = labelled.join(sizes.hint("rebalance"), output_col, "left").fillna(
        1, ["group_size"]
    )
    return with_sizes.select(node_col, output_col, "group_size")


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `member` to its `root`, the minimum node in its component."""
    node_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = checkpoint(edges.where(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("member"), col("low").alias("root"))


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    """Return the minimum neighbour of each node that has a smaller neighbour."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    return min_neighbours.withColumnRenamed("node", node_col).hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.sum("is_high").alias("down")
    )
    return degrees.where((col("down") > 0) & (col("edges") > 1)).isEmpty()
