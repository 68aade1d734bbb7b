"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of edges never
grows, and even a long chain needs only a logarithmic number of iterations in practice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    least,
    posexplode,
    when,
)

from foliolake.operators.distribution import skew_safe_join
from foliolake.sources.scratch import materialize


def with_connected_component(
    nodes: DataFrame, id_col: str, edges: DataFrame, component_col: str
) -> DataFrame:
    """Add ``component_col``, the minimum node ID in each component of the two-column ``edges``."""
    roots = _contract_to_stars(edges.toDF("a", "b")).toDF(id_col, component_col)
    return skew_safe_join(nodes, roots, [id_col], "left").withColumn(
        component_col, coalesce(component_col, id_col)
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire the graph until each ``high`` node has one edge, to its component's minimum node."""
    oriented_edges = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = materialize(oriented_edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .toDF("low", "smallest")
    )
    joined = skew_safe_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = skew_safe_join(edges, min_neighbours, ["high"])
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        expr("max(is_high) = 1 AND count(*) > 1 AS is_unsettled")
    )
    return nodes.filter("is_unsettled").isEmpty()
