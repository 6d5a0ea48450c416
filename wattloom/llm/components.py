"""Distributed connected components of an edge table, without collecting edges or labels to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from wattloom.operators.joins import broadcast_if_small
from wattloom.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `other`), map each non-root `node` to its `root`, the smallest node in its component.

    Each iteration assigns every node its smallest neighbour as parent, shortcuts parent edges to the grandparent, and
    rewires all other edges to the parents of their endpoints (based on Liu and Tarjan, 2019). The table never grows,
    high-degree nodes appear only as aggregation or join keys, and a chain takes a logarithmic number of iterations.
    """
    edges = _orient_edges(edges)
    while True:
        parents = materialize(
            edges.groupBy("node").agg(
                F.min("other").alias("root"), F.max("other").alias("last")
            )
        )
        lookup = broadcast_if_small(parents).select("node", "root")
        other_lookup = lookup.toDF("other", "root_of_other")
        with_grandparents = parents.join(
            other_lookup, col("root") == col("other"), "left"
        )
        if not with_grandparents.filter(
            (col("root") != col("last")) | col("other").isNotNull()
        ).count():
            return parents.select("node", "root")
        rewired = edges.join(lookup, "node").join(other_lookup, "other", "left")
        is_parent_edge = col("other") == col("root")
        rewired = rewired.select(
            when(is_parent_edge, col("node")).otherwise(col("root")).alias("node"),
            coalesce("root_of_other", "other").alias("other"),
        )
        edges = materialize(_orient_edges(rewired))


def _orient_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("node") != col("other"))
    return non_loop_edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
