"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node min aggregation and a join, so a skewed node with millions of edges is
partially aggregated before the shuffle and split in the join. The number of steps is logarithmic
in the path length.
"""

import numpy as np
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

from patronage.llm.execution import checkpoint
from patronage.operators.keys import join_null_safe


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to the minimum id in its component.

    That minimum id is the ``component_id`` and has no row of its own.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("parent")
    )
    edges = checkpoint(edges.filter(col("node") != col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.toDF("doc_id", "component_id")


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Compute in memory the minimum reachable node for each node in ``range(num_nodes)``."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
    return roots


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_null_safe(edges, grandparents, ["parent"], "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = join_null_safe(edges, _min_parents(edges), ["node"], "inner")
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("uses")
    )
    return degrees.filter("is_child = 1 AND uses > 1").count() == 0
