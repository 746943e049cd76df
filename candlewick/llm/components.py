"""Connected components: a distributed algorithm, and an in-memory one for use within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from candlewick.llm.tables import materialize_to_scratch, with_group_aggregates


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with the smallest node in its component as its `root`.

    `edges` has two columns of node ids. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star. The edge count never grows, a chain converges in
    logarithmically many iterations, and no step collects a node's neighbours in a single task.
    """
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "root"
    )
    edges = materialize_to_scratch(
        edges.select(*endpoints).filter("node != root").distinct(), "links"
    )
    while not _is_star_forest(edges):
        edges = materialize_to_scratch(
            _small_star(materialize_to_scratch(_large_star(edges), "links")), "links"
        )
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct(col("node").alias("centre"), col("root").alias("other"))
    reverse = struct(col("root").alias("centre"), col("node").alias("other"))
    return edges.select(inline(array(forward, reverse)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour = F.min("other").alias("least")
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), "centre", min_neighbour, spread_by="other"
    )
    larger_neighbours = neighbours.filter("other > centre")
    return larger_neighbours.select(
        col("other").alias("node"), least("centre", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    neighbours = with_group_aggregates(
        edges, "node", F.min("root").alias("least"), spread_by="root"
    )
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return neighbours.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    aggregates = F.min("other").alias("least"), count("*").alias("n")
    node_stats = _symmetrize_edges(edges).groupBy("centre").agg(*aggregates)
    return node_stats.filter("least < centre AND n > 1").count() == 0


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge new edges into `roots` and return the smallest node in each node's component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
