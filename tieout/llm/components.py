"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tieout.operators.joins import lookup_join
from tieout.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node in an edge list (two long columns) to the smallest node in its component.

    The output columns are ``node`` and ``root``. Large-star and small-star steps alternate until
    the graph is a star forest (Kiveris et al., SoCC 2014). Each step computes minimums by partial
    aggregation and joins them back, so a high-degree node's neighbours are never collected in one
    task. Each iteration is materialized.
    """
    oriented_df = materialize(_orient_edges(edges_df))
    while not _is_star_forest(oriented_df):
        oriented_df = materialize(_small_star(_large_star(oriented_df)))
    return oriented_df.union(oriented_df.select("root", "root").distinct())


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the components of ``src[i]`` and ``dst[i]`` in place, using task-local union-find.

    Before and after the call, ``labels[n]`` is the smallest index in the component containing n.
    """
    while (labels_differ := labels[src] != labels[dst]).any():
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = greatest(*edges_df.columns).alias("node"), least(
        *edges_df.columns
    ).alias("root")
    return edges_df.select(*endpoints).filter("node != root").distinct()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = lookup_join(edges_df, min_neighbours_df, ["root"])
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df), ["node"], "inner")
    src_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined_df.select(
        src_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (end, downward)")
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("n"), F.max("downward").alias("downward")
    )
    return degrees_df.filter("downward = 1 AND n > 1").count() == 0
