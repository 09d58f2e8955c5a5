"""Distributed connected components for graphs that are too large for one machine.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). It never increases the edge count and converges in a few iterations.
"""

from __future__ import annotations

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

from stayline.llm.frames import stored, with_group_aggregates


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` to `component`, the smallest node in its component, omitting self-mappings.

    `pairs_df` is a two-column edge list. Iterates until convergence.
    """
    src, dst = pairs_df.columns
    oriented_df = pairs_df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("neighbour")
    )
    edges_df = stored(
        oriented_df.where(col("node") != col("neighbour")).distinct(), "edges"
    )
    while not _is_star_forest(edges_df):
        edges_df = stored(_small_star(_large_star(edges_df)), "edges")
    return edges_df.toDF("node", "component")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return edges_df.select(inline(array(struct("node", "neighbour"), reversed_edge)))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    min_node = F.min(least("node", "neighbour")).alias("smallest")
    return with_group_aggregates(edges_df, ["node"], ["neighbour"], min_node)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df)).where(
        col("neighbour") > col("node")
    )
    return larger_neighbours_df.select(
        col("neighbour").alias("node"), col("smallest").alias("neighbour")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    src = when(col("neighbour") == col("smallest"), col("node")).otherwise(
        col("neighbour")
    )
    return (
        _with_min_neighbour(edges_df)
        .select(src.alias("node"), col("smallest").alias("neighbour"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return (
        nodes_df.where((col("degree") > 1) & (col("smallest") < col("node"))).count()
        == 0
    )
