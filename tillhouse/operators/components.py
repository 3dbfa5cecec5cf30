"""Connected components for graphs of any diameter.

This follows the connect, shortcut and alter scheme of Liu and Tarjan, "Simple Concurrent Labeling
Algorithms for Connected Components" (2019). Paths shorten geometrically with each iteration, and
the number of edges never grows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Dimension, join_dimension
from tillhouse.storage.scratch import checkpoint, scratch_table


def build_edges_by_shared_columns(
    df: DataFrame, node_col: str, shared_cols: Sequence[str]
) -> DataFrame:
    """Build (``high``, ``low``) edges connecting all nodes with equal values in ``shared_cols``.

    Each node connects to its group's minimum node, so n nodes produce n - 1 edges rather than n^2.
    """
    df = checkpoint(df.select(node_col, *shared_cols).distinct())
    groups_df = df.groupBy(*shared_cols).agg(
        F.min(node_col).alias("low"), F.count("*").alias("nodes")
    )
    min_nodes_df = groups_df.where("nodes > 1").drop("nodes")
    edges_df = join_dimension(df, min_nodes_df, shared_cols, "inner").select(
        F.col(node_col).alias("high"), "low"
    )
    return edges_df.where("high > low")


def with_connected_components(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame
) -> DataFrame:
    """Add each node's ``component``, labelled by its minimum node, and the ``component_size``."""
    stars_df = _contract_to_stars(edges_df)
    labelled_df = nodes_df.join(
        stars_df.withColumnRenamed("high", node_col), node_col, "left"
    )
    labelled_df = labelled_df.withColumn("component", F.coalesce("low", node_col)).drop(
        "low"
    )
    members_df = stars_df.select(F.col("low").alias("component"))
    sizes_df = members_df.groupBy("component").agg(
        (F.count("*") + 1).alias("component_size")
    )
    return join_dimension(
        labelled_df, sizes_df, ["component"], keys_from=members_df
    ).fillna({"component_size": 1})


def _contract_to_stars(edges_df: DataFrame) -> DataFrame:
    """Rewire edges until each non-root node has a single edge, to its component's minimum node.

    A node's parent is its minimum neighbour. Each iteration redirects a node's parent edge to its
    grandparent, and moves every other edge to the parents of its two endpoints.
    """
    edges_df = checkpoint(edges_df.distinct())
    while True:
        parents = Dimension.of(
            edges_df.groupBy("high").agg(F.min("low").alias("parent"))
        )
        endpoints_df = parents.renamed("high", "high_parent").attach_to(
            edges_df, ["high"]
        )
        endpoints_df = parents.renamed("low", "low_parent").attach_to(
            endpoints_df, ["low"], keys_from=edges_df
        )

        is_parent_edge = F.col("low") == F.col("high_parent")
        src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent"))
        dst = F.coalesce("low_parent", "low")
        edge_cols = (F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        has_moved = F.bool_or(~is_parent_edge | F.col("low_parent").isNotNull()).alias(
            "moved"
        )
        rewired_df = scratch_table(endpoints_df.groupBy(*edge_cols).agg(has_moved))

        edges_df = rewired_df.where("high > low").drop("moved")
        if rewired_df.where("moved").isEmpty():
            return edges_df
