"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases
the edge count, and the number of steps grows only logarithmically with the longest path.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.joins import join_lookup, with_group_aggregates
from marketbars.runtime import materialize


def find_connected_components(edges_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Each row of ``edges_df`` connects a ``node`` to a smaller ``root``; the ``within`` columns
    identify independent graphs. Root nodes have no output row of their own.
    """
    edges_df = materialize(edges_df.distinct())
    while not _is_star_forest(edges_df, within):
        edges_df = materialize(
            _small_star(materialize(_large_star(edges_df, within)), within)
        )
    return edges_df


def _large_star(edges_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours_df = (
        edges_df.groupBy(*within, "node")
        .agg(F.min("root"))
        .toDF(*within, "root", "smallest")
    )
    joined_df = join_lookup(edges_df, min_neighbours_df, [*within, "root"], "left")
    return joined_df.selectExpr(
        *within, "node", "coalesce(smallest, root) AS root"
    ).distinct()


def _small_star(edges_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined_df = with_group_aggregates(
        edges_df, [*within, "node"], smallest=F.min("root")
    )
    edge_columns = ("IF(root = smallest, node, root) AS node", "smallest AS root")
    return joined_df.selectExpr(*within, *edge_columns).distinct()


def _is_star_forest(edges_df: DataFrame, within: Sequence[str]) -> bool:
    """Check that every node that has a root appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        *within, "stack(2, node, true, root, false) AS (end, has_root)"
    )
    has_extra_edges = F.expr("bool_or(has_root) AND count(*) > 1 AS tangled")
    return (
        endpoints_df.groupBy(*within, "end")
        .agg(has_extra_edges)
        .filter("tangled")
        .isEmpty()
    )
