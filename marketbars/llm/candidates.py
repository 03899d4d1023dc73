"""Cluster similar items from hash buckets without enumerating all pairs in large buckets.

Each item is first compared with one central item, its hub. Matching items form the hub's cluster
(the ``family`` column). Members of a cluster need no pairwise comparison, whatever its size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.components import find_connected_components
from marketbars.operators.joins import join_lookup, with_group_aggregates
from marketbars.runtime import materialize


def find_shared_buckets(items: DataFrame) -> DataFrame:
    """Explode ``buckets`` to one row per ``id`` and bucket, keeping buckets with multiple items.

    An item's ``centrality`` is the total size of its shared buckets.
    """
    exploded = items.select("id", F.explode("buckets").alias("bucket"))
    shared = with_group_aggregates(
        exploded, ["bucket"], having="count > 1", count=F.count("*")
    )
    centrality = F.sum("count").over(Window.partitionBy("id")).alias("centrality")
    return materialize(shared.select("id", "bucket", centrality))


def pair_with_hubs(bucket_members: DataFrame) -> DataFrame:
    """Pair each ``id`` with its hub (``other``), the most frequent centre among its buckets."""
    centre = F.max(F.struct("centrality", "id"))
    by_item = with_group_aggregates(
        bucket_members, ["bucket"], centre=centre
    ).repartition("id")
    hub = F.max(F.struct("count", "centre"))["centre"]["id"].alias("other")
    return (
        by_item.groupBy("id", "centre")
        .count()
        .groupBy("id")
        .agg(hub)
        .filter("id != other")
    )


def with_cluster(items: DataFrame, hub_pairs: DataFrame) -> DataFrame:
    """Add the cluster id ``family``: the id of the item's matched hub, or its own id if none."""
    joined = items.join(hub_pairs, "id", "left")
    return joined.withColumn("family", F.coalesce("other", "id")).drop("other")


def find_multi_cluster_groups(
    df: DataFrame, key: str, **max_exprs: Column
) -> DataFrame:
    """Return rows whose ``key`` group spans multiple clusters, with group-level statistics.

    ``in_crowd`` flags rows in the group's largest cluster; ``n_crowd`` and ``n_rest`` count the
    rows inside and outside it. Each of ``max_exprs`` adds a column holding its group maximum.
    """
    max_aggs = (F.max(expr).alias(name) for name, expr in max_exprs.items())
    cluster_stats = df.groupBy(key, "family").agg(F.count("*").alias("n"), *max_aggs)
    group_stats = cluster_stats.groupBy(key).agg(
        F.max(F.struct("n", "family"))["family"].alias("crowd"),
        F.max("n").alias("n_crowd"),
        (F.sum("n") - F.max("n")).alias("n_rest"),
        *(F.max(name).alias(name) for name in max_exprs),
    )
    joined = join_lookup(df, group_stats.filter("n_rest > 0"), [key])
    return joined.withColumn("in_crowd", F.col("family") == F.col("crowd")).drop(
        "crowd"
    )


def with_components(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id reachable via ``pairs``; flag that item as ``kept``.

    Items are joined to components on ``original``, the smallest id among their exact duplicates.
    """
    edges = pairs.selectExpr("greatest(id, other) AS node", "least(id, other) AS root")
    roots = find_connected_components(edges, within=()).withColumnRenamed(
        "node", "original"
    )
    joined = join_lookup(items, roots, ["original"], "left")
    labelled = joined.withColumn("component_id", F.coalesce("root", "original")).drop(
        "root"
    )
    return labelled.withColumn("kept", F.col("id") == F.col("component_id"))
