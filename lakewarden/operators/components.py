"""Connected components, and clusters of events linked through shared indicator values.

Nodes that share a hub, such as events that carry the same indicator value, are
joined to the least node of that hub instead of to each other, so a popular hub
adds one edge per node and not one per pair.

Components come from alternating two steps that both point nodes to smaller
ones: each node's larger neighbours move to its least neighbour, then each
node's smaller neighbours do.  Distances shrink by a factor per round, so the
number of rounds follows the logarithm of the longest chain.  Each round's edges
are written as a table in the run's folder under ``spark.checkpoint.dir``: plans
stay short and a lost executor costs at most one round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.session import new_run_folder, remove_own_folder


def hub_edges(members: DataFrame, node: str, hub: Sequence[str]) -> DataFrame:
    """(hi, lo) edges from every node of a hub to the hub's least node; rows with a NULL are left out."""
    members = members.select(F.col(node).alias("hi"), *hub).dropna()
    least = members.groupBy(*hub).agg(F.min("hi").alias("lo"), F.max("hi").alias("most")).where("lo < most").drop("most")
    return members.join(least, list(hub)).where("hi > lo").select("hi", "lo").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (hi, lo); root is the component's least node."""
    spark = edges.sparkSession
    folder, turn, before = new_run_folder(spark, "components"), 0, None
    edges.where("hi <> lo").select(F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo")).distinct().write.parquet(
        f"{folder}/round-0"
    )
    while True:
        stored = spark.read.parquet(f"{folder}/round-{turn}")
        state = stored.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before:
            break
        before = state
        least = (
            stored.select("hi", "lo").unionByName(stored.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
            .groupBy(F.col("hi").alias("via")).agg(F.least(F.min("lo"), F.col("via")).alias("root"))
        )
        up = stored.join(least, stored["lo"] == least["via"]).select("hi", F.col("root").alias("lo")).distinct()
        roots = up.groupBy("hi").agg(F.min("lo").alias("root"))
        down = up.join(roots, "hi").where("lo > root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        down.unionByName(roots.select("hi", F.col("root").alias("lo"))).distinct().write.parquet(f"{folder}/round-{turn + 1}")
        if turn:
            remove_own_folder(spark, f"{folder}/round-{turn - 1}")
        turn += 1
    found = stored.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    return found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())


def event_clusters(events: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per event id: cluster_id (least event id in its component) and cluster_size."""
    roots = connected_components(hub_edges(edges, "id", ["type", "value"]))
    labels = events.select("id").where("id IS NOT NULL").distinct().join(roots, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("event_id"), F.coalesce("root", "id").alias("cluster_id")
    )
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("event_id", "cluster_id", "cluster_size")
