"""Connected components of customers linked through shared hubs (addresses, devices).

The graph is kept bipartite: customers on one side, hubs (an address on a
day, a device) on the other, one edge per (customer, hub) use. Linking
customers pairwise would emit every pair within a hub; the bipartite form
keeps the edge count equal to the number of distinct uses.

Components are found by minimum-label propagation: every customer starts
with its own label; each round, a hub takes the smallest label among its
customers, each customer the smallest label among its hubs, and then the
label of its label (pointer jumping, which shortens long chains
geometrically). The loop stops when no label changes. Each round's labels are checkpointed
to the session's checkpoint folder, so the lineage stays short and a lost
executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesentry.session import checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """Label every node of a bipartite ``(node, hub)`` edge list with its component.

    The label is the smallest node name in the component (code-point order).
    Returns ``(node, label)``. The loop runs until the labels are stable.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.select("node", "hub").distinct().checkpoint()
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        hub_label = edges.join(labels, "node").groupBy("hub").agg(F.min("label").alias("hub_label"))
        offered = edges.join(hub_label, "hub").groupBy("node").agg(F.min("hub_label").alias("offered"))
        stepped = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offered", "label")).alias("label"), F.col("label").alias("previous")
        )
        # Pointer jumping: a node also takes its label's own label, so long
        # chains shrink geometrically instead of by one hop per round.
        ahead = stepped.select(F.col("node").alias("label"), F.col("label").alias("ahead"))
        updated = (
            stepped.join(ahead, "label", "left")
            .select("node", F.least("label", F.coalesce("ahead", "label")).alias("label"), "previous")
            .checkpoint()
        )
        changed = updated.filter(F.col("label") != F.col("previous")).limit(1).count()
        labels = updated.select("node", "label")
        if changed == 0:
            return labels


def groups(edges: DataFrame) -> DataFrame:
    """Components with at least two nodes: ``(node, group_id, group_size)``."""
    labels = components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        labels.join(sizes.filter(F.col("group_size") >= 2), "label")
        .select("node", F.col("label").alias("group_id"), "group_size")
    )
