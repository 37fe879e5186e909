"""Connected components of a large graph with DataFrame joins.

Each round every node with an edge hooks to its smallest neighbour (or
itself), the hooks are followed to their roots by pointer jumping, and the
edges are contracted onto the roots.  A component's smallest node is never
hooked elsewhere, so when no edges are left every node is labelled with the
smallest id of its component.  Each round at least halves the nodes that
still have edges, so the number of rounds grows with the log of the graph
size, and every intermediate result is checkpointed to keep lineage short.

Aggregations are combined on the map side, so a hub node (an address shared
by very many accounts) costs one partial row per task; joins on a hub are
split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.session import durable


def _follow_to_roots(parent: DataFrame) -> DataFrame:
    """Pointer jumping: replace each parent by its parent until nothing changes."""
    parent = durable(parent)
    while True:
        up = parent.select(F.col("id").alias("pid"), F.col("parent").alias("grand"))
        jumped = durable(parent.join(up, parent["parent"] == up["pid"], "left")
                         .select("id", F.coalesce("grand", "parent").alias("parent")))
        changed = (jumped.join(parent.withColumnRenamed("parent", "before"), "id")
                   .where(F.col("parent") != F.col("before")).limit(1).count())
        parent = jumped
        if changed == 0:
            return parent


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) where component is the smallest id of the node's component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst`` and is
    treated as undirected.  Isolated nodes are their own component.
    """
    labels = durable(nodes.select("id").distinct().withColumn("label", F.col("id")))
    links = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    links = durable(links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    while links.limit(1).count() > 0:
        hooks = (links.groupBy("src").agg(F.min("dst").alias("m"))
                 .select(F.col("src").alias("id"), F.least("src", "m").alias("parent")))
        roots = _follow_to_roots(hooks)
        root_of = roots.select(F.col("id").alias("label"), F.col("parent").alias("root"))
        labels = durable(labels.join(root_of, "label", "left")
                         .select("id", F.coalesce("root", "label").alias("label")))
        src_root = roots.select(F.col("id").alias("src"), F.col("parent").alias("rs"))
        dst_root = roots.select(F.col("id").alias("dst"), F.col("parent").alias("rd"))
        links = durable(links.join(src_root, "src", "left").join(dst_root, "dst", "left")
                        .select(F.coalesce("rs", "src").alias("src"), F.coalesce("rd", "dst").alias("dst"))
                        .where(F.col("src") != F.col("dst")).distinct())
    return labels.select("id", F.col("label").alias("component"))
