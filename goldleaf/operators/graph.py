"""Connected components of an id graph, computed with DataFrame joins.

Minimum-label propagation with pointer jumping: every node starts with its
own id as label; each round a node takes the smallest label among itself and
its neighbours, then jumps to its label's label. Labels only decrease, and
when no label changes every component carries its smallest id. Each round's
labels are checkpointed to the session's shared folder, which keeps the
lineage (and a recomputation after a lost executor) one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.operators.joins import lookup
from goldleaf.session import shared_folder


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every node; ``component`` is the smallest node id in its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (both
    node ids, undirected).
    """
    shared_folder(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.filter(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        # Smallest label among each node's neighbours.
        offers = lookup(both, labels.select(F.col("node").alias("__n"), F.col("label").alias("__l")), F.col("src"), F.col("__n"), how="inner")
        best = offers.groupBy(F.col("dst").alias("node")).agg(F.min("__l").alias("offer"))
        stepped = labels.join(best, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label")
        )
        # Pointer jumping: take the label's own label.
        jumped = lookup(
            stepped, stepped.select(F.col("node").alias("__j"), F.col("label").alias("__jl")), F.col("label"), F.col("__j")
        ).select("node", F.least(F.col("label"), F.coalesce(F.col("__jl"), F.col("label"))).alias("label"))
        jumped = jumped.checkpoint()
        settled = (
            jumped.join(labels.withColumnRenamed("label", "__old"), "node")
            .filter(F.col("label") != F.col("__old"))
            .isEmpty()
        )
        labels = jumped
        if settled:
            return labels.withColumnRenamed("label", "component")
