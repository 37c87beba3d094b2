"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every node starts labelled with its own id;
each round a node takes the least label among itself and its neighbours, then the label of
that label.  Labels only decrease and stay inside the component, and at the fixed point each
component carries its least node id.  Pointer jumping makes long chains converge in a
logarithmic number of rounds instead of one round per hop.  Each round's labels are
checkpointed to the shared checkpoint folder, which cuts the lineage of the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.session import shared_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: component = least node id of the node's component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` (either direction).
    """
    shared_root(nodes.sparkSession)
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.filter(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        via_edges = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label"
        )
        hop = labels.union(via_edges).groupBy("node").agg(F.min("label").alias("label"))
        jumped = hop.alias("h").join(hop.alias("t"), F.col("h.label") == F.col("t.node"), "left").select(
            F.col("h.node").alias("node"), F.least(F.col("h.label"), F.coalesce(F.col("t.label"), F.col("h.label"))).alias("label")
        ).checkpoint()
        changed = jumped.alias("n").join(labels.alias("o"), "node").filter(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
