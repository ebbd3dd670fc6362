"""The smallest label of every connected group of nodes, in few rounds also along lengthy chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import checkpointed


def smallest_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per node (node, label) the smallest label that edges (node, other) lead to; labels are unique.

    ``edges`` hold both directions.  In a round every group of nodes that
    share a label takes the smallest one next to any of them, and then the
    label that this label's own node has by now, so groups grow by a factor, not by one link.
    """
    found = checkpointed(nodes.select("node", F.struct("label", "node").alias("best")))
    edges = checkpointed(edges.select("node", "other"))
    while True:
        beside = (edges.join(found.select(F.col("node").alias("other"), F.col("best").alias("near")), "other")
                  .groupBy("node").agg(F.min("near").alias("near")))
        offers = (found.join(beside, "node").groupBy(F.col("best.node").alias("root")).agg(F.min("near").alias("offer"))
                  .where("offer.node != root"))
        joined = checkpointed(found.join(offers, F.col("best.node") == F.col("root"), "left")
                              .select("node", F.least("best", "offer").alias("best"), F.col("best").alias("old")))
        owner = joined.select(F.col("node").alias("root"), F.col("best").alias("further"))
        joined = checkpointed(joined.join(owner, F.col("best.node") == F.col("root"))
                              .select("node", F.least("best", "further").alias("best"), (F.least("best", "further") != F.col("old")).alias("changed")))
        found = joined.select("node", "best")
        if joined.where("changed").isEmpty():
            return found.select("node", F.col("best.label").alias("label"))
