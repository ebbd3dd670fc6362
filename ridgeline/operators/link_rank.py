"""Importance of the nodes of a link graph: the share of steps that an endless random reader spends on each.

The reader follows a link of the current node with probability ``follow`` and
otherwise opens any node.  The shares are proportional to the number of visits
that one reader starting at every node makes before the first jump, so they are
summed step by step: visits after 0, 1, 2, ... links.  Nodes without links need
no treatment of their own in this form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import checkpointed

#: Steps planned as one job, between two checkpoints.
STEPS = 8


def _step(visits: DataFrame, targets: DataFrame, follow: float) -> DataFrame:
    """Follow one more link.  Each node also sends itself what it has gathered, so one grouping does it all."""
    out = F.coalesce("out", F.array().cast(targets.schema["out"].dataType))
    sent = F.transform(out, lambda node: F.struct(
        node.alias("node"), (F.lit(follow) * F.col("last") / F.size("out")).alias("last"),
        F.lit(0.0).alias("before"), F.lit(0.0).alias("total")))
    kept = F.array(F.struct("node", F.lit(0.0).alias("last"), F.col("last").alias("before"), "total"))
    moved = visits.join(targets, "node", "left").select(F.inline(F.concat(kept, sent)))
    return moved.groupBy("node").agg(F.sum("last").alias("last"), F.sum("before").alias("before"),
                                     (F.sum("total") + F.sum("last")).alias("total"))


def link_importance(nodes: DataFrame, links: DataFrame, follow: float = 0.85, tolerance: float = 2e-5) -> DataFrame:
    """Per node of ``nodes`` (node): ``links_in`` and ``score``; scores sum to 1.

    ``links`` (src, dst) count once each; links to itself or with an end outside
    ``nodes`` don't count.  No score is off by more than ``tolerance`` of itself:
    if no node got more than r times the visits of the step before, no later step
    gives it more either, so the steps left out add at most r / (1 - r) times the last one.
    A row holds the links of one node, never those to one.
    """
    nodes = checkpointed(nodes.select("node").where("node IS NOT NULL").distinct())
    links = links.where("src != dst").select("src", "dst").distinct()
    for end in ("src", "dst"):
        links = links.join(nodes.select(F.col("node").alias(end)), end, "left_semi")
    links = checkpointed(links)
    targets = checkpointed(links.groupBy(F.col("src").alias("node")).agg(F.collect_list("dst").alias("out")))
    visits = nodes.select("node", F.lit(1.0).alias("last"), F.lit(0.0).alias("before"), F.lit(1.0).alias("total"))
    while True:
        for _ in range(STEPS):
            visits = _step(visits, targets, follow)
        visits = checkpointed(visits)
        growth, share, total = visits.agg(
            F.max(F.when(F.col("before") > 0, F.col("last") / F.col("before"))), F.max(F.col("last") / F.col("total")), F.sum("total")).first()
        if not share or (growth < 1 and share * growth / (1 - growth) <= tolerance / 2):
            break
    found = links.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("links_in"))
    return visits.join(found, "node", "left").select(
        "node", F.coalesce("links_in", F.lit(0).cast("long")).alias("links_in"), (F.col("total") / F.lit(total)).alias("score"))
