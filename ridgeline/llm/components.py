"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import written


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links(a, b)``; the component is its smallest node.

    Each round gives a node the smallest label among its own and its
    neighbours' and then the label of that label, which halves long paths.
    """
    both = written(links.select(F.col("a").alias("node"), F.col("b").alias("other"))
                   .union(links.select("b", "a")).distinct(), "links")
    labels = written(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("lower"))
        step = written(lower.join(jump, "low", "left").select(
            "node", "old", F.least("low", F.coalesce("lower", "low")).alias("component")), "labels")
        labels = step.select("node", "component")
        if step.where("component != old").isEmpty():
            return labels
