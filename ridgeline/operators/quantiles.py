"""Exact order statistics and quantiles without sorting everything in one task.

Equal values are counted first, so that a frequent value is one row.  The
distinct values are dealt over all tasks by range; the number of rows in each
range, one small row per task, tells which range holds a wanted rank and where
it lies there.  Only the few answers reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.session import written


def order_statistics(df: DataFrame, col: str, ranks: list[int]) -> dict[int, float]:
    """Values at 0-based ``ranks`` of the ascending non-null values of ``col``."""
    spark = df.sparkSession
    wanted = sorted({int(r) for r in ranks if r >= 0})
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    ranges = (values.groupBy("v").agg(F.count("*").alias("c")).repartitionByRange("v")
              .withColumn("part", F.spark_partition_id()))
    ranges = written(ranges, "value-ranges")
    places, start = [], 0
    for part, rows in sorted(ranges.groupBy("part").agg(F.sum("c")).collect()):
        places += [(part, r - start, r) for r in wanted if start <= r < start + rows]
        start += rows
    if not places:
        return {}
    places = F.broadcast(spark.createDataFrame(places, "part int, place bigint, rank bigint"))
    running = F.sum("c").over(Window.partitionBy("part").orderBy("v"))
    found = (ranges.join(places.select("part").distinct(), "part", "left_semi").withColumn("upto", running)
             .join(places, "part").filter("place < upto AND place >= upto - c"))
    return {r.rank: r.v for r in found.select("rank", "v").collect()}


def interpolated_quantiles(df: DataFrame, col: str, probs, n: int | None = None) -> dict[float, float | None]:
    """Quantiles by linear interpolation at position p (n - 1) of the sorted non-null values."""
    if n is None:
        n = df.filter(F.col(col).isNotNull() & ~F.isnan(F.col(col).cast("double"))).count()
    if n == 0:
        return {p: None for p in probs}
    ranks = []
    for p in probs:
        pos = p * (n - 1)
        ranks += [math.floor(pos), math.ceil(pos)]
    stats = order_statistics(df, col, ranks)
    out = {}
    for p in probs:
        pos = p * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        frac = pos - lo
        out[p] = stats[lo] + (stats[hi] - stats[lo]) * frac
    return out


def rank_threshold(df: DataFrame, col: str, share: float, n: int | None = None) -> float | None:
    """The value at 1-based rank ceil(share * n) of the ascending values (a contamination cut-off)."""
    if n is None:
        n = df.filter(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    r = max(1, math.ceil(share * n)) - 1
    return order_statistics(df, col, [r])[r]
