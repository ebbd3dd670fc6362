"""Exact cluster quality and density clustering for 0/1 response vectors.

Vectors are bit masks over a fixed number of positions, so the distance of two
points is the root of the number of positions in which their masks differ.
Silhouettes need each point's distances to all others.  Points with equal masks
share them: each distinct mask is held once against all distinct masks, block
by block, and distances are summed by cluster as they arise.  Memory stays the
same for any number of points; the time grows with the square of the number of
distinct masks, whatever the number of points or of positions that they have.

Density clustering links customers whose masks differ in at most r = eps^2
positions; neighbour masks are generated by flipping up to r bits and joined
to the existing masks, again without a pairwise product.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.operators.connected import smallest_labels
from ridgeline.session import checkpointed, ship_package, written


def mask_column(positions: F.Column) -> F.Column:
    """Bit mask (bit i-1 for position i) of an array of 1-based positions."""
    return F.aggregate(positions, F.lit(0).cast("bigint"), lambda acc, p: acc.bitwiseOR(_bit(p - 1)))


def _bit(i: F.Column) -> F.Column:
    """2^i as a bigint for a column i (0 <= i < 53)."""
    return F.pow(F.lit(2.0), i).cast("bigint")


def _unpacked(vectors: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Masks of a block; and for each group that a mask has points in: the mask's place, the group and its points there."""
    masks, groups = vectors.values.field("mask"), vectors.values.field("groups")
    found = groups.flatten()
    place = np.repeat(np.arange(len(masks)), groups.value_lengths().to_numpy())
    return (masks.to_numpy().astype(np.uint64), place, found.field("group").to_numpy(), found.field("points").to_numpy().astype(float))


def _judge(sizes: np.ndarray, first_groups: list[int], width: int, step: int = 128):
    """Silhouettes of one block of masks after the other, each followed by all blocks that it is held against.

    Groups are numbered through all clusterings; ``first_groups`` has where each clustering begins.
    """
    kind = np.uint32 if width <= 32 else np.uint64
    bounds = list(zip(first_groups, [*first_groups[1:], len(sizes)]))

    def finished(block, sums):
        masks, place, group, _ = block
        out = np.zeros(len(group))
        for low, high in bounds:
            of = np.flatnonzero((group >= low) & (group < high) & (sizes[group] > 1))
            if high - low < 2 or not len(of):
                continue
            own = sums[place[of], group[of]] / (sizes[group[of]] - 1)
            others = sums[place[of], low:high] / sizes[low:high]
            others[np.arange(len(of)), group[of] - low] = np.inf
            nearest = others.min(axis=1)
            larger = np.maximum(own, nearest)
            out[of] = np.divide(nearest - own, larger, out=np.zeros(len(of)), where=larger > 0)
        return pa.RecordBatch.from_arrays([pa.array(masks[place].astype(np.int64)), pa.array(group), pa.array(out)], ["mask", "group", "silhouette"])

    def run(batches):
        block = sums = None
        for batch in batches:
            for other, vectors in zip(batch.column("other").to_pylist(), batch.column("vectors")):
                masks, place, group, points = unpacked = _unpacked(vectors)
                if other < 0:
                    if block:
                        yield finished(block, sums)
                    block, sums = unpacked, np.zeros((len(masks), len(sizes)))
                    continue
                for start in range(0, len(masks), step):
                    part = (place >= start) & (place < start + step)
                    present, column = np.unique(group[part], return_inverse=True)
                    weights = np.zeros((len(masks[start:start + step]), len(present)))
                    weights[place[part] - start, column] = points[part]
                    differing = np.bitwise_count(block[0].astype(kind)[:, None] ^ masks[None, start:start + step].astype(kind))
                    sums[:, present] += np.sqrt(differing, dtype=float) @ weights
        if block:
            yield finished(block, sums)

    return run


def silhouettes(points: DataFrame, id_col: str, pos_col: str, label_col: str, width: int,
                within: tuple[str, ...] = ()) -> DataFrame:
    """Silhouette of every point: its mean distance to its own cluster against the nearest other cluster.

    Points that differ in the columns ``within`` belong to separate clusterings; all of them share one pass.
    """
    spark, within = points.sparkSession, list(within)
    ship_package(spark)
    rows = points.filter(F.col(label_col).isNotNull()).select(*within, id_col, label_col, mask_column(F.col(pos_col)).alias("mask"))
    clustering = F.struct(*within) if within else F.lit(0)
    groups = written(rows.groupBy(*within, label_col).agg(F.count("*").alias("size")).select(
        "*", (F.row_number().over(Window.orderBy(*within, label_col)) - 1).alias("group"),
        F.dense_rank().over(Window.orderBy(clustering)).alias("clustering")), "groups")
    numbered = rows.join(groups.drop("size", "clustering"), [*within, label_col])
    known = groups.orderBy("group").select("size", "clustering").toPandas()
    first_groups = np.flatnonzero(~known["clustering"].duplicated()).tolist()

    vectors = written(numbered.groupBy("mask", "group").agg(F.count("*").alias("points"))
                      .groupBy("mask").agg(F.collect_list(F.struct("group", "points")).alias("groups")), "vectors")
    n = vectors.count()
    blocks = max(1, n // 4096, n * len(known) // (1 << 23), min(64, n // 256))

    def dealt(count: int, name: str) -> DataFrame:
        return vectors.groupBy(F.pmod(F.xxhash64("mask"), F.lit(count)).alias(name)).agg(F.collect_list(F.struct("mask", "groups")).alias("vectors"))

    against = dealt(max(1, n // 8192), "other").crossJoin(spark.range(blocks).withColumnRenamed("id", "block"))
    pairs = dealt(blocks, "block").withColumn("other", F.lit(-1).cast("long")).unionByName(against)
    judged = (pairs.repartition(blocks, "block").sortWithinPartitions("block", "other").select("other", "vectors")
              .mapInArrow(_judge(known["size"].to_numpy(dtype=float), first_groups, width), "mask long, group int, silhouette double"))
    return numbered.join(judged, ["mask", "group"]).select(*within, id_col, label_col, "silhouette")


def flip_masks(width: int, radius: int) -> list[int]:
    out = [0]
    for r in range(1, radius + 1):
        for bits in itertools.combinations(range(width), r):
            out.append(sum(1 << b for b in bits))
    return out


def density_clusters(points: DataFrame, id_col: str, mask_col: str, eps: float, min_points: int,
                     width: int) -> DataFrame:
    """DBSCAN on bit masks: neighbours within Euclidean eps (Hamming eps^2), itself included.

    Returns (id, cluster, is_core); clusters are labelled by their smallest id,
    border points join the adjacent cluster with the smallest label, noise is null.
    """
    radius = int(math.floor(eps * eps + 1e-9))
    pats = points.groupBy(F.col(mask_col).alias("m")).agg(F.count("*").alias("cnt"),
                                                          F.min(id_col).alias("first_id"))
    pats = checkpointed(pats)
    flip_list = F.array(*[F.lit(int(f)).cast("bigint") for f in flip_masks(width, radius)])
    near = pats.select("m", F.explode(flip_list).alias("flip")).select(
        "m", F.col("m").bitwiseXOR(F.col("flip")).alias("q"))
    edges = near.join(pats.select(F.col("m").alias("q"), F.col("cnt").alias("qcnt")), "q")
    counts = edges.groupBy("m").agg(F.sum("qcnt").alias("neighbours"))
    core = counts.filter(F.col("neighbours") >= min_points).select("m")
    core = checkpointed(core)
    core_edges = (edges.join(core, "m", "left_semi")
                  .join(core.select(F.col("m").alias("q")), "q", "left_semi").select("m", "q"))
    labels = smallest_labels(core.join(pats, "m").select(F.col("m").alias("node"), F.col("first_id").alias("label")),
                             core_edges.select(F.col("m").alias("node"), F.col("q").alias("other"))).withColumnRenamed("node", "m")
    border = (edges.join(core, "m", "left_anti").join(labels.select(F.col("m").alias("q"), "label"), "q")
              .groupBy("m").agg(F.min("label").alias("label")))
    pat_labels = (labels.withColumn("is_core", F.lit(True))
                  .unionByName(border.withColumn("is_core", F.lit(False))))
    return (points.select(id_col, F.col(mask_col).alias("m")).join(pat_labels, "m", "left")
            .select(id_col, F.col("label").alias("cluster"), F.coalesce("is_core", F.lit(False)).alias("is_core")))
