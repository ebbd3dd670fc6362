"""Outlier detectors over numeric columns: sigma rule, isolation forest,
cluster-based local outlier factor and distance from the main axis.

Every detector returns ``(id, score, is_outlier)`` with higher scores
stranger.  Cut-offs are exact rank thresholds (``quantiles.rank_threshold``).
Models (trees, centres, axes) are model-sized and held on the driver; scoring
runs on executors, as column expressions where possible and as one Arrow batch
traversal for the isolation trees.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.operators.quantiles import rank_threshold
from ridgeline.operators.sampling import flag_smallest, row_hash
from ridgeline.operators.scaling import min_max, scaled
from ridgeline.session import ship_package

EULER_GAMMA = 0.5772156649015329


def average_path(n: float) -> float:
    """Expected path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def _average_path_np(n: np.ndarray) -> np.ndarray:
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


TREE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, "
               "size long, depth int")


def _grow_tree(points: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([-1, 0.0, -1, -1, len(idx), depth])
        if depth >= max_depth or len(idx) <= 1:
            return me
        sub = points[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.nonzero(hi > lo)[0]
        if len(usable) == 0:
            return me
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        left_mask = sub[:, f] < t
        nodes[me][0], nodes[me][1] = f, t
        nodes[me][2] = build(idx[left_mask], depth + 1)
        nodes[me][3] = build(idx[~left_mask], depth + 1)
        return me

    build(np.arange(len(points)), 0)
    return nodes


def fit_isolation_trees(sample: DataFrame, cols: list[str], seed: int, sample_size: int) -> pd.DataFrame:
    """Grow one tree per ``tree`` group with ``applyInPandas``; returns the node table."""
    max_depth = int(math.ceil(math.log2(max(sample_size, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        pts = pdf.sort_values(cols)[cols].to_numpy(dtype=float)
        nodes = _grow_tree(pts, rng, max_depth)
        return pd.DataFrame([(tree, i, *n) for i, n in enumerate(nodes)],
                            columns=["tree", "node", "feature", "threshold", "left", "right", "size", "depth"])

    ship_package(sample.sparkSession)
    return sample.groupBy("tree").applyInPandas(grow, TREE_SCHEMA).toPandas()


def isolation_scores(df: DataFrame, id_col: str, cols: list[str], n_trees: int = 100,
                     sample_size: int = 256, seed: int = 42, contamination: float = 0.01) -> DataFrame:
    """Isolation forest: ``score = 2 ** (-mean path length / c(sample size))``."""
    data = df.select(id_col, *cols)
    n = data.count()
    psi = min(sample_size, n)
    if n == 0:
        return df.sparkSession.createDataFrame([], f"{id_col} long, score double, is_outlier boolean")
    # The rows with the smallest hashes are numbered, and each tree draws its own psi of the numbers.
    size = min(n, n_trees * sample_size)
    picked = flag_smallest(data, size, seed, [id_col], "_p").filter("_p")
    numbered = picked.withColumn("_h", row_hash(seed, [id_col])).withColumn(
        "_r", F.row_number().over(Window.orderBy("_h", id_col)) - 1)
    draws = [(tree, int(r)) for tree in range(n_trees)
             for r in np.random.default_rng([seed, tree]).choice(size, psi, replace=False)]
    sample = numbered.join(F.broadcast(df.sparkSession.createDataFrame(draws, "tree int, _r int")), "_r")
    nodes = fit_isolation_trees(sample.select("tree", *cols), cols, seed, psi)
    tree_arrays = []
    for _t, g in nodes.sort_values(["tree", "node"]).groupby("tree"):
        tree_arrays.append(tuple(g[c].to_numpy() for c in ("feature", "threshold", "left", "right", "size", "depth")))
    norm = average_path(psi)

    def score(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            total = np.zeros(len(pdf))
            for feat, thr, left, right, size, depth in tree_arrays:
                node = np.zeros(len(pdf), dtype=int)
                for _ in range(int(depth.max()) + 1):
                    f = feat[node]
                    internal = f >= 0
                    if not internal.any():
                        break
                    xi = x[np.arange(len(pdf)), np.where(internal, f, 0)]
                    go_left = xi < thr[node]
                    node = np.where(internal, np.where(go_left, left[node], right[node]), node)
                total += depth[node] + _average_path_np(size[node])
            mean_path = total / len(tree_arrays)
            s = np.power(2.0, -mean_path / norm) if norm > 0 else np.full(len(pdf), 0.5)
            yield pd.DataFrame({id_col: pdf[id_col].to_numpy(), "score": s})

    scored = data.mapInPandas(score, f"{id_col} long, score double")
    return _flag_top(scored, id_col, contamination)


def _flag_top(scored: DataFrame, id_col: str, contamination: float) -> DataFrame:
    spark = scored.sparkSession
    path = _materialise(scored)
    scored = spark.read.parquet(path)
    thr = rank_threshold(scored, "score", 1.0 - contamination)
    return scored.select(id_col, "score", (F.col("score") >= F.lit(thr)).alias("is_outlier"))


def _materialise(df: DataFrame) -> str:
    from ridgeline.session import work_dir
    path = work_dir(df.sparkSession, "scores")
    df.write.mode("overwrite").parquet(path)
    return path


def scaled_frame(df: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    bounds = min_max(df, cols)
    return df.select(id_col, *[scaled(c, *bounds[c]).alias(c) for c in cols])


def cblof_scores(df: DataFrame, id_col: str, cols: list[str], k: int = 8, alpha: float = 0.9,
                 beta: float = 5.0, seed: int = 42, contamination: float = 0.01) -> DataFrame:
    """Cluster-based local outlier factor on min-max scaled columns, k-means with k clusters."""
    sc = scaled_frame(df, id_col, cols)
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(sc)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50).fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = model.transform(vec).drop("features")
    sizes = {int(r["cluster"]): int(r["c"]) for r in
             assigned.groupBy("cluster").agg(F.count("*").alias("c")).collect()}
    order = sorted(sizes, key=lambda c: (-sizes[c], c))
    n = sum(sizes.values())
    large, cum = [], 0
    for i, c in enumerate(order):
        large.append(c)
        cum += sizes[c]
        nxt = sizes[order[i + 1]] if i + 1 < len(order) else None
        if cum >= alpha * n or (nxt is not None and sizes[c] >= beta * nxt):
            break

    def dist(ci: int) -> F.Column:
        return F.sqrt(sum((F.col(c) - F.lit(centres[ci][j])) ** 2 for j, c in enumerate(cols)))

    own = F.lit(None).cast("double")
    for ci in range(len(centres)):
        own = F.when(F.col("cluster") == ci, dist(ci)).otherwise(own)
    nearest_large = F.least(*[dist(ci) for ci in large]) if len(large) > 1 else dist(large[0])
    score = F.when(F.col("cluster").isin(large), own).otherwise(nearest_large)
    scored = assigned.select(id_col, score.alias("score"))
    return _flag_top(scored, id_col, contamination)


def axis_scores(df: DataFrame, id_col: str, cols: list[str], contamination: float = 0.01) -> DataFrame:
    """Distance from each min-max scaled point to the leading principal axis (two columns)."""
    sc = scaled_frame(df, id_col, cols)
    a, b = cols
    m = sc.agg(F.avg(a).alias("ma"), F.avg(b).alias("mb")).first()
    cen = sc.select(id_col, (F.col(a) - F.lit(m["ma"])).alias("u"), (F.col(b) - F.lit(m["mb"])).alias("v"))
    cov = cen.agg(F.avg(F.col("u") * F.col("u")).alias("uu"), F.avg(F.col("u") * F.col("v")).alias("uv"),
                  F.avg(F.col("v") * F.col("v")).alias("vv")).first()
    mat = np.array([[cov["uu"], cov["uv"]], [cov["uv"], cov["vv"]]], dtype=float)
    vals, vecs = np.linalg.eigh(mat)
    lead = vecs[:, int(np.argmax(vals))]
    perp = np.array([-lead[1], lead[0]])
    score = F.abs(F.lit(float(perp[0])) * F.col("u") + F.lit(float(perp[1])) * F.col("v"))
    return _flag_top(cen.select(id_col, score.alias("score")), id_col, contamination)
