"""Customer segmentation from promotional-offer responses.

Each customer becomes a 0/1 vector over the 32 offers.  Principal components
come from one aggregate of the 32 x 32 covariance (model-sized, solved on the
driver); clusterings are Spark MLlib k-means and power iteration clustering,
a density clustering by bit-flip neighbour joins, and complete linkage over
k-means micro-clusters.  Silhouettes are exact (``operators.binary_clusters``).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.operators.binary_clusters import density_clusters, mask_column, silhouettes
from ridgeline.session import work_dir, written
from ridgeline.sources.tables import load

N_OFFERS = 32
SEED = 42


def all_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "offer_responses").select(
        F.regexp_replace("customer_name", r"^\s+|\s+$", "").alias("customer_name"), "offer_id")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_responses(spark, data_dir).filter(F.col("offer_id").between(1, N_OFFERS)).distinct()


def offer_response_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    per = all_responses(spark, data_dir).groupBy("customer_name").agg(
        F.collect_set(F.when(F.col("offer_id").between(1, N_OFFERS), F.col("offer_id"))).alias("offers_list"))
    vec = F.transform(F.sequence(F.lit(1), F.lit(N_OFFERS)),
                      lambda i: F.when(F.array_contains("offers_list", i), 1).otherwise(0))
    return per.select("customer_name", vec.alias("responses"), F.size("offers_list").cast("int").alias("offers"))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer of the matrix with response positions, bit mask and vector; stored once per run."""
    positions = F.filter(F.sequence(F.lit(1), F.lit(N_OFFERS)), lambda i: F.get("responses", i - 1) == 1)
    return written(offer_response_matrix(spark, data_dir).select(
        "customer_name", positions.alias("positions"), mask_column(positions).alias("mask"),
        F.col("responses").cast("array<double>").alias("x")), "offer-points")


def offer_response_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    per = responses(spark, data_dir).groupBy("offer_id").agg(F.count("*").alias("customers"))
    all_offers = spark.range(1, N_OFFERS + 1).select(F.col("id").cast("int").alias("offer_id"))
    counts = all_offers.join(per, "offer_id", "left").select("offer_id", F.coalesce("customers", F.lit(0)).alias("customers"))
    w = Window.orderBy(F.col("customers").desc(), F.col("offer_id").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def covariance(points: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, column means and sample covariance of the 32 response columns (two passes)."""
    first = points.agg(F.count("*").alias("n"), *[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(N_OFFERS)]).first()
    n = first["n"]
    means = np.array([first[f"m{i}"] for i in range(N_OFFERS)], dtype=float)
    c = [F.col("x")[i] - F.lit(float(means[i])) for i in range(N_OFFERS)]
    aggs = [F.sum(c[i] * c[j]).alias(f"s{i}_{j}") for i in range(N_OFFERS) for j in range(i, N_OFFERS)]
    row = points.agg(*aggs).first()
    cov = np.zeros((N_OFFERS, N_OFFERS))
    for i in range(N_OFFERS):
        for j in range(i, N_OFFERS):
            cov[i, j] = cov[j, i] = row[f"s{i}_{j}"] / (n - 1) if n > 1 else 0.0
    return n, means, cov


def principal_axes(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors signed so the largest entry is positive."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order]
    for k in range(vecs.shape[1]):
        v = vecs[:, k]
        top = int(np.argmax(np.abs(v) - 1e-12 * np.arange(len(v))))
        if v[top] < 0:
            vecs[:, k] = -v
    return np.clip(vals, 0.0, None), vecs


def offer_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    _n, _m, cov = covariance(_points(spark, data_dir))
    vals, _ = principal_axes(cov)
    total = vals.sum()
    rows = [(i + 1, float(v), float(v / total) if total > 0 else None) for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "component int, explained_variance double, explained_ratio double")


def _project(points: DataFrame, means: np.ndarray, vecs: np.ndarray) -> DataFrame:
    def dot(k):
        return sum((F.col("x")[i] - F.lit(float(means[i]))) * F.lit(float(vecs[i, k])) for i in range(N_OFFERS))
    return points.select("customer_name", dot(0).alias("x"), dot(1).alias("y"))


def offer_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _points(spark, data_dir)
    _n, means, cov = covariance(pts)
    _vals, vecs = principal_axes(cov)
    return _project(pts, means, vecs)


def kmeans_labels(points: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    vec = points.withColumn("features", array_to_vector("x"))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features", predictionCol="cluster_id").fit(vec)
    return model.transform(vec).drop("features").withColumn("cluster_id", F.col("cluster_id").cast("int")), model


def customer_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    pts = _points(spark, data_dir)
    labelled, _ = kmeans_labels(pts, k)
    _n, means, cov = covariance(pts)
    _vals, vecs = principal_axes(cov)
    xy = _project(pts, means, vecs)
    return labelled.select("customer_name", "cluster_id").join(xy, "customer_name")


def kmeans_elbow(spark: SparkSession, data_dir: str, k_min: int = 2, k_max: int = 19) -> DataFrame:
    """Inertia and mean silhouette for every number of segments."""
    pts = _points(spark, data_dir)
    sizes = range(k_min, k_max + 1)
    fits = [kmeans_labels(pts, k) for k in sizes]
    labelled = reduce(DataFrame.unionByName, (
        df.select(F.lit(k).alias("k"), "customer_name", "positions", "cluster_id") for k, (df, _) in zip(sizes, fits)))
    means = silhouettes(written(labelled, "elbow-labels"), "customer_name", "positions", "cluster_id", N_OFFERS, ("k",))
    inertia = spark.createDataFrame([(k, float(m.summary.trainingCost)) for k, (_, m) in zip(sizes, fits)], "k int, inertia double")
    return inertia.join(means.groupBy("k").agg(F.avg("silhouette").alias("silhouette")), "k")


def _persist(df: DataFrame, name: str) -> str:
    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return path


def segment_silhouettes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    pts = _points(spark, data_dir)
    labelled, _ = kmeans_labels(pts, k)
    labelled = spark.read.parquet(_persist(labelled.select("customer_name", "positions", "cluster_id"), "seg"))
    sil = silhouettes(labelled, "customer_name", "positions", "cluster_id", N_OFFERS)
    sil = spark.read.parquet(_persist(sil, "sil"))
    means = sil.groupBy("cluster_id").agg(F.avg("silhouette").alias("silhouette")).select(
        F.lit(None).cast("string").alias("customer_name"), "cluster_id", "silhouette")
    return sil.select("customer_name", "cluster_id", "silhouette").unionByName(means)


def density_segments(spark: SparkSession, data_dir: str, eps: float = 1.0, min_points: int = 3) -> DataFrame:
    pts = _points(spark, data_dir)
    return density_clusters(pts, "customer_name", "mask", eps, min_points, N_OFFERS)


def spectral_segments(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Spectral clustering of all customers, with the number of shared offers as similarity.

    The normalised similarity matrix is Y Y' for the response vectors divided by
    the root of the customer's summed similarities, so its leading eigenvectors
    follow from the 32 by 32 matrix Y' Y.  Customers are projected on them,
    scaled to length one and grouped by k-means.  Customers without any of the
    offers have no direction; they stay at the origin and join the nearest group.
    """
    pts = _points(spark, data_dir)
    popular = dict(pts.select(F.explode("positions").alias("offer")).groupBy("offer").count().collect())
    similar = sum(F.col("x")[i - 1] * float(n) for i, n in sorted(popular.items()))
    pts = pts.withColumn("similar", similar)
    pairs = (pts.select("similar", "positions", F.explode("positions").alias("i")).select("similar", "i", F.explode("positions").alias("j"))
             .groupBy("i", "j").agg(F.sum(1 / F.col("similar"))).collect())
    inner = np.zeros((N_OFFERS, N_OFFERS))
    for i, j, total in pairs:
        inner[i - 1, j - 1] = total
    axes = np.linalg.eigh(inner)[1][:, ::-1][:, :k]
    placed = F.array(*[sum(F.col("x")[i] * float(axes[i, a]) for i in range(N_OFFERS)) for a in range(k)])
    length = F.sqrt(F.aggregate("y", F.lit(0.0), lambda total, v: total + v * v))
    near = pts.withColumn("y", placed).select("customer_name", F.transform("y", lambda v: F.when(length > 0, v / length).otherwise(0.0)).alias("x"))
    return kmeans_labels(near, k, seed)[0].select("customer_name", "cluster_id")


def complete_linkage(centres: np.ndarray, groups: int) -> list[int]:
    """Agglomerative complete-linkage labels for a small set of points (0..groups-1)."""
    n = len(centres)
    d = np.sqrt(((centres[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
    members = {i: [i] for i in range(n)}
    while len(members) > groups:
        keys = sorted(members)
        best = None
        for ai, a in enumerate(keys):
            for b in keys[ai + 1:]:
                link = d[np.ix_(members[a], members[b])].max()
                if best is None or link < best[0]:
                    best = (link, a, b)
        _, a, b = best
        members[a] += members.pop(b)
    labels = [0] * n
    for lab, key in enumerate(sorted(members, key=lambda k: min(members[k]))):
        for i in members[key]:
            labels[i] = lab
    return labels


def hierarchical_segments(spark: SparkSession, data_dir: str, k: int = 5, micro: int = 50,
                          seed: int = SEED) -> DataFrame:
    """Complete linkage over k-means micro-clusters; customers take their micro-cluster's group."""
    pts = _points(spark, data_dir)
    m = min(micro, pts.select("mask").distinct().count())
    labelled, model = kmeans_labels(pts, max(m, k), seed)
    centres = np.array([list(c) for c in model.clusterCenters()])
    groups = complete_linkage(centres, k)
    mapping = spark.createDataFrame([(i, g) for i, g in enumerate(groups)], "cluster_id int, group int")
    return labelled.join(F.broadcast(mapping), "cluster_id").select(
        "customer_name", F.col("group").alias("cluster_id"))


def clustering_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _points(spark, data_dir).select("customer_name", "positions")
    labelings = {
        "kmeans": customer_segments(spark, data_dir).select("customer_name", F.col("cluster_id").cast("string").alias("label")),
        "density": density_segments(spark, data_dir).filter(F.col("cluster").isNotNull())
        .select("customer_name", F.col("cluster").alias("label")),
        "spectral": spectral_segments(spark, data_dir).filter(F.col("cluster_id") >= 0)
        .select("customer_name", F.col("cluster_id").cast("string").alias("label")),
        "hierarchical": hierarchical_segments(spark, data_dir)
        .select("customer_name", F.col("cluster_id").cast("string").alias("label")),
    }
    labels = written(reduce(DataFrame.unionByName, (
        lab.select(F.lit(method).alias("method"), "customer_name", "label") for method, lab in labelings.items())).join(pts, "customer_name"), "labels")
    found = silhouettes(labels, "customer_name", "positions", "label", N_OFFERS, ("method",)).groupBy("method").agg(
        F.count_distinct("label").cast("int").alias("clusters"), F.count("*").alias("customers"), F.avg("silhouette").alias("silhouette"))
    methods = spark.createDataFrame([(method,) for method in labelings], "method string")
    return methods.join(found, "method", "left").select(
        "method", F.coalesce("clusters", F.lit(0)).alias("clusters"), F.coalesce("customers", F.lit(0).cast("long")).alias("customers"), "silhouette")


# Reference SQL (DuckDB).
RESPONSE_MATRIX_SQL = """
WITH r AS (SELECT DISTINCT regexp_replace(customer_name, '^\\s+|\\s+$', '', 'g') AS customer_name,
                  CASE WHEN offer_id BETWEEN 1 AND 32 THEN offer_id END AS offer_id
           FROM offer_responses)
SELECT customer_name,
       list_transform(range(1, 33), lambda i: CAST(CASE WHEN list_contains(list(offer_id), i) THEN 1 ELSE 0 END AS INTEGER)) AS responses,
       CAST(COUNT(offer_id) AS INTEGER) AS offers
FROM r GROUP BY customer_name
"""

RESPONSE_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT regexp_replace(customer_name, '^\\s+|\\s+$', '', 'g') AS customer_name, offer_id
           FROM offer_responses WHERE offer_id BETWEEN 1 AND 32),
o AS (SELECT CAST(i AS INTEGER) AS offer_id FROM range(1, 33) t(i)),
c AS (SELECT o.offer_id, COUNT(r.customer_name) AS customers FROM o LEFT JOIN r USING (offer_id) GROUP BY 1)
SELECT offer_id, customers, CAST(ROW_NUMBER() OVER (ORDER BY customers DESC, offer_id) AS INTEGER) AS rank FROM c
"""
