import numpy as np
import pytest

from ridgeline.plans import offers as Q
from tests.oracle import assert_same


def _matrix(spark, data_dir):
    pdf = Q.offer_response_matrix(spark, data_dir).toPandas().sort_values("customer_name")
    return pdf["customer_name"].tolist(), np.array(pdf["responses"].tolist(), dtype=float)


def _brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = []
    for i, li in enumerate(labels):
        same = labels == li
        if same.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, labels == o].mean() for o in set(labels) if o != li)
        out.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return np.array(out)


def test_matrix_and_counts_match_sql(spark, data_dir):
    assert_same(Q.offer_response_matrix(spark, data_dir), Q.RESPONSE_MATRIX_SQL, data_dir)
    assert_same(Q.offer_response_counts(spark, data_dir), Q.RESPONSE_COUNTS_SQL, data_dir)


def test_pca_against_numpy(spark, data_dir):
    names, x = _matrix(spark, data_dir)
    cov = np.cov(x, rowvar=False)
    vals = np.sort(np.linalg.eigvalsh(cov))[::-1]
    got = Q.offer_pca_variance(spark, data_dir).orderBy("component").toPandas()
    assert np.allclose(got["explained_variance"], np.clip(vals, 0, None), atol=1e-9)
    assert got["explained_ratio"].sum() == pytest.approx(1.0)
    proj = Q.offer_pca_projection(spark, data_dir).toPandas().set_index("customer_name").loc[names]
    w, v = np.linalg.eigh(cov)
    lead = v[:, np.argmax(w)]
    lead = lead if lead[np.argmax(np.abs(lead))] > 0 else -lead
    assert np.allclose(proj["x"].to_numpy(), (x - x.mean(axis=0)) @ lead, atol=1e-8)


def test_silhouettes_exact(spark, data_dir):
    names, x = _matrix(spark, data_dir)
    seg = Q.customer_segments(spark, data_dir).toPandas().set_index("customer_name").loc[names]
    labels = seg["cluster_id"].to_numpy()
    sil = Q.segment_silhouettes(spark, data_dir).toPandas()
    per = sil[sil["customer_name"].notna()].set_index("customer_name").loc[names]
    assert np.allclose(per["silhouette"].to_numpy(), _brute_silhouette(x, labels), atol=1e-9)
    assert sil["customer_name"].isna().sum() == len(set(labels))


def test_density_against_brute_force(spark, data_dir):
    names, x = _matrix(spark, data_dir)
    got = Q.density_segments(spark, data_dir, eps=1.0).toPandas().set_index("customer_name").loc[names]
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    nb = d <= 1.0 + 1e-9
    core = nb.sum(axis=1) >= 3
    assert (got["is_core"].to_numpy() == core).all()
    label = {}
    for i in np.nonzero(core)[0]:
        if i in label:
            continue
        comp, stack = [], [i]
        seen = {i}
        while stack:
            j = stack.pop()
            comp.append(j)
            for k in np.nonzero(nb[j] & core)[0]:
                if k not in seen:
                    seen.add(k)
                    stack.append(k)
        lab = min(names[j] for j in comp)
        for j in comp:
            label[j] = lab
    for i in range(len(names)):
        if core[i]:
            want = label[i]
        else:
            adj = [label[j] for j in np.nonzero(nb[i] & core)[0]]
            want = min(adj) if adj else None
        assert got["cluster"].iloc[i] == want


def test_other_segmentations(spark, small_dir):
    elbow = Q.kmeans_elbow(spark, small_dir, 2, 4).toPandas()
    assert len(elbow) == 3 and elbow["silhouette"].between(-1, 1).all()
    alone = Q.segment_silhouettes(spark, small_dir, 3).filter("customer_name IS NOT NULL").toPandas()["silhouette"].mean()
    assert elbow.set_index("k")["silhouette"][3] == pytest.approx(alone)
    cmp_ = Q.clustering_comparison(spark, small_dir).toPandas()
    assert set(cmp_["method"]) == {"kmeans", "density", "spectral", "hierarchical"}
    assert cmp_["silhouette"].dropna().between(-1, 1).all()


def test_customers_with_unknown_offers_only(spark, tmp_path):
    rows = [(f"c{i}", 1 + i % 7 + 8 * k) for i in range(60) for k in range(3)] + [("unknown ", 40), ("unknown", None)]
    spark.createDataFrame(rows, "customer_name string, offer_id int").write.parquet(f"{tmp_path}/offer_responses.parquet")
    for query in (Q.offer_pca_projection, Q.customer_segments, Q.spectral_segments, Q.hierarchical_segments, Q.density_segments):
        found = query(spark, str(tmp_path)).select("customer_name").toPandas()["customer_name"]
        assert found.is_unique and len(found) == 61 and "unknown" in set(found), query.__name__
    _, x = _matrix(spark, str(tmp_path))
    assert np.isclose(Q.offer_pca_variance(spark, str(tmp_path)).agg({"explained_variance": "sum"}).first()[0], np.trace(np.cov(x, rowvar=False)))


def test_segments_lie_nearest_to_their_mean_and_planted_groups_stay_together(spark, tmp_path):
    # Five made-up groups: each takes four offers of its own, of which every customer leaves out one at most.
    rows = [(f"c{g}-{i}", 6 * g + k + 1) for g in range(5) for i in range(30) for k in range(4) if k != i % 6]
    spark.createDataFrame(rows, "customer_name string, offer_id int").write.parquet(f"{tmp_path}/offer_responses.parquet")
    names, x = _matrix(spark, str(tmp_path))
    labels = Q.customer_segments(spark, str(tmp_path)).toPandas().set_index("customer_name").loc[names]["cluster_id"].to_numpy()
    means = np.array([x[labels == k].mean(axis=0) for k in range(5)])
    apart = ((x[:, None] - means) ** 2).sum(axis=2)
    assert np.allclose(apart[np.arange(len(x)), labels], apart.min(axis=1))
    inertia = Q.kmeans_elbow(spark, str(tmp_path), 5, 5).first()["inertia"]
    assert inertia == pytest.approx(apart.min(axis=1).sum())
    for query in (Q.hierarchical_segments, Q.spectral_segments):
        found = query(spark, str(tmp_path)).toPandas()
        groups = found.groupby(found["customer_name"].str.split("-").str[0])["cluster_id"]
        assert groups.nunique().max() == 1 and found["cluster_id"].nunique() == 5, query.__name__


def test_elbow_of_customers_with_many_offers(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(f"c{i}", int(o)) for i in range(400) for o in 1 + rng.permutation(16)[:15] + 16 * (i % 2)]
    spark.createDataFrame(rows, "customer_name string, offer_id int").write.parquet(f"{tmp_path}/offer_responses.parquet")
    found = {r.k: r.silhouette for r in Q.kmeans_elbow(spark, str(tmp_path), 2, 3).collect()}
    _, x = _matrix(spark, str(tmp_path))
    assert found[2] == pytest.approx(_brute_silhouette(x, x[:, :16].sum(axis=1) > 0).mean()) and found[3] < found[2]
