"""Visits, delivered files, stored models, recommendations and forecasts on small made-up rows."""

import datetime as dt
import gzip
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.operators.binary_clusters import silhouettes
from ridgeline.plans import census, films, prices


def test_stored_income_model(spark, data_dir, tmp_path):
    p = census.prepared(spark, data_dir)
    census.store_income_model(p, str(tmp_path))
    people = census.census(spark, data_dir)
    odd = people.limit(1).withColumn("occupation", F.lit("Astronaut")).withColumn("person_id", F.lit(-1).cast("bigint"))
    scores = census.score_income(people.unionByName(odd).drop("income", "label"), str(tmp_path))
    assert scores.count() == people.count() + 1
    assert scores.filter("probability IS NULL").isEmpty()
    test = census.with_split(people).filter("NOT is_train").select("person_id", "label").distinct()
    assert census.auc(scores.join(test, "person_id"), "areaUnderROC") > 0.75


def test_class_report(spark):
    pairs = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 4
    low, high, macro, weighted = census.class_report(spark.createDataFrame(pairs, "label double, prediction double"))
    assert low == ("<=50K", 0.8, 4 / 6, pytest.approx(8 / 11), 6)
    assert high == (">50K", 0.6, 0.75, pytest.approx(2 / 3), 4)
    assert macro[1:3] == pytest.approx((0.7, (4 / 6 + 0.75) / 2)) and macro[4] == 10
    assert weighted[2] == pytest.approx(0.7)


def test_recommendations_follow_the_users_group(spark):
    rng = np.random.default_rng(3)
    rows = [(u, f, int(5 if u % 2 == f % 2 else 1)) for u in range(60) for f in range(40) if rng.random() < 0.5]
    rows += [(100, f, 4) for f in range(40)]  # has rated every film
    found = films.recommend_films(spark.createDataFrame(rows, "user_id bigint, film_id bigint, rating int"), k=5).collect()
    rated = {(u, f) for u, f, _ in rows}
    assert {r.user_id for r in found} == set(range(60))
    assert not any((r.user_id, r.film_id) in rated for r in found)
    assert np.mean([r.user_id % 2 == r.film_id % 2 for r in found]) > 0.9
    assert all(sorted(r.rank for r in found if r.user_id == u) == [1, 2, 3, 4, 5] for u in range(60))


def test_next_closes_continue_the_recursion():
    a = np.array([0.5, -0.3, 0.2, 0.1, -0.2])
    d = [1.0, -2.0, 0.5, 3.0, 1.5]
    for _ in range(40):
        d.append(float(a @ d[-5:][::-1]))
    close = 100 + np.concatenate([[0], np.cumsum(d)])
    assert np.allclose(prices.next_closes(close[:25], 10), close[25:35])
    assert prices.next_closes(np.full(50, 12.34), 2) == [None, None]
    assert prices.next_closes(close[:10], 1) == [None]


def test_silhouettes_of_any_number_of_positions(spark):
    rng = np.random.default_rng(5)
    width = 12
    x = (rng.random((60, width)) < rng.random((60, 1))).astype(int)
    x[0], x[1] = 0, 1
    labels = rng.integers(0, 3, 60)
    rows = [(i, [int(p) + 1 for p in np.flatnonzero(v)], int(c)) for i, (v, c) in enumerate(zip(x, labels))]
    found = silhouettes(spark.createDataFrame(rows, "id int, pos array<int>, label int"), "id", "pos", "label", width)
    got = {r.id: r.silhouette for r in found.collect()}
    dist = np.sqrt((x[:, None] != x[None]).sum(-1))
    for i, c in enumerate(labels):
        own = dist[i][labels == c].sum() / ((labels == c).sum() - 1)
        other = min(dist[i][labels == k].mean() for k in range(3) if k != c)
        assert got[i] == pytest.approx((other - own) / max(own, other), abs=1e-9)


def test_silhouettes_of_customers_with_many_positions_and_clusterings(spark):
    rng = np.random.default_rng(8)
    x = np.array([rng.permutation(32) < 16 for _ in range(1500)])
    x[700:710] = x[700]
    labels = {k: rng.integers(0, k, len(x)) for k in (2, 5)} | {1: np.zeros(len(x), int)}
    rows = [(k, i, (np.flatnonzero(v) + 1).tolist(), int(c)) for k, found in labels.items() for i, (v, c) in enumerate(zip(x, found))]
    points = spark.createDataFrame(rows, "k int, id int, pos array<int>, label int")
    got = {(r.k, r.id): r.silhouette for r in silhouettes(points, "id", "pos", "label", 32, ("k",)).collect()}
    assert len(got) == len(rows)
    dist = np.sqrt((x[:, None] != x[None]).sum(-1))
    assert all(got[1, i] == 0 for i in range(len(x)))
    for k in (2, 5):
        within = np.array([dist[:, labels[k] == c].sum(axis=1) for c in range(k)]).T
        sizes = np.bincount(labels[k])
        for i, c in enumerate(labels[k]):
            own, other = within[i, c] / (sizes[c] - 1), min(within[i, j] / sizes[j] for j in range(k) if j != c)
            assert got[k, i] == pytest.approx((other - own) / max(own, other), abs=1e-9)
