"""Vector codes against plain k-means rounds in Python integers, on vectors that the tests make up."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from ridgeline.llm import queries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def expected(rows: list[tuple]) -> dict[int, tuple]:
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    vectors = [[math.floor(4096 * float(np.float32(x))) for x in r[1]] for r in kept]
    width = len(vectors[0]) // 8
    parts = [[v[p * width:(p + 1) * width] for v in vectors] for p in range(8)]
    books = [list(part[:16]) for part in parts]

    def nearest(part, book):
        return [min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), i) for i, e in enumerate(book)) for x in part]
    for _ in range(6):
        for part, book in zip(parts, books, strict=True):
            own = [i for _, i in nearest(part, book)]
            for i in range(len(book)):
                members = [x for x, o in zip(part, own, strict=True) if o == i]
                if members:
                    book[i] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    found = [nearest(part, book) for part, book in zip(parts, books, strict=True)]
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    errors = [sum(f[i][0] for f in found) for i in range(len(kept))]
    labels: dict = {}
    for r, e in zip(kept, errors, strict=True):
        labels[r[2]] = labels.get(r[2], 0) + e
    return {r[0]: (r[0], "".join(f"{f[i][1]:02x}" for f in found), errors[i], labels[r[2]], digest) for i, r in enumerate(kept)}


def coded(spark, tmp_path, rows):
    spark.createDataFrame([(*r, "c") for r in rows], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    return queries.vector_codes(spark, str(tmp_path))


@pytest.mark.parametrize("kind", ["groups", "copies", "few"])
def test_codes(spark, tmp_path, monkeypatch, kind):
    rnd = random.Random(kind)
    middles = [[rnd.gauss(0, 1) for _ in range(16)] for _ in range(9)]
    rows = [(i * 3, [rnd.gauss(m, 0.1) for m in rnd.choice(middles)], rnd.choice([None, 1, 2])) for i in range(10 if kind == "few" else 900)]
    if kind == "copies":
        rows = [(i, v if i % 3 else middles[0], label) for i, v, label in rows]
    rows += [(-1, None, 1), (-2, [None] + [0.5] * 15, 1), (-3, [float("nan")] + [0.5] * 15, 1), (-4, [float("-inf")] + [0.5] * 15, None)]
    found = coded(spark, tmp_path, rows).collect()
    want = expected(rows)
    assert len(found) == len(want) and all(tuple(r) == want[r.vec_id] for r in found)


def test_no_vectors_and_extreme_ones(spark, tmp_path):
    assert coded(spark, tmp_path / "none", []).isEmpty()
    found = coded(spark, tmp_path / "large", [(1, [3e38] * 8, 1), (2, [-3e38] * 8, 1), (None, [0.0] * 8, 1), (2, [-3e38] * 8, 1), (9, [1.0] * 16, 1)]).collect()
    assert sorted((r.vec_id or 0, r.error) for r in found) == [(0, 0), (1, 0), (2, 0), (2, 0)]


def test_trees_agree_with_all_distances():
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.integers(-50, 50, (1500, 3)) + 400 * rng.integers(0, 5, (1500, 1)), np.zeros((600, 3), int)])
    tree = vector_codes.MetricTree.build(points)
    assert (tree.points == points[tree.order]).all() and len(tree.balls) > 50
    entries = points[rng.choice(2000, 16)]
    entries[3] = entries[9]
    apart = ((points[:, None] - entries) ** 2).sum(axis=2)
    own, error = tree.codes(entries)
    assert (own == apart.argmin(axis=1)).all() and (error == apart.min(axis=1)).all()
    total = tree.totals(entries)
    assert (total[:, -1] == np.bincount(own, minlength=16)).all()
    assert all((total[e, :-1] == points[own == e].sum(axis=0)).all() for e in range(16))
    owned = sum(len(balls) for balls, _, _ in tree.owners(entries) if balls is not None)
    assert owned > 10
