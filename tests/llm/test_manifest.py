"""The Merkle manifest against a plain recursion, on rows that the tests make up."""

from __future__ import annotations

import hashlib
import random
import zlib

from ridgeline.llm import merkle, queries


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and per leaf the siblings before and after it on every level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                near = "".join(nodes[run.start:at]), "".join(nodes[at + 1:run.stop])
                for leaf in members[at]:
                    paths[leaf].append(near)
        members = [[leaf for at in run for leaf in members[at]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict[int, tuple]:
    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in groups[s]]) for s in order}
    root, upper = tree([trees[s][0] for s in order])
    out = {}
    for source, above in zip(order, upper, strict=True):
        for row, path in zip(groups[source], trees[source][1], strict=True):
            path = path + above
            damaged = zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[4] is not None and row[0] is not None
            node = leaf((*row[:4], row[4].replace("\n", ""))) if damaged else leaf(row)
            for before, after in path:
                node = sha(before + node + after)
            out[row[0]] = (row[0], leaf(row), trees[source][0], root, sha("".join(a + b for a, b in path)), node, node == root)
    return out


def documents(spark, tmp_path, rows):
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    table.withColumn("root", table.lang).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    return queries.dataset_manifest(spark, str(tmp_path))


def test_manifest(spark, tmp_path):
    rnd = random.Random(8)
    sources = [None, "", "é", "z", "a", *["hot"] * 20, *(f"s{i}" for i in range(40))]
    rows = [(i * 7 - 900, rnd.choice(sources), rnd.choice(["en", None]), rnd.choice([None, 3]), rnd.choice([None, "", "é\nb", "x\n\n" * 500, str(i)]))
            for i in range(3000)]
    rows.append((None, "hot", None, None, "no id\n"))
    found = documents(spark, tmp_path, rows).collect()
    want = expected(rows)
    assert len(found) == len(want) and all(tuple(r) == want[r.doc_id] for r in found)
    assert {r.verified for r in found} == {True, False}


def test_manifest_of_one_and_of_no_rows(spark, tmp_path):
    row = (5, None, None, None, "a")
    assert [tuple(r) for r in documents(spark, tmp_path / "one", [row]).collect()] == [expected([row])[5]]
    assert documents(spark, tmp_path / "none", []).isEmpty()


def test_repeated_rows_are_leaves_of_their_own(spark):
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([(1, "s", "x")] * 5 + [(2, "s", "y")], "doc_id long, source string, leaf string")
    found = merkle.inclusion_proofs(rows.withColumn("path", F.lit(1)))
    assert found.columns == ["doc_id", "source", "leaf", "subroot", "root", "path"]
    assert found.count() == 6
    assert found.where(merkle.folded(F.col("leaf"), F.col("path")) == F.col("root")).count() == 6
