"""Repeated lines against brute force, on texts that the tests make up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ridgeline.llm import line_copies, marks, queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line: str) -> str:
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def expected(rows: list[tuple]) -> list[tuple]:
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None:
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return out


@pytest.mark.parametrize(("window", "frequent"), [(100, 3), (1 << 19, 1 << 16)])
def test_repeated_lines(spark, tmp_path, monkeypatch, window, frequent):
    rnd = random.Random(6)
    lines = ["".join(rnd.choice("abcDEé Ü") for _ in range(n)) for n in (38, 39, 40, 41, 60, 60, 80, 200) for _ in range(12)]
    lines += ["x" * 40, "X" * 39 + "x", " " + "y" * 39, "É" * 40, "é" * 40]
    rows: list[tuple] = [(None, "\n".join(lines)), (None, "\n".join(lines[::-1])), (1, None), (2, ""), (3, "\n\n")]
    for i in range(10, 300):
        own = [rnd.choice([" ", "\t", "", "\r"]) + rnd.choice([str.upper, str])(rnd.choice(lines)) if rnd.random() < 0.4 else f"line {i} {k} " * 5
               for k in range(rnd.randint(0, 12))]
        rows.append((i, "\n".join(own)))
    rows += [rows[-1], (150, "another text\n" + lines[50])]
    monkeypatch.setattr(line_copies, "WINDOW", window)
    monkeypatch.setattr(line_copies, "FREQUENT", frequent)
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("line", F.lit(1)).withColumn("nameless", F.lit("x"))
    table.repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.repeated_lines(spark, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected(rows)))
    assert sum(r.n_dropped for r in found) > 100


def test_no_documents(spark):
    assert line_copies.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_rows_without_given_keys(spark, monkeypatch):
    monkeypatch.setattr(marks, "WORDS", 2)
    rows = spark.range(1000).withColumn("key", F.when(F.col("id") % 50 > 0, F.col("id") % 100))
    keys = spark.createDataFrame([(5,), (5,), (7,), (None,)], "key long")
    clear, rest = marks.split_by_keys(rows, keys, "key")
    assert clear.count() + rest.count() == 1000 and clear.where("key IS NULL OR key IN (5, 7)").isEmpty() and not clear.isEmpty()
    assert marks.without_keys(rows, keys, "key").count() == 980
