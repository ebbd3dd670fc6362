"""JSON of unusual shapes: one array over many tasks, and nested documents of unknown fields."""

import json
import random

import pytest

from ridgeline.operators.records import normalize_records
from ridgeline.sources.json_array import read_json_array


@pytest.mark.parametrize("part_bytes", [7, 40, 333, 1 << 20])
def test_one_array_in_many_parts(spark, tmp_path, part_bytes):
    rnd = random.Random(part_bytes)
    texts = ["", "}", '{"a": [', '\\"}', "\\", "]}],", 'é "x" \n }', None, "{}" * 30]
    rows = [{"id": i, "text": rnd.choice(texts), "inner": {"list": [{"x": rnd.choice(texts)}] * rnd.randint(0, 2)}} for i in range(60)]
    body = ",".join(rnd.choice([" ", "\n", ""]) + json.dumps(r, indent=rnd.choice([None, 2]), ensure_ascii=rnd.random() < 0.5) for r in rows)
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "a.json").write_text(f" [{body}\n]\n", encoding="utf-8")
    (tmp_path / "dump" / "b.json").write_text("[]", encoding="utf-8")
    (tmp_path / "dump" / "c.json").write_text('[{"id": 99}]', encoding="utf-8")
    found = read_json_array(spark, str(tmp_path / "dump"), "id long, text string, inner struct<list: array<struct<x: string>>>", part_bytes)
    got = {r.id: r.asDict(recursive=True) for r in found.collect()}
    assert found.count() == 61 and got.pop(99) == {"id": 99, "text": None, "inner": None}
    assert got == {r["id"]: r for r in rows}


def test_records_without_declared_fields(spark):
    docs = [{"top": {"k": 1.5, "x": "kept"}, "rows": [{"id": 1, "a": {"b": {"c": "é"}}, "x": "own"}, {"id": 2, "list": [1, {"z": None}]}]},
            {"rows": [{"id": 3, "a": {"b": None}}]}, {"rows": []}, {"other": 1}, {"top": {"k": 7}, "rows": [{"a": {}}]}]
    table = spark.createDataFrame([(json.dumps(d),) for d in docs], "value string")
    found = {(r.record_id, r.field): r.value for r in normalize_records(table, "rows", "id", ["top.k"]).collect()}
    assert {f for _, f in found} == {"id", "a", "a.b", "a.b.c", "list", "top.k", "x"} and len(found) == 28
    assert {k: v for k, v in found.items() if v is not None} == {
        ("1", "id"): "1", ("2", "id"): "2", ("3", "id"): "3", ("1", "a.b.c"): "é", ("1", "x"): "own", ("2", "list"): '[1,{"z":null}]',
        ("1", "top.k"): "1.5", ("2", "top.k"): "1.5", (None, "top.k"): "7", (None, "a"): "{}"}
    assert normalize_records(table.limit(0), "rows", "id").isEmpty()
