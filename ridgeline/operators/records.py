"""Flat records from nested JSON documents whose fields nobody has declared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import written


def _path(name: str) -> str:
    return "$" + "".join(f"['{part}']" for part in name.split("."))


def normalize_records(docs: DataFrame, record_path: str, record_id: str, keep: Sequence[str] = (), doc_col: str = "value") -> DataFrame:
    """One row per record and field: ``record_id, field, value``.

    ``docs`` holds one JSON document per row.  ``record_path`` leads to its array
    of records, ``keep`` names fields outside it that every record receives, and
    ``record_id`` the field that identifies a record.  Fields of nested objects
    get dotted names, other arrays stay JSON text.  Every record has a row for
    each field found in any record, with a null value where its document lacks it.
    A record's own field comes before a kept one of the same name.
    """
    doc = docs.select(F.parse_json(doc_col).alias("doc"))
    records = written(doc.select(
        F.map_from_arrays(F.array(*map(F.lit, keep)).cast("array<string>"),
                          F.array(*(F.try_variant_get("doc", _path(k), "string") for k in keep)).cast("array<string>")).alias("kept"),
        F.explode(F.try_variant_get("doc", _path(record_path), "array<variant>")).alias("node"))
        .withColumns({"row": F.monotonically_increasing_id(), "record_id": F.try_variant_get("node", _path(record_id), "string")}), "records")

    found, nested = [], records.select("row", F.lit("").alias("path"), "node")
    while found == [] or not nested.isEmpty():
        fields = written(docs.sparkSession.sql(
            "SELECT row, concat(path, e.key) AS path, e.value AS node, schema_of_variant(e.value) LIKE 'OBJECT<_%>' AS nested "
            "FROM {nested}, LATERAL variant_explode(node) AS e", nested=nested), "fields")
        found.append(fields.where("NOT nested").select("row", F.struct("path", F.try_variant_get("node", "$", "string").alias("value")).alias("field")))
        nested = fields.where("nested").select("row", F.concat("path", F.lit(".")).alias("path"), "node")

    fields = found[0]
    for deeper in found[1:]:
        fields = fields.union(deeper)
    names = sorted({*keep, *(r.path for r in fields.select("field.path").distinct().collect())})
    own = fields.groupBy("row").agg(F.map_from_entries(F.collect_list("field")).alias("own"))
    cells = F.transform(F.array(*map(F.lit, names)), lambda name: F.struct(
        name.alias("field"), F.coalesce(F.try_element_at("own", name), F.try_element_at("kept", name)).alias("value")))
    return records.join(own, "row", "left").select("record_id", F.inline(cells)) if names else records.select("record_id", F.lit("").alias("field"), F.lit("").alias("value"))
