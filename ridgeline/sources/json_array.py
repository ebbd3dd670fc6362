"""Read one large JSON array of objects in many tasks.

A part of such a file can begin anywhere, even inside a text that looks like
JSON.  The file is cut at every closing brace.  A first pass notes for each part
what it does to the nesting, once for a start outside a text and once for a
start inside one; chaining these notes, a few numbers per part, tells where each
part really begins.  The second pass then cuts out whole objects.  Only objects
that cross a border between parts are put together by a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import work_dir

_ESCAPE = re.compile(r"\\.", re.DOTALL)
_FOUND = "file string, since long, part long, closed boolean, value string"


def _step(piece: str, inside: bool) -> tuple[bool, int]:
    """Whether a text is open after a piece and its closing brace, and by how many levels the nesting has changed."""
    runs = _ESCAPE.sub("", piece).split('"')
    plain = "".join(runs[inside::2])
    inside ^= len(runs) % 2 == 0
    return inside, plain.count("{") + plain.count("[") - plain.count("]") - (not inside)


def _pieces(batches) -> Iterator[tuple[tuple[str, int], str]]:
    for batch in batches:
        for file, part, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield (file, part), piece


def _notes(batches) -> Iterator[pa.RecordBatch]:
    """For each part and both ways to start: the way it ends, its change of level, and the lowest level at the end of a brace."""
    notes: dict[tuple[str, int], list[list]] = {}
    for key, piece in _pieces(batches):
        for note in notes.setdefault(key, [[False, 0, 1 << 60], [True, 0, 1 << 60]]):
            note[0], change = _step(piece, note[0])
            note[1] += change
            if not note[0]:
                note[2] = min(note[2], note[1])
    rows = [{"file": f, "part": p, "start": bool(i), "inside": n[0], "change": n[1], "lowest": n[2]} for (f, p), both in notes.items() for i, n in enumerate(both)]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _starts(notes: DataFrame) -> dict[tuple[str, int], tuple[bool, int, int]]:
    """For each part: whether it begins inside a text, at what level, and in which part its first object began."""
    known = {(r.file, r.part, r.start): r for r in notes.collect()}
    starts, file = {}, None
    for name, part in sorted({k[:2] for k in known}):
        if name != file:
            file, inside, level, since = name, False, 0, part
        starts[name, part] = inside, level, since
        note = known[name, part, inside]
        if level + note.lowest <= 1 or level <= 1:
            since = part
        inside, level = note.inside, level + note.change
    return starts


def _cutter(starts: dict[tuple[str, int], tuple[bool, int, int]]):
    def cut(batches) -> Iterator[pa.RecordBatch]:
        key, held, out, size = None, [], [], 0

        def row(closed: bool) -> tuple:
            return (key[0], since if open_before or not closed else None, key[1], closed, "}".join([*held, ""]))
        for new, piece in _pieces(batches):
            if new != key:
                if held:
                    out.append(row(False))
                key, held = new, []
                inside, level, since = starts[key]
                open_before = inside or level > 1
                since = since if open_before else key[1]
            held.append(piece)
            inside, change = _step(piece, inside)
            level += change
            if level == 1 and not inside:
                out.append(row(True))
                size += len(out[-1][4])
                held, open_before, since = [], False, key[1]
            if size > 1 << 22:
                yield _batch(out)
                out, size = [], 0
        if held:
            out.append(row(False))
        if out:
            yield _batch(out)
    return cut


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["file", "since", "part", "closed", "value"])


def read_json_array(spark: SparkSession, path: str, schema: str, part_bytes: int = 128 << 20) -> DataFrame:
    """Objects of one JSON array per file at ``path``, with the columns of ``schema``.

    Files are read in parts of ``part_bytes``.  Objects may be nested, share a
    line or run over several; texts may hold braces and quotes.  The objects are
    stored one per row first, so later reads are ordinary table reads.
    """
    reader = spark.newSession()  # parts must be the same in both passes, however many cores there are
    for key, value in (("maxPartitionBytes", part_bytes), ("openCostInBytes", part_bytes), ("minPartitionNum", 1)):
        reader.conf.set(f"spark.sql.files.{key}", str(value))
    pieces = reader.read.text(path, lineSep="}").select("_metadata.file_path", "_metadata.file_block_start", "value")
    starts = _starts(pieces.mapInArrow(_notes, "file string, part long, start boolean, inside boolean, change long, lowest long"))
    stored = f"{work_dir(spark, 'json-objects')}/table"
    pieces.mapInArrow(_cutter(starts), _FOUND).write.parquet(stored)

    found = spark.read.schema(_FOUND).parquet(stored)
    crossing = found.where("since IS NOT NULL").groupBy("file", "since").agg(
        F.array_sort(F.collect_list(F.struct("part", "value"))).alias("parts"), F.max("closed").alias("closed"))
    texts = found.where("since IS NULL").select("value").union(
        crossing.where("closed").select(F.array_join(F.col("parts.value"), "")))
    return texts.select(F.from_json(F.expr("substring(value, locate('{', value))"), schema).alias("o")).select("o.*")
