"""Drop long lines that many documents repeat, such as menus, notices and copied passages.

Two Bloom filters of fixed size hold the lines seen at least once and at least
twice.  Each task reports the filter positions of its own lines; merged by
segment, a position that two tasks report, or one task twice, counts as seen
twice.  Only lines that the second filter suspects are shuffled, as digests.
They are counted exactly, and the largest document that holds one keeps it.

The most frequent of these lines, a bounded number, are known to all tasks and
dropped where a text is read.  Texts are only moved for the rarer ones.

The filters decide only what is shuffled.  With many more lines than positions
most lines are suspected, at 16 bytes each, and the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.marks import split_by_keys
from ridgeline.session import ship_package, written

#: Bits of a filter position: 2 ** 28 positions take 32 MB in each worker.  A segment of them is merged at once.
POSITION, SEGMENT = 28, 22
#: Lines that a task holds before it reports them.
WINDOW = 1 << 19
#: Repeated lines that all tasks know, at 24 bytes each.
FREQUENT = 1 << 16

_BLANKS = " \t\n\v\f\r"


def _digest(line: str, least: int) -> bytes | None:
    """Digest of a line without outer blanks and the case of A-Z, if it has at least ``least`` characters."""
    key = line.strip(_BLANKS)
    return hashlib.blake2b(key.encode().lower(), digest_size=16).digest() if len(key) >= least else None


def _long_lines(texts: pa.Array, least: int) -> Iterator[set[bytes]]:
    for text in texts.to_pylist():
        yield {d for line in (text or "").split("\n") if (d := _digest(line, least))}


def _positions(digests: np.ndarray) -> np.ndarray:
    """The two filter positions of each digest."""
    return digests.view("<u4").reshape(-1, 4)[:, :2] >> np.uint32(32 - POSITION)


def _reporter(least: int):
    """Filter positions of a task's lines by segment: of all of them, and of those that it saw twice."""
    def report(held: list[bytes]) -> pa.RecordBatch:
        lines, counts = np.unique(np.frombuffer(b"".join(held), "V16"), return_counts=True)
        found = [np.unique(_positions(x)) for x in (lines, lines[counts > 1])]
        cuts = [np.searchsorted(x, np.arange((1 << POSITION - SEGMENT) + 1, dtype=np.uint64) << np.uint64(SEGMENT)) for x in found]
        cells = [[x[a:b].tobytes() for a, b in zip(c[:-1], c[1:], strict=True)] for x, c in zip(found, cuts, strict=True)]
        batch = pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells[0]))), *(pa.array(c, pa.binary()) for c in cells)], ["segment", "once", "twice"])
        return batch.filter(pa.array([bool(c) for c in cells[0]]))

    def positions(batches) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        for batch in batches:
            for lines in _long_lines(batch.column(0), least):
                held += lines
                if len(held) > WINDOW:
                    yield report(held)
                    held = []
        if held:
            yield report(held)
    return positions


def _merged(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The second filter's bits of one segment."""
    once, twice = np.zeros((2, 1 << SEGMENT), bool)
    for batch in batches:
        for first, second in zip(batch.column("once"), batch.column("twice"), strict=True):
            at, again = (np.frombuffer(x.as_buffer(), "<u4") & np.uint32((1 << SEGMENT) - 1) for x in (first, second))
            twice[at] |= once[at]
            once[at] = twice[again] = True
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([np.packbits(twice).tobytes()], pa.binary())], ["segment", "bits"])


def _suspects(least: int, bits: np.ndarray):
    """Digests of the lines that the second filter holds, with their documents."""
    def suspected(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = list(_long_lines(batch.column("text"), least))
            digests = np.frombuffer(b"".join(d for own in lines for d in own), "V16")
            at = _positions(digests)
            seen = ((bits[at >> np.uint32(3)] >> (7 - (at & np.uint32(7))).astype(np.uint8)) & 1).all(axis=1)
            rows = pa.array(np.repeat(np.arange(len(lines)), [len(own) for own in lines])[seen])
            found = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(rows), [None, pa.py_buffer(digests[seen].tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(rows), batch.column("nameless").take(rows), found.cast(pa.binary())],
                                             ["doc_id", "nameless", "line"])
    return suspected


def _cutter(least: int, keepers: dict[bytes, int]):
    """Drop the lines that another document keeps, and those listed as lost."""
    def kept(doc: int | None, text: str, lost: list[bytes] | None) -> tuple[int, int, str]:
        lines, lost = text.split("\n"), set(lost or ())
        digests = [_digest(x, least) for x in lines]
        rest = [x for x, d in zip(lines, digests, strict=True) if d is None or d not in lost and keepers.get(d, doc) == doc]
        return len(lines), len(lines) - len(rest), "\n".join(rest)

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [kept(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "lost")), strict=True)]
            columns = [pa.array([r[c] for r in rows], kind) for c, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_lines", "n_dropped", "text"])
    return cut


def drop_repeated_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove lines of at least ``least_chars`` characters that occur in at least ``least_docs`` documents.

    Lines are compared without blanks at their ends and without the case of A-Z.
    The document with the largest id that holds such a line keeps all its
    occurrences.  One row per input row: ``doc_id, n_lines`` (before)``,
    n_dropped, text`` (what is left).

    Null text counts as empty, which is one empty line.  Rows that share an id
    count as one document.  Rows without an id count as none, but lose the
    lines that others repeat.  An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(docs[text_col], F.lit(""))
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), text.alias("text"),
                        F.when(docs[id_col].isNull(), F.sha2(text, 256)).alias("nameless"))

    segments = (texts.select("text").mapInArrow(_reporter(least_chars), "segment long, once binary, twice binary")
                .groupBy("segment").applyInArrow(_merged, "segment long, bits binary").toArrow())
    bits = np.zeros((1 << POSITION - SEGMENT, 1 << SEGMENT - 3), np.uint8)
    for segment, part in zip(segments["segment"].to_pylist(), segments["bits"], strict=True):
        bits[segment] = np.frombuffer(part.as_buffer(), np.uint8)

    suspects = written(texts.mapInArrow(_suspects(least_chars, bits.ravel()), "doc_id long, nameless string, line binary"), "suspected-lines")
    repeated = written(suspects.groupBy("line").agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
                       .where(F.col("n_docs") >= least_docs), "repeated-lines")
    frequent = repeated.orderBy(F.desc("n_docs"), "line").limit(FREQUENT).select("line", "keeper").toArrow()
    keepers = dict(zip(frequent["line"].to_pylist(), frequent["keeper"].to_pylist(), strict=True))
    rare = suspects.join(F.broadcast(docs.sparkSession.createDataFrame(frequent.select(["line"]))), "line", "left_anti")
    lost = written(rare.join(repeated, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
                   .groupBy("doc_id", "nameless").agg(F.collect_set("line").alias("lost")), "lost-lines")

    here, moved = split_by_keys(texts, lost, "doc_id", "nameless")
    lost = lost.select(F.col("doc_id").alias("of"), F.col("nameless").alias("of_nameless"), "lost")
    same = F.col("doc_id").eqNullSafe(F.col("of")) & F.col("nameless").eqNullSafe(F.col("of_nameless"))
    rows = here.select("doc_id", "text", F.lit(None).cast("array<binary>").alias("lost")).union(moved.join(lost, same, "left").select("doc_id", "text", "lost"))
    return rows.mapInArrow(_cutter(least_chars, keepers), "doc_id long, n_lines long, n_dropped long, text string")
