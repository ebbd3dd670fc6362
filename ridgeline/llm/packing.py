"""Packing documents into fixed-length training sequences by reciprocal length classes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ridgeline.llm.tokens import encoder
from ridgeline.llm.words import give_back
from ridgeline.session import ship_package

PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")

#: Pieces from this class on (shorter than a sixteenth of a sequence) are not cut further.
FINEST_CUT = 16


class HarmonicPacker:
    """Fills sequences of ``capacity`` tokens from a stream of documents.

    Class k holds pieces longer than ``capacity / (k + 1)`` and no longer than
    ``capacity / k``, and its sequences take exactly k of them.  A document
    gives whole sequences first; what remains is cut to the full length of a
    class while it is long, so that little padding is left.  Each class has one
    open sequence.  ``close`` joins the pieces of the open ones end to end and
    ends with sequences whose lengths are powers of two, which need no padding.
    """

    def __init__(self, capacity: int, first_sequence: int = 0):
        self.capacity, self._next = capacity, first_sequence
        self._open: dict[int, list[tuple]] = defaultdict(list)

    def _finish(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, len(ids) // 4, ids, total, self._next, offset
            offset += len(ids) // 4
        self._next += 1

    def add(self, doc: int, ids: bytes) -> Iterator[tuple]:
        """Take a document's ids (4 bytes each); give the pieces of every sequence that became full."""
        start, total = 0, len(ids) // 4
        while start < total:
            left = total - start
            kind = self.capacity // left if left < self.capacity else 1
            length = min(left, self.capacity // kind)
            if length == left and kind < FINEST_CUT and length < self.capacity // kind:
                kind += 1
                length = self.capacity // kind
            waiting = self._open[kind]
            waiting.append((doc, start, ids[4 * start:4 * (start + length)], total))
            if len(waiting) == kind:
                del self._open[kind]
                yield from self._finish(waiting)
            start += length

    def close(self) -> Iterator[tuple]:
        """Give the pieces of all open sequences, joined end to end and cut anew."""
        pieces = [p for kind in sorted(self._open) for p in self._open[kind]]
        self._open.clear()
        left = sum(len(p[2]) // 4 for p in pieces)
        pieces.reverse()
        while left:
            size = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= size
            taken = []
            while size:
                doc, start, ids, total = pieces.pop()
                length = min(size, len(ids) // 4)
                taken.append((doc, start, ids[:4 * length], total))
                if 4 * length < len(ids):
                    pieces.append((doc, start + length, ids[4 * length:], total))
                size -= length
            yield from self._finish(taken)


def _packer(tokenizer: str, capacity: int, end_id: int, rows: int = 4096):
    end = end_id.to_bytes(4, "little")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def pack(batches):
        encode = encoder(tokenizer).encode
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 32)
        ready: list[tuple] = []

        def table():
            columns = list(zip(*ready, strict=True)) or [()] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ready.extend(packer.add(doc, encode(text.as_py() or "") + end))
                if len(ready) >= rows:
                    yield table()
                    ready.clear()
        ready.extend(packer.close())
        yield table()
        ready.clear()
        give_back()
    return pack


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize every whole text, end it with ``end_id`` and pack it into sequences.

    Each task packs the documents it reads, so nothing is shuffled and no
    sequence spans tasks.  One row per piece of a document: ``start`` is its
    place in the document, ``offset`` its place in sequence ``sequence_id``,
    ``ids`` its tokens as little-endian unsigned 32-bit integers.  Null text
    counts as empty and still gives the end token.
    """
    ship_package(docs.sparkSession)
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        _packer(tokenizer, capacity, end_id), PIECE_SCHEMA)
