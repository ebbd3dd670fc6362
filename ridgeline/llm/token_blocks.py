"""Token ids on disk: each id in the fewest bits that the vocabulary needs.

A dataset is a folder of Parquet files whose rows are blocks.  A block holds
whole documents: their ids and ends, and one bit-packed payload that numpy
unpacks at once.  ``part`` and ``block`` order the blocks; ``first`` is the
number of ids before a block in its part, so any position can be found from the
small columns alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.tokens import encoder
from ridgeline.session import ship_package

BLOCK_SCHEMA = ("part long, block long, first long, n_ids long, bits int, doc_ids array<long>, ends array<long>, payload binary")


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids of at most ``bits`` bits each, eight ids to ``bits`` bytes, lowest bits first."""
    rows = -(-len(ids) // 8)
    lanes = np.zeros(rows * 8, dtype=np.uint64)
    lanes[:len(ids)] = ids
    lanes = lanes.reshape(rows, 8)
    out = np.zeros((rows, bits), dtype=np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        value = lanes[:, lane] << np.uint64(shift)
        for i in range(-(-(bits + shift) // 8)):
            out[:, byte + i] |= (value >> np.uint64(8 * i)).astype(np.uint8)
    return out.tobytes()


def unpack_bits(payload: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a payload made by ``pack_bits``."""
    packed = np.frombuffer(payload, dtype=np.uint8).reshape(-1, bits)
    out = np.empty((len(packed), 8), dtype="<u4")
    mask = np.uint64((1 << bits) - 1)
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        value = np.zeros(len(packed), dtype=np.uint64)
        for i in range(-(-(bits + shift) // 8)):
            value |= packed[:, byte + i].astype(np.uint64) << np.uint64(8 * i)
        out[:, lane] = (value >> np.uint64(shift)) & mask
    return out.reshape(-1)[:count]


def _writer(tokenizer: str, end_id: int, block_ids: int):
    end = end_id.to_bytes(4, "little")

    def blocks(batches) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        bits = max(1, (model.size - 1).bit_length())
        part, number, first = TaskContext.get().partitionId(), 0, 0
        docs: list[int] = []
        ends: list[int] = []
        held: list[bytes] = []

        def block():
            ids = np.frombuffer(b"".join(held), dtype="<u4")
            row = {"part": part, "block": number, "first": first, "n_ids": len(ids), "bits": bits,
                   "doc_ids": docs, "ends": ends, "payload": pack_bits(ids, bits)}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int64()), ("block", pa.int64()), ("first", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()),
                ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("payload", pa.binary())]))

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held.append(model.encode(text.as_py() or "") + end)
                docs.append(doc)
                ends.append((ends[-1] if ends else 0) + len(held[-1]) // 4)
                if ends[-1] >= block_ids:
                    yield block()
                    number, first = number + 1, first + ends[-1]
                    docs, ends, held = [], [], []
        if docs:
            yield block()
    return blocks


def write_token_blocks(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, block_ids: int = 1 << 18,
                       id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write blocks in ascending id order.

    Null text counts as empty.  A block closes once it holds ``block_ids`` ids;
    a longer document has a block of its own length.
    """
    ship_package(docs.sparkSession)
    ordered = (docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(_writer(tokenizer, end_id, block_ids), BLOCK_SCHEMA).write.parquet(path)


def _unpacked(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, first, count, bits, docs, ends, payload = (batch.column(c)[row] for c in (
                "part", "first", "n_ids", "bits", "doc_ids", "ends", "payload"))
            ids = unpack_bits(payload.as_buffer(), bits.as_py(), count.as_py())
            stops = np.asarray(ends.values, dtype=np.int64)
            starts = np.concatenate([[0], stops[:-1]])
            texts = pa.BinaryArray.from_buffers(pa.large_binary(), len(stops), [
                None, pa.py_buffer(np.concatenate([[0], stops * 4])), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(stops), part.as_py())), docs.values, pa.array(starts + first.as_py()),
                 pa.array(stops - starts), texts.cast(pa.binary())],
                ["part", "doc_id", "start", "n_tokens", "ids"])


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset back: ``doc_id, start, n_tokens, ids``, with ``start`` counted over the whole dataset.

    The broadcast table has one row per part that was written.
    """
    ship_package(spark)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    docs = blocks.mapInArrow(_unpacked, "part long, doc_id long, start long, n_tokens long, ids binary")
    return docs.join(F.broadcast(before), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
