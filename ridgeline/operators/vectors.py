"""Build ML sparse vectors from long (row, slot, value) tables."""

from __future__ import annotations

from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sparse_vectors(long_df: DataFrame, id_col: str, slot_col: str, value_col: str, size: int,
                   out_col: str) -> DataFrame:
    """One sparse vector of ``size`` slots per id, from its (slot, value) rows.

    Entries are gathered per id (bounded by that id's non-zero count) and the
    vector object is built by a small Python function per id.
    """
    grouped = long_df.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col(slot_col).cast("int").alias("i"),
                                             F.col(value_col).cast("double").alias("v")))).alias("_e"))

    @F.udf(VectorUDT())
    def to_vec(entries):
        return SparseVector(size, [e["i"] for e in entries], [e["v"] for e in entries])

    return grouped.select(id_col, to_vec("_e").alias(out_col))
