"""Tell most rows that a set of keys does not concern apart from the rest, where they are read.

Keys are marked in a bitmap of fixed size, which every task gets.  A row whose
slot is not marked has none of the keys, so only the others need an exact
join, and long texts stay where they are.  With more keys than slots most rows
go through the join; the result is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words of the bitmap: at most 8 MB of bits, or about 32 MB as a broadcast table.
WORDS = 1 << 19


def _slot(columns: tuple[Column, ...]) -> tuple[Column, Column]:
    code = F.xxhash64(*columns)
    return F.pmod(code, F.lit(WORDS)), F.shiftrightunsigned(code, 58).cast("int")


def split_by_keys(df: DataFrame, keys: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` that match no row of ``keys`` in ``columns``, and those that may.  Nulls match nulls."""
    word, bit = _slot(tuple(keys[c] for c in columns))
    marked = keys.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    word, bit = _slot(tuple(df[c] for c in columns))
    found = df.join(F.broadcast(marked), word == F.col("_word"), "left")
    hit = F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 1
    return found.where(~hit).select(df.columns), found.where(hit).select(df.columns)


def without_keys(df: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """Rows of ``df`` that match no row of ``keys`` in ``columns``; a row with a null there stays."""
    clear, rest = split_by_keys(df, keys, *columns)
    return clear.unionByName(rest.join(keys.select(*columns).distinct(), list(columns), "left_anti").select(df.columns))
