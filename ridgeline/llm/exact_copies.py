"""Exact duplicates by digest, with frequent digests kept out of the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.session import written

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, in null-free text; pure ASCII takes the faster built-in."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower()))


def text_digest(text: Column) -> Column:
    """SHA-256 in hex that texts share when they are equal but for the case of A-Z; null counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tracked: int = 4096, winners: int = 1024) -> DataFrame:
    """Group texts that are equal but for the case of A-Z; the largest id of a group stays.

    Frequent digests are found with a Misra-Gries sketch of ``tracked``
    counters.  At most ``winners`` of them are counted exactly and broadcast, so
    their copies are resolved where they are read; all other digests are few
    each and go through an ordinary shuffle.  The sketch decides only the route:
    every row is counted exactly on either.

    One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.
    Null text counts as empty; an empty table gives an empty result.
    """
    digests = written(docs.select(F.col(id_col).alias("doc_id"), F.unhex(text_digest(F.col(text_col))).alias("digest")),
                      "digests").withColumn("key", F.xxhash64("digest"))

    frequent = digests.agg(F.expr(f"approx_top_k(key, {winners}, {tracked})").alias("top")).select(F.explode("top.item").alias("key"))
    group = (F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    verified = (digests.join(F.broadcast(frequent), "key").groupBy("digest").agg(*group)
                .where("group_size > 1").orderBy(F.desc("group_size")).limit(winners))
    verified = written(verified, "frequent-digests")

    hot = digests.join(F.broadcast(verified), "digest").select("doc_id", "keep_id", "group_size", "digest")
    rest = digests.join(F.broadcast(verified.select("digest")), "digest", "left_anti").select("doc_id", "digest")
    groups = rest.groupBy("digest").agg(*group)
    cold = rest.join(groups, "digest").select("doc_id", "keep_id", "group_size", "digest")
    return hot.unionByName(cold).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


#: The same groups by plain grouping over the documents table.
EXACT_COPIES_SQL = """
WITH t AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents
)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""
