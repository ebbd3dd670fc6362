"""Token counts kept in a cache that is keyed by content and tokenizer version."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.tokens import encoder, file_digest
from ridgeline.session import ship_package

CACHE_SCHEMA = "digest binary, version string, n_tokens long"


def _counter(path: str, version: str):
    def count(batches):
        encode = encoder(path).encode
        for batch in batches:
            counts = [len(encode(t)) // 4 for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array([version] * len(counts), pa.string()), pa.array(np.array(counts, np.int64))],
                ["digest", "version", "n_tokens"])
    return count


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text, encoding each distinct text at most once ever.

    ``cache`` is a folder of Parquet files that all executors share; it is made
    at the first call.  Texts are looked up by their SHA-256 (null counts as
    empty) together with the SHA-256 of the tokenizer file, so another
    tokenizer never sees old counts.  Only texts without a stored count are
    encoded, each distinct one once, and their counts are appended.

    One row per input row: ``doc_id, n_bytes, n_tokens``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    version = file_digest(tokenizer)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("version") == version)
    wanted = keyed.select("digest", "text")
    if not stored.isEmpty():
        wanted = wanted.join(stored, "digest", "left_anti")
    misses = wanted.groupBy("digest").agg(F.first("text").alias("text"))
    misses.mapInArrow(_counter(tokenizer, version), CACHE_SCHEMA).write.mode("append").parquet(cache)

    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("version") == version)
    counts = stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return (keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
            .join(counts, "digest").select("doc_id", "n_bytes", "n_tokens"))
