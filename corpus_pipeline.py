"""From raw documents to packed training sequences, in five stages.

Rejected documents are marked in a bitmap of fixed size, so texts are only moved
for the few documents whose slot is marked.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the
stages before it kept.  All but the last return rows of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.exact_copies import exact_copies, text_digest
from ridgeline.llm.languages import UNKNOWN, identify_languages, reference_words
from ridgeline.llm.marks import split_by_keys, without_keys
from ridgeline.llm.near_copies import near_copies
from ridgeline.llm.packing import pack_documents
from ridgeline.llm.phrase_index import contamination
from ridgeline.llm.queries import TOKENIZER
from ridgeline.llm.tokens import tokenizer_path
from ridgeline.session import written
from ridgeline.sources.tables import load


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """The documents whose ids are not in ``rejected``, which is stored as ``name``; documents without an id stay."""
    return without_keys(docs, written(rejected.select("doc_id"), name), "doc_id")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null text and text without a letter."""
    found = identify_languages(docs, reference_words(docs))
    return _without(docs, found.where(F.col("lang_pred") == UNKNOWN), "unknown-languages")


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal texts; documents without an id stay.

    A document is known by its id and text together: a row that is there twice
    is kept once, and different texts under one id are judged each on its own.
    """
    key = ["doc_id", "_digest"]
    copies = written(exact_copies(docs).where("doc_id IS NOT NULL").groupBy("doc_id", F.col("text_sha256").alias("_digest")).agg(
        F.first("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows")).where("NOT _kept OR _rows > 1"), "copies")
    single, others = split_by_keys(docs.withColumn("_digest", text_digest(F.col("text"))), copies, *key)
    others = others.join(copies, key, "left")
    repeated = others.where("_kept").dropDuplicates(key)
    return single.select(docs.columns).unionByName(others.where("_kept IS NULL").unionByName(repeated).select(docs.columns))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, near_copies(docs).where("component_id != doc_id"), "near-copies")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten or more consecutive words of a benchmark item."""
    return _without(docs, contamination(docs, load(spark, data_dir, "benchmark")).where("contaminated"), "contaminated")


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences, one row per piece with its token ids."""
    return pack_documents(docs, tokenizer_path(TOKENIZER))


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", one_of_near_copies),
    ("benchmark passages", without_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each result is stored before the next stage reads it."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
