"""The corpus jobs over the stored tables, with their usual settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.exact_copies import exact_copies
from ridgeline.llm.languages import id_fold, identify_languages, reference_words
from ridgeline.llm.license_scan import scan_licenses
from ridgeline.llm.line_copies import drop_repeated_lines
from ridgeline.llm.merkle import folded, inclusion_proofs, proof_digest, row_digest
from ridgeline.llm.near_copies import near_copies
from ridgeline.llm.packing import pack_documents
from ridgeline.llm.phrase_index import contamination
from ridgeline.llm.text_scores import score_texts
from ridgeline.llm.token_blocks import read_token_blocks, write_token_blocks
from ridgeline.llm.token_counts import count_tokens
from ridgeline.llm.tokens import tokenizer_path
from ridgeline.llm.toxicity import score_severity
from ridgeline.llm.vector_codes import codebook_digest, compress_vectors
from ridgeline.session import work_dir, written
from ridgeline.sources.tables import load

TOKENIZER = "byte_bpe_50k.json"


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one exactly, and which copy stays."""
    return exact_copies(load(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten or more consecutive words of a benchmark item."""
    found = contamination(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens, one row per piece."""
    pieces = pack_documents(load(spark, data_dir, "documents"), tokenizer_path(TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 512 tokens."""
    counts = count_tokens(load(spark, data_dir, "documents"), tokenizer_path(TOKENIZER), f"{work_dir(spark, 'token-counts')}/cache")
    return counts.select("*", (F.col("n_tokens") > 512).alias("over_limit"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids, read them back and report each document's checksum."""
    path = f"{work_dir(spark, 'token-blocks')}/blocks"
    write_token_blocks(load(spark, data_dir, "documents"), path, tokenizer_path(TOKENIZER))
    return read_token_blocks(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are near copies of each other, directly or through others."""
    return near_copies(load(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = load(spark, data_dir, "documents")
    references = reference_words(docs.where(id_fold("doc_id", 3) != 1))
    return identify_languages(docs, references).select(
        "doc_id", (id_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    return score_severity(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license statement in the documents, with its coverage and span."""
    return scan_licenses(load(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from nine tenths of them."""
    scores = score_texts(load(spark, data_dir, "documents"), id_fold("doc_id", 10) != 0)
    return scores.select("doc_id", (id_fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle root over all documents, and whether each one still leads to it after line feeds were lost in half of them."""
    docs = load(spark, data_dir, "documents")
    about = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    leaves = docs.select("doc_id", "source", row_digest(*about, F.col("text")).alias("leaf"),
                         F.when(damaged, row_digest(*about, F.translate("text", "\n", ""))).alias("damaged"))
    proofs = inclusion_proofs(leaves).withColumn("folded_root", folded(F.coalesce("damaged", "leaf"), F.col("path")))
    return proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as eight 4-bit codes, with its own error and that of its label."""
    codes, books = compress_vectors(load(spark, data_dir, "embeddings"))
    codes = written(codes, "vector-codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the long lines that five or more of them share, each kept in one document only."""
    return drop_repeated_lines(load(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
