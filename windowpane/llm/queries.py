"""Each corpus operator applied to a folder of tables, with production settings.

Every function takes the session and the folder that holds the tables as
Parquet (``documents``, ``pages``, ``embeddings``), works on all rows and whole texts, and
returns the operator's full result.  The folder of tokenizer files comes from
the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowpane.llm import (encoding, length_histogram, multiset_hash, packing, page_text, quality, secrets,
                            sharding, simhash, similar_texts, spelling, vector_codes)
from windowpane.llm import repeated_passages as passages


def word_tokenizer() -> str:
    """Path of the word-level BPE vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return encoding.round_trip_digests(_table(spark, tables_dir, "documents"), word_tokenizer())


def token_length_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token totals of the corpus for every context limit."""
    documents = _table(spark, tables_dir, "documents")
    return length_histogram.suffix_totals(length_histogram.length_histogram(documents, word_tokenizer()))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row for each piece."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality metrics of every document and whether the rules and its host's record keep it."""
    judged = quality.judged_documents(_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards of equal row counts."""
    placed = sharding.assign_shards(_table(spark, tables_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts, a digest of the plain ones, and all spans."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *[secrets.count_kind(F.col("secrets"), kind).alias(f"n_{kind}") for kind in secrets.SECRETS],
        F.sha2(secrets.span_list(F.col("secrets")), 256).alias("base_sha256"),
        secrets.span_list(F.array_sort(F.concat("secrets", "linked"))).alias("spans"))


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paragraph-multiset fingerprints of every document and of an edited form of it."""
    return multiset_hash.compare_with_edits(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.main_texts(_table(spark, tables_dir, "pages"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are 85 percent alike or more."""
    return similar_texts.similar_documents(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that several documents hold, with the cluster they belong to."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents"))


def near_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of every document, and the documents reached by fingerprints that differ in 4 bits or fewer."""
    found = simhash.near_fingerprints(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every usable vector, with a digest of the codebooks fitted to all of them."""
    compressed = vector_codes.compress_vectors(_table(spark, tables_dir, "embeddings"))
    return compressed.codes.select("vec_id", "code", "error", "label_error", F.lit(compressed.digest()).alias("codebooks_sha256"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frequent word of the documents, with the usual form of its spelling."""
    return spelling.spelling_variants(_table(spark, tables_dir, "documents"))
