"""Encode whole texts with a word-level BPE vocabulary, and decode them again."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windowpane.llm.word_bpe import encoder

_BATCH_BYTES = "4m"


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of bounded size, however long they are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)


def encode_text(text: Column, tokenizer: str) -> Column:
    """Ids of the whole text as binary: little-endian unsigned 32-bit integers.

    A null text has no ids.  ``tokenizer`` is the path of the tokenizer file,
    which every executor must be able to read.
    """
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode_one = encoder(tokenizer).encode
        for texts in batches:
            yield texts.map(encode_one)

    return encode(text)


def decode_ids(ids: Column, tokenizer: str) -> Column:
    """Text of binary ids, as the tokenizers library decodes them."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode_one = encoder(tokenizer).decode
        for series in batches:
            yield series.map(lambda ids: decode_one(ids or b""))

    return decode(ids)


def count_tokens(text: Column, tokenizer: str) -> Column:
    """Number of ids of the whole text; 0 for a null text."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode_one = encoder(tokenizer).encode
        for texts in batches:
            yield texts.map(lambda text: len(encode_one(text)) // 4).astype("int64")

    return count(text)


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode each document's text, decode the ids and keep digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the
    decoded text in UTF-8), one row for each input row; other columns are
    dropped.  A null text counts as empty.  Ids and decoded text stay on the
    worker, so that only the digests travel back.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = encoder(tokenizer)

        def of(text):
            ids = bpe.encode(text)
            return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()

        for texts in batches:
            yield pd.DataFrame([of(text) for text in texts], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    bound_batches(docs.sparkSession)
    return docs.select("doc_id", digests("text").alias("digests")).select("doc_id", "digests.*")
