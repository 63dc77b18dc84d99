"""Fingerprints of texts as multisets of paragraphs that can be added and subtracted.

Each paragraph (a line with a word) is hashed to a wide vector, and a text's
fingerprint is the sum of its paragraphs' vectors, each lane modulo 2**32.  The order of the paragraphs therefore doesn't matter, and inserting or
deleting one adds or subtracts its vector without reading the rest of the text.

The first lanes are random for every paragraph and tell whether two multisets
are equal.  The others sum a sign for each pair of neighbouring words, so
that texts sharing many pairs get similar sums and can be compared.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowpane.llm import words
from windowpane.llm.encoding import bound_batches

EXACT_LANES = 32
LIKENESS_LANES = 128
_EXACT_BYTES = 4 * EXACT_LANES
_LINE_END = np.uint64(0x2545F4914F6CDD1D)
NEIGHBOURS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")


def fingerprint(text: str | None) -> bytes:
    """Fingerprint of a text; a null, empty or blank one has all lanes 0."""
    data = words.as_bytes(text or "")
    starts, ends = words.word_bounds(data)
    if not len(starts):
        return bytes(_EXACT_BYTES + 4 * LIKENESS_LANES)
    breaks = np.flatnonzero(data == ord("\n"))
    line = np.searchsorted(breaks, starts)
    raw, cuts = data.tobytes(), [-1, *breaks.tolist(), len(data)]
    digests = [hashlib.shake_128(raw[cuts[k] + 1:cuts[k + 1]]).digest(_EXACT_BYTES) for k in _paragraphs(line)]
    exact = np.frombuffer(b"".join(digests), "<u4").reshape(-1, EXACT_LANES).sum(axis=0, dtype="<u4")

    hashes = words.word_hashes(data, starts, ends)
    following = np.append(hashes[1:], _LINE_END)
    following[np.flatnonzero(np.diff(line))] = _LINE_END
    pairs = words.mixed(hashes * np.uint64(3) + following)
    signs = (pairs >> np.uint64(63)).astype(np.int64) * 2 - 1
    sums = np.bincount((pairs % np.uint64(LIKENESS_LANES)).astype(np.int64), signs, LIKENESS_LANES)
    return exact.tobytes() + sums.astype(np.int64).astype("<i4").tobytes()


def _paragraphs(line: np.ndarray) -> list[int]:
    """Numbers of the lines with a word, repeats removed (``line`` is sorted)."""
    return line[np.flatnonzero(np.diff(line, prepend=-1))].tolist()


def combined(first: bytes, second: bytes, sign: int = 1) -> bytes:
    """Fingerprint with the second's paragraphs inserted (or deleted, for sign -1)."""
    a, b = np.frombuffer(first, "<u4"), np.frombuffer(second, "<u4")
    return (a + b if sign > 0 else a - b).tobytes()


def likeness(first: bytes, second: bytes) -> float:
    """How alike two texts are by their fingerprints: 1 for equal multisets, about 0 for unrelated ones."""
    if first == second:
        return 1.0
    a, b = (np.frombuffer(x[_EXACT_BYTES:], "<i4").astype(float) for x in (first, second))
    size = np.sqrt((a @ a) * (b @ b))
    return float(min(max(a @ b / size, 0.0), 1.0)) if size else 0.0


def fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with the binary column ``fingerprint`` added (or replaced)."""
    @F.pandas_udf("binary")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(fingerprint)

    bound_batches(docs.sparkSession)
    return docs.withColumn("fingerprint", of("text"))


def compare_with_edits(docs: DataFrame, buckets_a_partition: int = 8) -> DataFrame:
    """Fingerprint every text and an edited form of it, and measure how alike they are.

    The edited form has the last half of the text replaced by as much of the
    start of the next document, in descending order of ``doc_id`` (the last is
    followed by the first).  Returns the NEIGHBOURS columns, one row for each
    row with a ``doc_id``; fingerprints are in base64, and ``near_edited`` and
    ``near_next`` compare the text with its edited form and with the next
    document.  A null text counts as empty.  Of rows that share a ``doc_id``,
    any may come first.

    The texts are shuffled once, into ranges of ``doc_id``; the document that
    follows a range's last one is sent along.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    buckets = buckets_a_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / buckets for k in range(1, buckets)]
    bounds = np.unique(docs.approxQuantile("doc_id", shares, 0.1 / buckets)).astype(np.int64)

    @F.pandas_udf("int")
    def bucket_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(np.int64)), dtype="int32")

    # Each range's highest document follows the next higher range's lowest one.
    heads = docs.select("doc_id", bucket_of("doc_id").alias("bucket")).groupBy("bucket").agg(F.max("doc_id").alias("head")).collect()
    heads = sorted((row.bucket, row["head"]) for row in heads)
    follows = {head: heads[(k + 1) % len(heads)][0] for k, (_, head) in enumerate(heads)}

    @F.pandas_udf("array<struct<bucket: int, guest: boolean>>")
    def places(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, ids.to_numpy(np.int64)).tolist()
        return pd.Series([[{"bucket": bucket, "guest": False}] + (
            [{"bucket": follows[doc], "guest": True}] if doc in follows else [])
            for bucket, doc in zip(own, ids.tolist())])

    ranges = (docs.select("doc_id", "text", F.explode(places("doc_id")).alias("place"))
              .select("doc_id", "text", "place.*").repartition("bucket")
              .sortWithinPartitions("bucket", "guest", F.desc("doc_id")))
    return ranges.mapInPandas(_compare_neighbours, NEIGHBOURS)


def _compare_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each row with the one after it; a guest only follows, and ends its range."""
    names = [column.split()[0] for column in NEIGHBOURS.split(", ")]
    last = None
    for batch in batches:
        rows = []
        for doc_id, text, guest in zip(batch["doc_id"].tolist(), batch["text"], batch["guest"]):
            text = text or ""
            mark = fingerprint(text)
            if last:
                rows.append(_compared(*last, text, mark))
            last = None if guest else (doc_id, text, mark)
        yield pd.DataFrame(rows, columns=names)


def _compared(doc_id: int, text: str, mark: bytes, next_text: str, next_mark: bytes) -> tuple:
    half = len(text) // 2
    edited = text[:len(text) - half] + next_text[:half]
    edited_mark = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), base64.b64encode(mark).decode(),
            base64.b64encode(edited_mark).decode(), likeness(mark, edited_mark), likeness(mark, next_mark))
