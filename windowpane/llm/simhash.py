"""Near-duplicate texts by SimHash fingerprints, found without missing a pair.

A fingerprint has 64 bits, each set where most of the text's word shingles have it
set in their hash, so that similar texts differ in few bits.  Pairs within a radius
are found with covering masks.  Each bit position gets a label of ``radius + 1``
bits, and each mask keeps the positions whose label has an odd number of bits in
common with the mask's own number.  The labels of ``radius`` differing bits can't
span all numbers, so there always is a mask that drops all of them, and under it the
two fingerprints are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from windowpane.llm.components import connected_components
from windowpane.llm.encoding import bound_batches
from windowpane.llm.similar_texts import block_starts, each_two_lots, whole_blocks
from windowpane.runtime import shared_root

BITS = 64
SEED = 42               # of the shingles' XXH64
SHINGLE_WORDS = 4
RADIUS = 4
CHUNK_SHINGLES = 1 << 16  # bits of so many shingles are counted at a time
BLOCK_PRINTS = 4096     # fingerprints compared in a task come from two lots of about this size


def fingerprint(text: str | None, length: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text's shingles of lower-cased (A-Z) words, repeats included.

    A text of fewer words has its whole word sequence as the only shingle; a null or
    blank one has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    length = min(length, len(words))
    starts, ends = starts[:len(words) - length + 1].tolist(), ends[length - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), CHUNK_SHINGLES):
        part = slice(at, at + CHUNK_SHINGLES)
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[part], ends[part])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * ones > len(starts)).tolist())


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Masks of which one at least drops any ``radius`` bits, whichever they are."""
    numbers = range(1, 2 << radius)
    labels = [numbers[bit % len(numbers)] for bit in range(BITS)]
    return [sum(1 << bit for bit, label in enumerate(labels) if (label & number).bit_count() % 2) for number in numbers]


def near_fingerprints(docs: DataFrame, radius: int = RADIUS, length: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint of each text and the group of texts that it belongs to.

    Returns ``doc_id``, ``fingerprint`` (a signed long with its 64 bits) and
    ``component_id``: the smallest ``doc_id`` that links between fingerprints of at
    most ``radius`` differing bits reach, the text's own included.  There is one row
    for each input row; repeated rows link, and so do all texts without words.  A row
    without a ``doc_id`` belongs to a group like any other, whose ``component_id`` is
    null if none of its rows has one.  Texts of any length count whole; other columns
    are dropped, and an empty table gives no rows.
    """
    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(text, length) for text in texts], np.uint64).view(np.int64))

    bound_batches(docs.sparkSession)
    shared_root(docs.sparkSession)
    found = docs.select(F.col("doc_id").cast("long"), prints("text").alias("fingerprint")).checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    linked = connected_components(near_links(distinct.select(F.col("fingerprint").alias("id")), radius))
    groups = (distinct.join(linked, F.col("fingerprint") == F.col("id"), "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return (found.join(groups.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints (``id``, distinct longs) within the radius."""
    masks = [F.struct(F.lit(number).alias("mask"), F.col("id").bitwiseAND(F.lit(_signed(mask))).alias("masked"))
             for number, mask in enumerate(covering_masks(radius))]
    bucket = ["mask", "masked"]
    holders = F.count("*").over(Window.partitionBy(*bucket))
    shared = (prints.select("id", F.explode(F.array(*masks)).alias("bucket")).select("id", "bucket.*")
              .withColumn("holders", holders).where("holders > 1")
              .select("id", F.xxhash64(*bucket).alias("bucket"), F.ceil(F.col("holders") / BLOCK_PRINTS).alias("lots")))
    block = ["bucket", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_blocks(batches, block):
            ids, bounds = batch["id"].to_numpy(), block_starts(batch, block)
            links = [near_pairs(ids[start:end], radius) for start, end in zip(bounds, [*bounds[1:], len(ids)])]
            yield pd.DataFrame(np.concatenate(links), columns=["a", "b"])

    return (each_two_lots(shared, "id", "bucket").select(*block, "id").repartition(*block)
            .sortWithinPartitions(*block).mapInPandas(compare, "a long, b long"))


def near_pairs(prints: np.ndarray, radius: int) -> np.ndarray:
    """Pairs of fingerprints that connect all those of at most ``radius`` differing bits."""
    label, links = np.arange(len(prints)), [np.zeros((0, 2), np.int64)]
    bits = prints.view(np.uint64)
    for a in range(len(prints) - 1):
        near = a + 1 + np.flatnonzero(np.bitwise_count(bits[a + 1:] ^ bits[a]) <= radius)
        if not len(near):
            continue
        others, first = np.unique(label[near], return_index=True)
        new = others != label[a]
        if new.any():
            links.append(np.column_stack([np.full(new.sum(), prints[a]), prints[near[first[new]]]]))
            label[np.isin(label, others)] = label[a]
    return np.concatenate(links)


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits
