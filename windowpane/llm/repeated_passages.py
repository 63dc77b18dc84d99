"""Find and remove passages that other documents hold too, word for word or nearly so.

A paragraph here is the shortest run of whole sentences with a given number of
words, and one starts at every sentence that isn't very short.  Where a run of
RUN_WORDS words holds none of these, its word with the smallest hash starts one.
All this depends on the words of the run alone, so a passage of that length holds
paragraphs of its own wherever it stands in a document, whatever surrounds it.

Paragraphs get MinHash values, grouped into bands, and a digest as one more
band.  Equal digests are equal paragraphs; one of these stands for all when those
that agree in a band are compared, each with each, by exact Jaccard similarity.
Connected paragraphs form a cluster, of which the first stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windowpane.llm import words
from windowpane.llm.components import connected_components
from windowpane.llm.encoding import bound_batches
from windowpane.llm.similar_texts import block_starts, each_two_lots, whole_blocks
from windowpane.runtime import new_run_folder, write_step

PARAGRAPH_WORDS = 25
RUN_WORDS = 2 * PARAGRAPH_WORDS  # every run of so many words holds a whole paragraph
SHINGLE_WORDS = 5
PERCENT = 80
SENTENCE_WORDS = 5  # a paragraph starts at a sentence of this many words or more,
SHORT_SHARE = 4     # and at one in this many of the shorter ones
# Four bands of two values: paragraphs of similarity 0.8 collide with probability
# 0.98 and those of 0.9 with 0.999; of those with 0.1 or less, one pair in 25
# collides at most.
BANDS = 4
BAND_VALUES = 2
FEW_PARAGRAPHS = 12
BLOCK_PARAGRAPHS = 512  # paragraphs compared together come from two lots of about this size
PLACE = ["doc_id", "mark", "start", "end"]
_SEEDS = words.mixed(np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64)) | np.uint64(1)
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?:;|")] = True


class Paragraphs:
    """The paragraphs of a text: where they start and end, by word and by code point."""

    def __init__(self, text: str | None):
        data = words.as_bytes(text or "")
        starts, ends = words.word_bounds(data)
        self.hashes = words.word_hashes(data, starts, ends)
        if len(starts) < PARAGRAPH_WORDS:
            self.first = self.end = self.char_start = self.char_end = np.zeros(0, np.int64)
            return
        lines = np.cumsum(data == ord("\n"))[starts]
        last = np.append(_ENDS_SENTENCE[data[ends[:-1] - 1]] | (lines[1:] > lines[:-1]), True)
        self.first, self.end = _with_bare_runs(*_whole_sentences(np.flatnonzero(last) + 1, self.hashes), self.hashes)
        points = np.cumsum((data & 0xC0) != 0x80)  # code points up to and with each byte
        self.char_start, self.char_end = points[starts[self.first]] - 1, points[ends[self.end - 1] - 1]

    def band_keys(self) -> np.ndarray:
        """Keys of each paragraph (row): the digest of its shingles, then each band's."""
        if not len(self.first):
            return np.zeros((0, 1 + BANDS), np.uint64)
        shingles = words.run_hashes(self.hashes, SHINGLE_WORDS)
        # reduceat takes the minimum between each two bounds; every other one is a paragraph.
        bounds = np.column_stack([self.first, self.end - SHINGLE_WORDS + 1]).ravel()
        keys = np.zeros((len(self.first), 1 + BANDS), np.uint64)
        keys[:, 0] = words.mixed(np.add.reduceat(np.append(words.mixed(shingles), np.uint64(0)), bounds)[::2])
        folded = np.append(shingles ^ (shingles >> np.uint64(32)), np.uint64(0))
        least = np.minimum.reduceat(_SEEDS[:, None] * folded, bounds, axis=1)[:, ::2].reshape(BANDS, BAND_VALUES, -1)
        bands = np.zeros((BANDS, len(self.first)), np.uint64)
        for k in range(BAND_VALUES):
            bands = words.mixed(bands + least[:, k] + np.arange(1, BANDS + 1, dtype=np.uint64)[:, None])
        keys[:, 1:] = bands.T
        return keys


def _whole_sentences(sentence_ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and ends of the paragraphs that start at a sentence; none is longer than RUN_WORDS."""
    first = np.append(0, sentence_ends[:-1])
    long = (sentence_ends - first >= SENTENCE_WORDS) | (hashes[first] % np.uint64(SHORT_SHARE) == 1)
    first = first[long & (first + PARAGRAPH_WORDS <= len(hashes))]
    return first, np.minimum(sentence_ends[np.searchsorted(sentence_ends, first + PARAGRAPH_WORDS)], first + RUN_WORDS)


def _with_bare_runs(first: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The paragraphs, and one more for each run of RUN_WORDS words that holds none.

    What stands next to a run decides whether a sentence starts or ends at its
    edge, so paragraphs that reach an edge don't count.
    """
    runs = np.arange(len(hashes) - RUN_WORDS + 1)
    following = np.append(end, len(hashes) + RUN_WORDS)[np.searchsorted(first, runs, "right")]
    bare = runs[following >= runs + RUN_WORDS]
    if not len(bare):
        return first, end
    choices = np.lib.stride_tricks.sliding_window_view(hashes, RUN_WORDS - PARAGRAPH_WORDS + 1)
    more = np.unique(bare + choices[bare].argmin(axis=1))
    both = np.unique(np.append(first << 32 | end, more << 32 | more + PARAGRAPH_WORDS))
    return both >> 32, both & 0xFFFFFFFF


def repeated_passages(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Paragraphs that other documents repeat, with their cluster.

    Returns ``doc_id``, ``start`` and ``end`` (code points, end exclusive),
    ``cluster``, ``first_doc`` (the document whose copy stays: the smallest
    ``doc_id`` of the cluster) and ``removed``.  Paragraphs of one document
    may overlap.  Documents without a repeated paragraph, with a null or short
    text or without a ``doc_id`` have no rows, and neither has an empty table.
    Rows that share a ``doc_id`` and text count as one document.
    """
    return _repeated(docs, percent).drop("mark")


def _repeated(docs: DataFrame, percent: int) -> DataFrame:
    """Repeated paragraphs, with the hash of their document's text as ``mark``."""
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("mark"))
    folder = new_run_folder(spark, "repeated-passages")
    # Each step is written, so that its shuffles don't lie on disk beside those of the next ones.
    found = write_step(_colliding(docs, write_step(_shared_keys(docs), f"{folder}/shared")), f"{folder}/found")
    placed = write_step(_with_hubs(found), f"{folder}/placed")
    links = write_step(_similar(found.where("text is not null"), percent), f"{folder}/links")
    # Written, so that Spark knows its size when it chooses how to join it.
    linked = write_step(_linked_hubs(placed.where("id = hub"), links), f"{folder}/linked")
    first = F.coalesce("cluster_first", "first")
    return (placed.join(linked, F.col("hub") == F.col("linked_hub"), "left").where(F.coalesce("cluster_spread", "spread"))
            .select("doc_id", "start", "end", F.coalesce("cluster", "hub").alias("cluster"), first["doc_id"].alias("first_doc"),
                    (F.struct("doc_id", "mark") != first).alias("removed"), "mark"))


def _linked_hubs(hubs: DataFrame, links: DataFrame) -> DataFrame:
    """Hubs with similar ones: their cluster, its first document and whether it has others."""
    # Equal paragraphs need no links: they all name the same hub.
    components = connected_components(links).withColumnRenamed("id", "linked_hub")
    members = components.join(hubs.select("id", "first", "spread"), F.col("linked_hub") == F.col("id"))
    clusters = members.groupBy("component").agg(
        F.min("id").alias("cluster"), F.min("first").alias("cluster_first"),
        (F.max("spread") | (F.min("first") != F.max("first"))).alias("cluster_spread"))
    return components.join(clusters, "component").drop("component")


def _shared_keys(docs: DataFrame) -> DataFrame:
    """Keys that each document shares with others.

    ``shared`` has the bands, which equal paragraphs share too, and ``elsewhere``
    the digests that a document with a smaller ``doc_id`` holds.
    """
    @F.pandas_udf("array<long>")
    def keys_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.unique(_keys(Paragraphs(text))) for text in texts], dtype=object)

    keys = docs.select("doc_id", F.explode(keys_of("text")).alias("key"))
    holders, is_band = Window.partitionBy("key"), F.col("key").bitwiseAND(1) == 1
    return (keys.withColumns({"holders": F.count("*").over(holders), "first": F.min("doc_id").over(holders)})
            .where((F.col("holders") > 1) & (is_band | (F.col("doc_id") > F.col("first"))))
            .groupBy("doc_id").agg(F.collect_set(F.when(is_band, F.col("key"))).alias("shared"),
                                   F.collect_set(F.when(~is_band, F.col("key"))).alias("elsewhere")))


def _colliding(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """Paragraphs that share a digest or band with another document.

    Of those with the same ``digest``, only the first one of the smallest
    ``doc_id`` has its ``text`` and the ``bands`` it shares.
    """
    @F.pandas_udf("array<struct<start: int, end: int, digest: long, bands: array<long>, text: string>>")
    def members(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, shared, elsewhere in batches:
            yield pd.Series([_members(*row) for row in zip(texts, shared, elsewhere)], dtype=object)

    return (docs.join(shared, "doc_id").dropDuplicates(["doc_id", "mark"])
            .select("doc_id", "mark", F.explode(members("text", "shared", "elsewhere")).alias("p")).select("doc_id", "mark", "p.*")
            .withColumn("id", F.xxhash64(*PLACE)))


def _with_hubs(found: DataFrame) -> DataFrame:
    """The paragraphs with their ``hub``: the ``id`` of the first one with the same digest.

    ``first`` is the hub's document, and ``spread`` tells whether another one holds the paragraph too.
    """
    equal, document = Window.partitionBy("digest"), F.struct("doc_id", "mark")
    return (found.select("digest", *PLACE).withColumns({"hub": F.min(F.struct(*PLACE)).over(equal), "last": F.max(document).over(equal)})
            .withColumn("first", F.struct("hub.doc_id", "hub.mark"))
            .select(F.xxhash64(*PLACE).alias("id"), *PLACE, F.xxhash64(*[f"hub.{name}" for name in PLACE]).alias("hub"), "first",
                    (F.col("first") != F.col("last")).alias("spread")))


def _keys(paragraphs: Paragraphs) -> np.ndarray:
    """Keys of each paragraph (row): even for the digest, odd for bands."""
    keys = paragraphs.band_keys() & ~np.uint64(1)
    keys[:, 1:] |= np.uint64(1)
    return keys.view(np.int64)


def _members(text: str, shared: np.ndarray, elsewhere: np.ndarray) -> list[dict]:
    """The text's paragraphs that have one of the shared keys.

    Of equal ones, the first has the text, unless an earlier document holds it
    (its key is in ``elsewhere``).
    """
    paragraphs = Paragraphs(text)
    keys = _keys(paragraphs)
    common = np.isin(keys, shared)
    rows, seen = [], set(elsewhere.tolist())
    for k in np.flatnonzero(common.any(axis=1)).tolist():
        start, end, digest = int(paragraphs.char_start[k]), int(paragraphs.char_end[k]), int(keys[k, 0])
        new = digest not in seen
        seen.add(digest)
        rows.append({"start": start, "end": end, "digest": digest, "bands": keys[k, 1:][common[k, 1:]] if new else None,
                     "text": text[start:end] if new else None})
    return rows


def _similar(paragraphs: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar paragraphs among those that share a band."""
    # Neighbours in one document overlap and so share bands; only those of other documents matter.
    holders, document = Window.partitionBy("band"), F.struct("doc_id", "mark")
    # Bands with the same members need comparing once: each member keeps the smallest of these.
    members = F.struct(F.bit_xor("id").over(holders), F.bit_xor(F.xxhash64("id")).over(holders))
    shared = (paragraphs.select("id", "doc_id", "mark", F.explode("bands").alias("band"))
              .withColumns({"holders": F.count("*").over(holders), "members": members,
                            "same": F.min(document).over(holders) == F.max(document).over(holders)})
              .where("not same").select("id", "band", "holders", "members").repartition("id")
              .groupBy("id", "holders", "members").agg(F.min("band").alias("band")).drop("members")
              .join(paragraphs.select("id", "text"), "id"))
    block = ["band", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_blocks(batches, block):
            ids, texts, bounds = batch["id"].to_numpy(), batch["text"].tolist(), block_starts(batch, block)
            links = [(ids[start + a], ids[start + b]) for start, end in zip(bounds, [*bounds[1:], len(ids)])
                     for a, b in _similar_texts(texts[start:end], percent)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    dealt = each_two_lots(shared.withColumn("lots", F.ceil(F.col("holders") / BLOCK_PARAGRAPHS)), "id", "band")
    return (dealt.select(*block, "id", "text").repartition(*block).sortWithinPartitions(*block)
            .mapInPandas(compare, "a long, b long"))


def _similar_texts(texts: list[str], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all similar texts.  Most blocks are small, and Python's sets are faster there."""
    if len(texts) > FEW_PARAGRAPHS:
        return similar_pairs([_shingles(text) for text in texts], percent)
    split = [text.encode().split() for text in texts]
    sets = [set(zip(*(some[k:] for k in range(SHINGLE_WORDS)))) for some in split]
    label, links = list(range(len(sets))), []
    for a, b in combinations(range(len(sets)), 2):
        if label[a] != label[b]:
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                links.append((a, b))
                label = [label[a] if x == label[b] else x for x in label]
    return links


def _shingles(text: str) -> np.ndarray:
    data = words.as_bytes(text)
    return np.unique(words.run_hashes(words.word_hashes(data, *words.word_bounds(data)), SHINGLE_WORDS))


def similar_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets of at least this Jaccard similarity; no set is empty."""
    sizes = np.array([len(shingles) for shingles in sets])
    starts = np.cumsum(sizes) - sizes
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    label, links = np.arange(len(sets)), []
    for a in range(len(sets) - 1):
        held = np.zeros(len(values), np.int64)
        held[codes[starts[a]:starts[a + 1]]] = 1
        both = np.add.reduceat(held[codes[starts[a + 1]:]], starts[a + 1:] - starts[a + 1])
        found = a + 1 + np.flatnonzero(100 * both >= percent * (sizes[a] + sizes[a + 1:] - both))
        others, at = np.unique(label[found], return_index=True)
        links += [(a, int(found[i])) for other, i in zip(others, at) if other != label[a]]
        label[np.isin(label, others)] = label[a]
    return links


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, except for their first copy.

    Documents that have nothing left go; all others, and all other columns,
    stay.
    """
    removed = (_repeated(docs, PERCENT).where("removed").groupBy(F.col("doc_id").alias("_doc"), F.col("mark").alias("_mark"))
               .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans")))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([text if some is None else cut_spans(text, [(s["start"], s["end"]) for s in some])
                          for text, some in zip(texts, spans)], dtype=object)

    shorter = docs.join(removed, (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_mark")), "left").withColumn(
        "text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut("text", "_spans")))
    return (shorter.where("_spans is null or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
            .select(docs.columns))


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given spans, which are in order and may overlap."""
    parts, at = [], 0
    for start, end in spans:
        if start > at:
            parts.append(text[at:start])
        at = max(at, end)
    return "".join([*parts, text[at:]]).strip()
