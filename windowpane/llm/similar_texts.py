"""Exact similarity join of whole texts on their sets of word shingles.

The join finds every pair of texts whose sets have a Jaccard similarity of a
given share or more, without comparing all texts.

1. Texts with equal sets are one from here on.
2. Shingles are hashed into groups, and each set's counts by group are a point.
   Two sets share at most as many shingles as the sum of the smaller counts of
   each group.  Points are kept in a tree of bounding boxes, whose largest
   counts bound this for all points of a box.
3. Two similar sets share at least one of their few rarest shingles.  For each of
   these, a tree of the sets that hold it finds those that may be similar.
   Shingles that many texts hold come last in the order, so that common
   passages bring nothing together.
4. The sets that may be similar, directly or through others, are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windowpane.llm import words
from windowpane.llm.components import connected_components
from windowpane.llm.encoding import bound_batches
from windowpane.runtime import shared_root

COUNTER_BITS = 18       # shingles are counted in this many bits' counters
COUNTER_PARTS = 64
GROUP_SHINGLES = 8      # shingles in a group, at most on average
BOX_POINTS = 16
FEW_POINTS = 8          # so few are compared one by one, which is faster than a tree
BLOCK_POINTS = 1024     # points searched together come from two lots of about this size
BLOCK_SETS = 128        # sets compared in a task come from two lots of about this size


def shingle_set(text: str | None, length: int = 4) -> np.ndarray:
    """Sorted hashes of the distinct shingles of lower-cased (A-Z) words.

    A text of fewer words has its whole word sequence as the only shingle; a
    null or blank one has none.
    """
    data = words.lower_ascii(words.as_bytes(text or ""))
    starts, ends = words.word_bounds(data)
    hashes = words.word_hashes(data, starts, ends)
    if 0 < len(hashes) < length:
        return words.run_hashes(hashes, len(hashes)) ^ np.uint64(len(hashes))
    return np.unique(words.run_hashes(hashes, length))


def similar_documents(docs: DataFrame, percent: int = 85, length: int = 4) -> DataFrame:
    """Link texts of similar shingle sets: ``doc_id``, ``n_shingles``, ``component_id``.

    Two texts are linked when 100 times the size of their sets' intersection is
    at least ``percent`` times that of the union.  ``component_id`` is the
    smallest ``doc_id`` that links reach, the text's own included.  Texts
    without words are linked with nothing.  One row for each input row; of
    rows with a null ``doc_id`` the text still gets its component.  Other
    columns are dropped.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    shared_root(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = _sets_with_rarest(docs, percent, length).checkpoint()

    # Equal sets: the smallest doc_id stands for all of them.
    same = sets.where("n_shingles > 0").groupBy("sum", "mix").agg(F.min("doc_id").alias("first"))
    firsts = same.select(F.col("first").alias("doc_id"), "sum", "mix").where("doc_id is not null")
    families = connected_components(_possible_links(sets.join(firsts, ["doc_id", "sum", "mix"]), percent))

    components = connected_components(_links(docs, families.checkpoint(), percent, length))
    found = (same.join(components, F.col("first") == F.col("id"), "left")
             .select("sum", "mix", F.coalesce("component", "first").alias("component")))
    alone = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (sets.join(found, ["sum", "mix"])
            .select("doc_id", "n_shingles", F.col("component").alias("component_id")).unionByName(alone))


def without_near_copies(docs: DataFrame, percent: int = 85, length: int = 4) -> DataFrame:
    """``docs`` with one document of each group of linked ones: that of the smallest ``doc_id``.

    A null ``doc_id`` comes last.  Rows with the same ``doc_id`` and text are
    one document, of which one row stays; different texts may share a ``doc_id``.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    linked = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"), percent, length)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = (rows.select("_row", "doc_id").join(linked.select(F.col("doc_id").alias("_row"), "component_id").distinct(), "_row")
            .groupBy("component_id").agg(first.alias("first")).select("first._row"))
    copy = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    return rows.join(kept, "_row").withColumn("_copy", copy).where("_copy = 1").select(docs.columns)


def _sets_with_rarest(docs: DataFrame, percent: int, length: int) -> DataFrame:
    """Size, digest (``sum``, ``mix``), rarest shingles and point of each text's set."""
    commonness = _shingle_commonness(docs, length)

    @F.pandas_udf("n_shingles long, sum long, mix long, rarest array<long>, point binary")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([_described(shingle_set(text, length), commonness, percent) for text in texts],
                               columns=["n_shingles", "sum", "mix", "rarest", "point"])

    return docs.select("doc_id", describe("text").alias("set")).select("doc_id", "set.*")


def _described(shingles: np.ndarray, commonness: np.ndarray, percent: int) -> tuple:
    count = len(shingles)
    if not count:
        return 0, None, None, [], b""
    # Sets this similar share so many shingles that one is among each one's first ``rare``.
    rare = count - -(-percent * count // 100) + 1
    order = shingles >> np.uint64(8) | commonness[shingles >> np.uint64(64 - COUNTER_BITS)]
    rarest = shingles[np.argpartition(order, rare - 1)[:rare]] if rare < count else shingles
    digest = np.array([shingles.sum(), words.mixed(shingles ^ np.uint64(1)).sum()], np.uint64).view(np.int64)
    return count, int(digest[0]), int(digest[1]), rarest.view(np.int64), group_counts(shingles).tobytes()


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall in each group.  The number of groups, a power of two, follows the set's size."""
    groups = BOX_POINTS
    while True:
        counts = np.bincount((shingles % np.uint64(groups)).astype(np.int64), minlength=groups)
        if groups * GROUP_SHINGLES >= len(shingles) and counts.max(initial=0) < 256:
            return counts.astype(np.uint8)
        groups *= 2


def _shingle_commonness(docs: DataFrame, length: int) -> np.ndarray:
    """Roughly how common shingles are, by the first COUNTER_BITS of their hash.

    All shingles of all texts are counted, in a fixed number of counters.  The
    counts only order the shingles, and any order gives the same links; this one
    keeps common passages from bringing texts together.  Returned as the first
    byte of a 64-bit sort key, on a logarithmic scale.
    """
    width = (1 << COUNTER_BITS) // COUNTER_PARTS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            shingles = np.concatenate([shingle_set(text, length) for text in batch["text"]])
            total += np.bincount((shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=1 << COUNTER_BITS)
        yield _parts(dict(enumerate(total.reshape(COUNTER_PARTS, width))))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].tolist(), batch["counts"]):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.int64)
        yield _parts(totals)

    schema = "part int, counts binary"
    parts = docs.select("text").mapInPandas(count, schema).repartition("part").mapInPandas(add, schema).collect()
    total = np.zeros((COUNTER_PARTS, width), np.int64)
    for row in parts:
        total[row.part] += np.frombuffer(row["counts"], np.int64)
    scale = np.minimum(8 * np.log2(total.ravel() + 1), 255).astype(np.uint64)
    return scale << np.uint64(56)


def _parts(totals: dict[int, np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame({"part": list(totals), "counts": [counts.tobytes() for counts in totals.values()]})


def _possible_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all sets which share a rare shingle and pass the bound on their points."""
    rare = sets.select("doc_id", F.explode("rarest").alias("shingle"))
    holders = F.count("*").over(Window.partitionBy("shingle"))
    shared = rare.withColumn("holders", holders).where("holders > 1").join(
        sets.select("doc_id", "n_shingles", "point"), "doc_id")
    dealt = each_two_lots(shared.withColumn("lots", F.ceil(F.col("holders") / BLOCK_POINTS)), "doc_id", "shingle")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_blocks(batches, ["shingle", "low", "high"]):
            ids, sizes, points = batch["doc_id"].to_numpy(), batch["n_shingles"].to_numpy(), batch["point"].to_numpy()
            bounds = block_starts(batch, ["shingle", "low", "high"])
            links = [(ids[start + a], ids[start + b]) for start, end in zip(bounds, [*bounds[1:], len(ids)])
                     for a, b in possible_pairs(points[start:end], sizes[start:end], percent)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return (dealt.select("shingle", "low", "high", "doc_id", "n_shingles", "point")
            .repartition("shingle", "low", "high").sortWithinPartitions("shingle", "low", "high")
            .mapInPandas(search, "a long, b long"))


def each_two_lots(rows: DataFrame, id_column: str, group: str) -> DataFrame:
    """Deal each group's rows into ``lots`` lots, and repeat them for every pair of lots (``low``, ``high``).

    Each pair can then be compared in a task of its own, so that none grows with the group.
    """
    lot = F.pmod(F.xxhash64(id_column, group), F.col("lots"))
    return (rows.withColumn("lot", lot).withColumn("other", F.explode(F.expr("sequence(0L, lots - 1)")))
            .withColumns({"low": F.least("lot", "other"), "high": F.greatest("lot", "other")}))


def block_starts(batch: pd.DataFrame, keys: list[str]) -> list[int]:
    values = batch[keys].to_numpy()
    return np.flatnonzero(np.append(True, (values[1:] != values[:-1]).any(axis=1))).tolist()


def whole_blocks(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The sorted rows again, in batches that don't end inside a block."""
    held = None
    for batch in batches:
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(batch):
            last = block_starts(batch, keys)[-1]
            if last:
                yield batch.iloc[:last]
            held = batch.iloc[last:]
    if held is not None and len(held):
        yield held


def possible_pairs(points: list[bytes], sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets whose points allow the similarity."""
    counts = [np.frombuffer(point, np.uint8) for point in points]
    label, links = np.arange(len(points)), []
    if len(counts) <= FEW_POINTS:
        for b in range(1, len(counts)):
            for a in range(b):
                if label[a] != label[b] and _allows(_most_shared(counts[a], counts[b]), sizes[a] + sizes[b], percent):
                    links.append((a, b))
                    label[label == label[b]] = label[a]
        return links
    groups = np.array([len(point) for point in counts])
    for level in np.unique(groups):
        # Similar sets have the same number of groups, or one has twice as many, which fold into fewer.
        near = np.flatnonzero((groups == level) | (groups == 2 * level))
        tree = _BoxTree(np.stack([counts[i].reshape(-1, level).sum(axis=0, dtype=np.int32) for i in near]), sizes[near])
        for k, a in enumerate(near):
            found = near[tree.candidates(k, percent)]
            others, first = np.unique(label[found], return_index=True)
            links += [(a, found[i]) for other, i in zip(others, first) if other != label[a]]
            label[np.isin(label, others)] = label[a]
            if (label == label[0]).all():
                return links
    return links


def _most_shared(first: np.ndarray, second: np.ndarray) -> int:
    """Summed smaller counts of two points; the one with more groups is folded first."""
    if len(first) != len(second):
        level = min(len(first), len(second))
        first, second = (point.reshape(-1, level).sum(axis=0, dtype=np.int32) for point in (first, second))
    return int(np.minimum(first, second).sum())


def _links(docs: DataFrame, families: DataFrame, percent: int, length: int) -> DataFrame:
    """Enough links between the sets of each family to connect all that are linked."""
    lots = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("lots"))
    members = families.join(lots, "component")
    texts = docs.join(members, F.col("doc_id") == F.col("id")).select("id", "component", "lots", "text")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        links = linked_pairs([shingle_set(text, length) for text in block["text"]], block["lot"].to_numpy(), percent)
        ids = block["id"].to_numpy()
        return pd.DataFrame([(ids[a], ids[b]) for a, b in links], columns=["a", "b"])

    return (each_two_lots(texts, "id", "component").select("component", "low", "high", "id", "lot", "text")
            .groupBy("component", "low", "high").applyInPandas(compare, "a long, b long"))


def linked_pairs(sets: list[np.ndarray], lots: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all linked sets.

    Where the sets come from two lots, only those of different lots are
    compared.  Sets that are already connected aren't compared again.
    """
    two_lots = len(np.unique(lots)) > 1
    sizes = np.array([len(shingles) for shingles in sets])
    groups = max(BOX_POINTS, 1 << int(sizes.max() // GROUP_SHINGLES).bit_length())
    tree = _BoxTree(np.stack([np.bincount((shingles % np.uint64(groups)).astype(np.int64), minlength=groups)
                              for shingles in sets]), sizes)
    label, links = np.arange(len(sets)), []
    for a in range(len(sets)):
        found = tree.candidates(a, percent)
        for b in found[found > a]:
            if label[a] == label[b] or two_lots and lots[a] == lots[b]:
                continue
            both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * both >= percent * (sizes[a] + sizes[b] - both):
                links.append((a, b))
                label[label == label[b]] = label[a]
    return links


def _allows(most_shared, sizes, percent: int):
    """Whether sets of these summed sizes can be similar: shared / (sizes - shared) >= percent / 100."""
    return (100 + percent) * most_shared >= percent * sizes


class _BoxTree:
    """Points of counts, packed into boxes of points of similar size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._points, self._sizes = points, sizes
        self._order = np.argsort(sizes, kind="stable")
        starts = np.arange(0, len(points), BOX_POINTS)
        self._largest = np.maximum.reduceat(points[self._order], starts)
        self._smallest_size = sizes[self._order][starts]

    def candidates(self, at: int, percent: int) -> np.ndarray:
        """Points whose summed smaller counts allow the similarity to point ``at``, itself included."""
        point, size = self._points[at], self._sizes[at]

        def possible(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return _allows(np.minimum(counts, point).sum(axis=1), size + sizes, percent)

        boxes = np.flatnonzero(possible(self._largest, self._smallest_size))
        inside = (boxes[:, None] * BOX_POINTS + np.arange(BOX_POINTS)).ravel()
        inside = self._order[inside[inside < len(self._order)]]
        return np.sort(inside[possible(self._points[inside], self._sizes[inside])])
