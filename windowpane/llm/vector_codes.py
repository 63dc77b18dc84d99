"""Compress vectors to short codes: one codebook entry for each part of a vector.

The nearest entry of a part is searched by slices.  For each dimension, the entries'
coordinates are kept in order, with a mask of 64 bits for each prefix of that order
that tells which entries it holds.  Two prefixes give the entries within a radius of a
coordinate, and what all dimensions' masks have in common are the only entries that
can be within that distance.  These alone are measured, exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowpane.runtime import shared_root

PARTS = 8
ENTRIES = 16            # of a codebook, 64 at most
ROUNDS = 6
SCALE = 4096            # components become integers, rounded down after this scaling
LARGEST = 1 << 28       # scaled components up to this size have exact 64-bit distances
SLICE_VECTORS = 8192    # searched at a time

Codebooks = list[np.ndarray]  # one for each part: entries by components


class EntrySearch:
    """Nearest entries of one part's codebook; of several, the first."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        order = np.argsort(entries, axis=0)
        self._sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
        self._prefixes = np.vstack([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])
        # Most points lie nearer to an entry than entries do to each other.
        between = ((entries[:, None] - entries) ** 2).sum(axis=2) if len(entries) > 1 else np.ones((1, 1))
        self._radius = int(np.sqrt(np.median(between))) + 1

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Mask of the entries that differ from each point by at most its radius in every dimension."""
        masks = np.full(len(points), ~np.uint64(0))
        for dimension in range(points.shape[1]):
            ordered, prefixes, at = self._sorted[:, dimension], self._prefixes[:, dimension], points[:, dimension]
            masks &= prefixes[np.searchsorted(ordered, at + radius, "right")] ^ prefixes[np.searchsorted(ordered, at - radius, "left")]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of each point, and its squared distance."""
        index, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        open_points, radius = np.arange(len(points)), np.full(len(points), self._radius, np.int64)
        while len(open_points):
            some = points[open_points]
            masks = self.within(some, radius) if some.shape[1] else np.full(len(some), np.uint64(1))
            row, entry = np.nonzero(masks[:, None] >> np.arange(len(self._entries), dtype=np.uint64) & np.uint64(1))
            squares = np.full((len(some), len(self._entries)), np.iinfo(np.int64).max)
            squares[row, entry] = ((some[row] - self._entries[entry]) ** 2).sum(axis=1)
            index[open_points], best = squares.argmin(axis=1), squares.min(axis=1)
            distance[open_points] = best
            # An entry outside the box is farther away than the radius.
            wider = best > radius ** 2
            known = np.ceil(np.sqrt(np.minimum(best, 1 << 62).astype(float))).astype(np.int64) + 1
            open_points, radius = open_points[wider], np.minimum(2 * radius, known)[wider]
        return index, distance


@dataclass(frozen=True)
class Compressed:
    """Codes of a table of vectors, and the codebooks that they refer to."""

    codes: DataFrame
    codebooks: Codebooks

    def digest(self) -> str:
        """SHA-256 of all entries' components, by part, entry and position."""
        return hashlib.sha256(",".join(str(x) for book in self.codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Compressed:
    """Fit codebooks to all vectors and encode each with them.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Rows whose vector is null
    or holds a null, NaN or infinite component have no code.  The others must have the
    same length, a multiple of ``parts``, and components below LARGEST / SCALE, or the
    job fails.  ``codes`` has ``vec_id``, ``label``, ``code`` (two hex digits for each
    part), ``error`` (squared distance to the entries) and ``label_error`` (its sum over
    all rows with the label, null being one as well); repeated rows are encoded and
    count as often as they occur, other columns are dropped.

    The codebooks start from the vectors of the smallest ``vec_id`` (with equal ids,
    the smaller vector first; fewer if there aren't enough) and are fitted in
    ``rounds`` passes.  A task passes on only sums for each entry, so nothing grows on
    the way to the driver.  Without any vector, codebooks and codes are empty.
    """
    shared_root(vectors.sparkSession)
    usable = vectors.select("vec_id", "embedding", "label").where(
        "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    first = usable.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
    if len({len(row.embedding) for row in first}) > 1:
        raise ValueError("vectors differ in length")
    start = _scaled(np.array([row.embedding for row in first], np.float64), parts) if first else None
    books = [np.ascontiguousarray(start[:, part]) for part in range(parts)] if first else []
    for _ in range(rounds if first else 0):
        books = _refitted(usable, books)
    codes = _encoded(usable, books).checkpoint()
    errors = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return Compressed(codes.join(errors, codes["label"].eqNullSafe(errors["of"])).drop("of"), books)


def _scaled(components: np.ndarray, parts: int) -> np.ndarray:
    """Integers by vector, part and position."""
    scaled = np.floor(components.astype(np.float64) * SCALE)
    if len(scaled) and (components.shape[1] % parts or np.abs(scaled).max(initial=0) > LARGEST):
        raise ValueError(f"vectors need a multiple of {parts} components, each below {LARGEST // SCALE}")
    return scaled.astype(np.int64).reshape(len(scaled), parts, components.shape[1] // parts)


def _slices(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows in slices, each with its scaled vectors."""
    width = sum(book.shape[1] for book in books)
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_VECTORS):
            rows = batch.slice(at, SLICE_VECTORS)
            vectors = rows.column("embedding")
            if set(np.diff(vectors.offsets.to_numpy())) - {width}:
                raise ValueError("vectors differ in length")
            yield rows, _scaled(vectors.flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, width), len(books))


def _refitted(usable: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry moved to the mean of the parts that are nearest to it, rounded down."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [EntrySearch(book) for book in books]
        totals, counts = [np.zeros_like(book) for book in books], [np.zeros(len(book), np.int64) for book in books]
        for _, points in _slices(batches, books):
            for part, search in enumerate(searches):
                index, _ = search.nearest(points[:, part])
                np.add.at(totals[part], index, points[:, part])
                counts[part] += np.bincount(index, minlength=len(counts[part]))
        yield pa.RecordBatch.from_pandas(pd.DataFrame(
            [(part, entry, position, total, int(counts[part][entry]))
             for part, book in enumerate(totals) for entry, row in enumerate(book.tolist()) for position, total in enumerate(row)],
            columns=["part", "entry", "position", "total", "n"]))

    found = (usable.select("embedding").mapInArrow(sums, "part long, entry long, position long, total long, n long")
             .groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0"))
    moved = [book.copy() for book in books]
    for row in found.collect():
        moved[row.part][row.entry, row.position] = row.total // row.n
    return moved


def _encoded(usable: DataFrame, books: Codebooks) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [EntrySearch(book) for book in books]
        for rows, points in _slices(batches, books):
            found = [search.nearest(points[:, part]) for part, search in enumerate(searches)]
            codes = np.column_stack([index for index, _ in found]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), rows.column("label"), pa.array([code.tobytes().hex() for code in codes], pa.string()),
                 pa.array(sum(distance for _, distance in found))], ["vec_id", "label", "code", "error"])

    types = dict(usable.dtypes)
    return usable.mapInArrow(encode, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")
