"""Vector codes against plain search over all entries, on small made-up vectors."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from windowpane.llm import vector_codes as V

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error long"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, label, "kept", 7) for i, v, label in rows], SCHEMA)


def _plain(rows, rounds=6):
    """Codes, errors, label errors and codebooks by comparing each part with each entry."""
    rows = sorted((i, np.floor(np.float32(v).astype(float) * 4096).astype(np.int64).reshape(8, -1).tolist(), label) for i, v, label in rows
                  if v is not None and all(x is not None and np.isfinite(x) for x in v))
    points = np.array([parts for _, parts, _ in rows])
    books = points[:16].transpose(1, 0, 2).copy()
    for done in range(rounds + 1):
        squares = ((points[:, :, None] - books) ** 2).sum(axis=3)
        index, errors = squares.argmin(axis=2), squares.min(axis=2).sum(axis=1)
        for part, entry in np.ndindex(books.shape[:2]) if done < rounds else ():
            if (index[:, part] == entry).any():
                books[part, entry] = points[index[:, part] == entry, part].sum(axis=0) // (index[:, part] == entry).sum()
    by_label = Counter()
    for (_, _, label), error in zip(rows, errors.tolist()):
        by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted((i, bytes(code).hex(), error, by_label[label]) for (i, _, label), code, error
                  in zip(rows, index.astype(np.uint8), errors.tolist())), digest


def _vectors(seed, count, width=16):
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(5, width))
    return [(i, (centres[i % 5] + pick.normal(size=width) / 3).tolist(), i % 4 or None) for i in range(count)]


@pytest.mark.parametrize("count", [1, 9, 400])
def test_codes_equal_plain_search(spark, count):
    rows = _vectors(count, count)
    rows += [(1000, None, 1), (1001, [float("nan"), *[0.0] * 15], 1), (1002, [None, *[0.0] * 15], 2), (1003, [float("-inf")] * 16, 2)]
    rows += [(2000 + i, rows[0][1], 3) for i in range(40)] + [(5000, [0.0] * 16, None), (5001, [30_000.0] * 16, None)]
    found = V.compress_vectors(_table(spark, rows))
    codes = sorted(tuple(r) for r in found.codes.select("vec_id", "code", "error", "label_error").collect())
    assert (codes, found.digest()) == _plain(rows)


def test_no_usable_vector(spark):
    found = V.compress_vectors(_table(spark, [(1, None, 1)]))
    assert found.codes.count() == 0 and found.codebooks == []


def test_vectors_that_do_not_fit_fail(spark):
    with pytest.raises(Exception, match="vectors differ in length"):
        V.compress_vectors(_table(spark, [(1, [0.0] * 16, 1), (2, [0.0] * 8, 1)]))
    with pytest.raises(ValueError, match="multiple of 8"):
        V.compress_vectors(_table(spark, [(1, [0.0] * 7, 1)]))


@pytest.mark.parametrize("width", [1, 3, 8])
def test_nearest_entry_of_ties_is_the_first(width):
    pick = np.random.default_rng(width)
    entries = pick.integers(-6, 7, (64, width))
    points = np.vstack([pick.integers(-9, 10, (3000, width)), pick.integers(-10**6, 10**6, (50, width))])
    index, distance = V.EntrySearch(entries).nearest(points)
    squares = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (index == squares.argmin(axis=1)).all() and (distance == squares.min(axis=1)).all()
