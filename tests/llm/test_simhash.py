"""SimHash fingerprints and their groups against brute force, on made-up texts."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.test_similar import _edited, _prose
from windowpane.llm import simhash as S


def _slow_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _smallest_linked(prints):
    label = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if label[a] != label[b] and (prints[a] ^ prints[b]).bit_count() <= 4:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("radius", [1, 2, 4])
def test_a_mask_drops_any_bits_within_the_radius(radius):
    pick = random.Random(radius)
    masks = S.covering_masks(radius)
    for _ in range(20_000):
        bits = sum(1 << bit for bit in pick.sample(range(64), radius))
        assert any(not mask & bits for mask in masks)


def test_groups_equal_brute_force(documents):
    base, long = _prose(1, 900), _prose(2, 70_000)
    texts = [None, "", " \n\t", "one", "ONE", "one two three", "Éa b c d", "éa b c d", *[_prose(i, 30) for i in range(10, 60)],
             *[_edited(base, i, 1 + i % 12) for i in range(200)], base, base, long, _edited(long, 1, 40)]
    docs = documents(texts)
    rows = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in S.near_fingerprints(docs).collect()}
    prints = [_slow_fingerprint(text) for text in texts]
    assert rows == {i: (p, c) for i, (p, c) in enumerate(zip(prints, _smallest_linked(prints)))}
    assert S.near_fingerprints(docs.where("false")).count() == 0


def test_groups_larger_than_a_lot(spark, monkeypatch):
    monkeypatch.setattr(S, "BLOCK_PRINTS", 16)
    pick = random.Random(3)
    prints = {pick.getrandbits(64) for _ in range(60)}
    for start in list(prints)[:3]:
        for _ in range(60):
            start ^= 1 << pick.randrange(64) | 1 << pick.randrange(64)
            prints.add(start)
    ids = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    links = {(r.a, r.b) for r in S.near_links(spark.createDataFrame([(i,) for i in ids], "id long")).collect()}
    assert all(((a ^ b) % 2**64).bit_count() <= 4 for a, b in links)
    label = {i: i for i in ids}
    for a, b in links:
        label = {i: label[a] if x == label[b] else x for i, x in label.items()} if label[a] != label[b] else label
    want = _smallest_linked([i % 2**64 for i in ids])
    assert len(set(label.values())) == len(set(want))


def test_repeated_and_missing_ids(spark):
    text = _prose(4, 50)
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (None, _prose(5, 50))], "doc_id long, text string")
    rows = [(r.doc_id, r.component_id) for r in S.near_fingerprints(docs).collect()]
    assert sorted(rows, key=str) == sorted([(3, 3), (3, 3), (None, 3), (None, None)], key=str)
