"""Loads, numbering and movement on the hash ring."""

import random
import zlib
from collections import Counter

from windowpane.llm import sharding


def test_every_row_has_a_place_of_its_own(documents):
    texts = [None, "", "é🙂", *[f"text {i}" for i in range(500)]]
    docs = documents(texts)
    again = docs.where("doc_id < 4")  # repeated rows get places too
    rows = sharding.assign_shards(docs.union(again).union(again).union(docs.selectExpr("cast(null as long)", "text", *docs.columns[2:])), 7).collect()
    assert Counter(r.doc_id for r in rows) == Counter([*range(len(texts)), *[0, 1, 2, 3] * 2, *[None] * len(texts)])
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        if r.doc_id is not None:
            data = (texts[r.doc_id] or "").encode()
            assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
    assert len(slots) == 7 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_no_rows(documents):
    assert sharding.assign_shards(documents(["a"]).where("false"), 3).count() == 0


def test_full_shards_pass_keys_on_clockwise():
    # Four cells of ten keys, all at home with shard 0, then places of shards 1 and 2.
    nodes = [(3, 0), (5, 1), (6, 0), (8, 2)]
    ranges = sharding.walk_ring({0: 10, 1: 10, 2: 10, 3: 10}, nodes, [15, 20, 5])
    assert ranges == [(0, 0, 9, 0, 0), (1, 0, 4, 0, 10), (1, 5, 9, 1, 0), (2, 0, 9, 1, 5), (3, 0, 4, 1, 15), (3, 5, 9, 2, 0)]


def test_few_keys_move_when_documents_are_added(documents):
    texts = [f"text {i}" for i in range(3_000)]
    before = {r.doc_id: r.shard for r in sharding.assign_shards(documents(texts), 6).collect()}
    after = {r.doc_id: r.shard for r in sharding.assign_shards(documents([*texts, *texts[:60]]), 6).collect()}
    assert sum(after[i] != shard for i, shard in before.items()) < 0.1 * len(texts)


def test_few_keys_move_to_make_room_for_a_new_shard(documents):
    docs = documents([f"text {i}" for i in range(24_000)])
    before, after = ({r.doc_id: r.shard for r in sharding.assign_shards(docs, shards).collect()} for shards in (24, 25))
    moved = sum(after[i] != shard for i, shard in before.items())
    assert Counter(after.values())[24] == 960 <= moved < 0.1 * len(before)


def test_ring_walk_equals_one_key_at_a_time():
    pick = random.Random(5)
    for _ in range(50):
        shards = pick.randrange(1, 6)
        nodes = sorted((pick.randrange(30), shard) for shard in range(shards) for _ in range(4))
        counts = {cell: pick.randrange(1, 9) for cell in range(30) if pick.random() < 0.7}
        total = sum(counts.values())
        capacity = [total // shards + (shard < total % shards) for shard in range(shards)]
        held, at, waiting = [0] * shards, {}, []

        def settle(key, steps):
            home = next((k for k, (cell, _) in enumerate(nodes) if cell >= key[0]), 0)
            for step in steps:
                shard = nodes[(home + step) % len(nodes)][1]
                if held[shard] < capacity[shard]:
                    at[key] = (shard, held[shard])
                    held[shard] += 1
                    return True
            return False

        for key in [(cell, number) for cell in sorted(counts) for number in range(counts[cell])]:
            if not settle(key, [0]):
                waiting.append(key)
        for key in waiting:
            assert settle(key, range(1, len(nodes)))
        found = {(cell, number): (shard, slot + number - first)
                 for cell, first, last, shard, slot in sharding.walk_ring(counts, nodes, capacity) for number in range(first, last + 1)}
        assert found == at
