"""Similarity join and repeated passages against brute force, on made-up texts."""

import os
import random
import re
import time

import numpy as np
import pytest

from windowpane.llm import repeated_passages as P
from windowpane.llm import similar_texts as S
from windowpane.llm.components import connected_components

WORDS = [f"w{i}" for i in range(3000)]


def _prose(seed, words):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if pick.random() < 0.12 else "") for _ in range(words))


def _edited(text, seed, edits):
    words, pick = text.split(" "), random.Random(seed)
    for _ in range(edits):
        words[pick.randrange(len(words))] = pick.choice(WORDS)
    return " ".join(words)


def _components(texts):
    """Brute force: compare all pairs of shingle sets."""
    sets = []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set()))
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return {i: (len(sets[i]), label[i]) for i in range(len(texts))}


def test_components_equal_brute_force(documents):
    base, common = _prose(1, 150), _prose(2, 60)
    texts = [None, "", " \n", "one", "ONE", "one two three", "one two three", "one two three four",
             base, *[_edited(base, i, 1 + i % 3) for i in range(330)],  # a family larger than a lot
             *[_prose(i, 40) + " " + common for i in range(100, 160)],  # a passage that many texts share
             *[base] * 20, base.upper(), _prose(3, 5000), _edited(_prose(3, 5000), 1, 60), "ÉA b c d", "éa b c d"]
    rows = S.similar_documents(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _components(texts)
    assert len(rows) == len(texts)


def test_one_of_each_group_stays(documents):
    base = _prose(5, 200)
    docs = documents([base, _edited(base, 1, 1), None, None, base, _prose(6, 200)])
    kept = S.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 5]
    assert S.without_near_copies(docs.where("false")).count() == 0


def test_repeated_and_missing_ids(spark):
    a, b, c, d = (_prose(i, 120) for i in range(60, 64))
    rows = [(1, a), (1, a), (2, b), (2, _edited(a, 1, 1)), (None, c), (None, c), (None, _edited(b, 1, 1)), (3, d), (None, d)]
    kept = S.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (2, b), (0, c), (3, d)])


def test_passages_are_cut_from_the_right_one_of_two_texts_with_an_id(spark, passage):
    own = [_prose(i, 120) + ". " for i in range(70, 73)]
    rows = [(1, own[0] + passage), (2, own[1] + passage), (2, own[2])]
    kept = {r.text for r in P.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(kept) == 3 and {rows[0][1], rows[2][1]} < kept and rows[1][1] not in kept


def test_boxes_never_lose_a_similar_set():
    pick = np.random.default_rng(1)
    sets = [np.unique(pick.integers(0, 2**63, 60).astype(np.uint64)) for _ in range(40)]
    sets += [np.unique(np.append(s[:-2], pick.integers(0, 2**63, 2).astype(np.uint64))) for s in sets]
    links = S.linked_pairs(sets, np.zeros(80, int), 85)
    assert sorted((min(a, b), max(a, b)) for a, b in links) == [(i, i + 40) for i in range(40)]


def test_components_of_paths_and_stars(spark):
    links = [*[(i, i + 1) for i in range(100, 160)], *[(7, i) for i in range(20, 40)], (3, 3), (None, 5), (9, 8), (8, 9)]
    rows = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert rows == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in (7, *range(20, 40))}, 8: 8, 9: 8}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture(scope="module")
def passage():
    return _prose(77, 60)


def test_passages_are_found_wherever_they_stand(documents, passage):
    own = [_prose(i, 120) for i in range(200, 230)]
    texts = [own[0] + ". " + passage, own[1] + ".\n" + passage + "\n" + own[2], passage, "é🙂 " + own[3] + ". " + passage.replace(passage.split()[2], "other") + " " + own[4],
             *own[5:], None, "", "the " * 300, "a b " * 10]
    docs = documents(texts)
    rows = P.repeated_passages(docs).collect()
    assert {r.doc_id for r in rows} == {0, 1, 2, 3}
    assert {r.first_doc for r in rows if r.doc_id == 1} == {0}
    assert all(r.removed == (r.doc_id != r.first_doc) for r in rows)
    for r in rows:
        found = set(texts[r.doc_id][r.start:r.end].split())
        assert len(found & set(passage.split())) > 0.6 * len(found)

    kept = P.without_repeats(docs)
    assert kept.columns == docs.columns
    shorter = {r.doc_id: r.text for r in kept.collect()}
    assert len(shorter) >= len(texts) - 1
    assert all(shorter[i] == text for i, text in enumerate(texts) if i == 0 or i > 3)
    assert own[1][:300] in shorter[1] and own[2][-300:] in shorter[1] and len(shorter[1]) < len(texts[1]) - 0.6 * len(passage)
    assert P.repeated_passages(docs.where("false")).count() == 0


def _shuffled_bytes(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    paths = [file.getPath() for file in spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava(manager.getAllFiles())]
    return sum(os.path.getsize(path) for path in paths if "/shuffle_" in path and os.path.exists(path))


def test_shuffled_texts_leave_the_disk_once_their_step_is_written(spark, documents, passage):
    pick = random.Random(6)
    texts = [passage + ". " + " ".join(f"{pick.getrandbits(64):x}" for _ in range(6000)) for _ in range(20)]
    before = _shuffled_bytes(spark)
    found = P.repeated_passages(documents(texts))
    for _ in range(100):  # files are removed a little later than the step ends
        if left := _shuffled_bytes(spark) - before > 0.2 * sum(map(len, texts)):
            time.sleep(0.1)
    assert not left
    assert {(r.doc_id, r.first_doc) for r in found.collect()} == {(i, 0) for i in range(20)}


def test_variants_of_a_template_are_linked_as_by_brute_force(documents):
    pick, template = random.Random(4), _prose(8, 30).replace(".", "").split()
    variants = []
    for _ in range(150):  # pairs of near copies, most unlike the other pairs
        first = [pick.choice(WORDS) if pick.random() < 0.06 else word for word in template]
        variants += [first, [*first[:-1], pick.choice(WORDS)]]
    texts = [" ".join(words) + "." for words in variants]
    sets = [{tuple(words[i:i + 5]) for i in range(26)} for words in (text.split() for text in texts)]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    whole = {(r.doc_id, r.first_doc) for r in P.repeated_passages(documents(texts)).collect() if r.end == len(texts[r.doc_id]) and r.start == 0}
    assert whole == {(i, label[i]) for i in range(len(texts)) if label.count(label[i]) > 1}


@pytest.mark.parametrize("every, end", [(10**9, ""), (4, "\n"), (9, '."'), (11, "."), (40, ".")])
def test_each_run_of_fifty_words_holds_a_paragraph_of_its_own(every, end):
    def digests(text):
        return set(P.Paragraphs(text).band_keys()[:, 0].tolist())

    for seed in range(200):
        pick = random.Random(seed)
        run, before, after = ([pick.choice(WORDS) + (end if i % every == every - 1 else "") for i in range(n)]
                              for n in (50, pick.randrange(90), pick.randrange(90)))
        assert digests(" ".join(run)) & digests(" ".join([*before, *run, *after])) & digests(" ".join([*after, *run, *before]))


def test_cutting_spans():
    assert P.cut_spans("0123456789", [(0, 2), (4, 6), (5, 8)]) == "2389"
    assert P.cut_spans("abc", [(0, 3)]) == ""
