"""Laws of paragraph-multiset fingerprints."""

import hashlib
import random

from windowpane.llm import multiset_hash as M

LINES = [" ".join(f"w{random.Random(i * 100 + k).randrange(5000)}" for k in range(12)) for i in range(30)]


def test_order_and_blank_lines_do_not_matter_but_counts_do():
    assert M.fingerprint("\n".join(LINES)) == M.fingerprint("\n\n".join(reversed(LINES)) + "\n")
    assert M.fingerprint("a\na\nb") != M.fingerprint("a\nb\nb") != M.fingerprint("a\nb")
    assert M.fingerprint(None) == M.fingerprint("") == M.fingerprint(" \n\t")


def test_paragraphs_are_inserted_and_deleted():
    whole, rest, one = (M.fingerprint("\n".join(part)) for part in (LINES, LINES[1:], LINES[:1]))
    assert M.combined(rest, one) == whole
    assert M.combined(whole, one, sign=-1) == rest


def test_likeness_follows_shared_text():
    a, half, other = (M.fingerprint("\n".join(part)) for part in (LINES[:20], LINES[10:30], LINES[20:]))
    assert M.likeness(a, a) == 1.0
    assert M.likeness(a, other) < 0.3 < M.likeness(a, half) < 0.7
    assert M.likeness(a, M.fingerprint("")) == 0.0


def test_a_pair_repeated_very_often_stays_alike():
    assert M.likeness(M.fingerprint("x " * 40_000), M.fingerprint("x " * 20_000)) > 0.99


def test_edited_texts_use_the_next_document(spark, documents):
    texts = [None, "", "x", *["é🙂 " + "\n".join(LINES[i:i + 5]) for i in range(22)], "long " * 20_000]
    rows = {r.doc_id: r for r in M.compare_with_edits(documents(texts), buckets_a_partition=1).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[0].fingerprint == rows[1].fingerprint


def test_one_document_follows_itself_and_none_gives_none(documents):
    row, = M.compare_with_edits(documents(["abcd"])).collect()
    assert row.edited_sha256 == hashlib.sha256(b"abab").hexdigest() and row.near_next == 1.0
    assert M.compare_with_edits(documents(["a"]).where("false")).count() == 0


def test_fingerprint_column(documents):
    docs = documents(["a\nb", "b\na", None])
    rows = M.fingerprints(docs).orderBy("doc_id").collect()
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert M.fingerprints(docs).columns == [*docs.columns, "fingerprint"]
