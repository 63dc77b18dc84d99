"""Encoding, token totals and packing against the tokenizers library and brute force."""

import hashlib
import shutil
import time
import weakref

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from windowpane.llm import encoding, length_histogram, packing, word_bpe
from windowpane.llm.word_bpe import encoder

# Texts made up for the test: contractions, accents in both normal forms,
# special tokens, unusual white space, scripts, symbols and one endless word.
ODD = ["", "  ", "I'll they've 's 'S", "É é ́a İ ΑΣ Σας", "<|endoftext|>", "x<|startoftext|> <|endoftext|>y", "a\x1cb\x85c d",
       "&&&***a$$$%%%_b_", "日本語テキスト", "👩‍👩‍👧🙂", "½ Ⅷ ² ٣", "zq" * 4000, "\v\fa\tb\r\nc", "<|endoftext|", "don't'll''s", "\x00a"]


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_file(tokenizer)


def _check(tokenizer, library, text):
    bpe, expected = encoder(tokenizer), library.encode(text, add_special_tokens=False).ids
    ids = bpe.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == expected
    assert bpe.decode(ids) == library.decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD)
def test_ids_and_text_equal_the_library(tokenizer, library, text):
    _check(tokenizer, library, text)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(max_codepoint=0x24F) | st.sampled_from(" '’stremvld<|>endoftext"), max_size=40))
def test_any_latin_text_equals_the_library(tokenizer, library, text):
    _check(tokenizer, library, text)


def test_fragments_are_cut_where_no_token_crosses(tokenizer):
    bpe = encoder(tokenizer)
    inside = {token[i:i + 2] for token in bpe._tokens for i in range(len(token) - 1)}
    for word in ("there", "qzxjq", "&&a", "zq" * 20):
        parts = bpe.fragments(word)
        assert "".join(parts) == word
        assert all(a[-1] + b[0] not in inside for a, b in zip(parts, parts[1:]))
    assert len(bpe.fragments("zq" * 20)) > 1


def test_forgetting_fragments_changes_nothing(tokenizer):
    from windowpane.llm.word_bpe import WordBpe

    text = "one two three four five one two three"
    assert WordBpe(tokenizer, most_remembered=2).encode(text) == encoder(tokenizer).encode(text)


def test_an_idle_encoder_is_given_up(tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(word_bpe, "IDLE_SECONDS", 0.5)
    path = shutil.copy(tokenizer, str(tmp_path / "own.json"))
    used = encoder(path)
    for _ in range(10):
        time.sleep(0.1)
        ids = used.encode("still in use")
    assert encoder(path) is used
    gone, used = weakref.ref(used), None
    for _ in range(100):
        if gone() is None:
            break
        time.sleep(0.1)
    assert gone() is None
    assert encoder(path).encode("still in use") == ids


def test_digests_of_documents(documents, tokenizer, library):
    texts = [*ODD, None, None]
    rows = {r.doc_id: r for r in encoding.round_trip_digests(documents(texts), tokenizer).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_totals_for_every_limit(documents, tokenizer, monkeypatch):
    monkeypatch.setattr(length_histogram, "BLOCK", 4)
    texts = [None, "", "a b", "a b", "a b c d e f g", "a " * 23]
    lengths = [0, 0, 2, 2, 7, 23]
    totals = length_histogram.suffix_totals(length_histogram.length_histogram(documents(texts), tokenizer)).cache()
    for row in totals.collect():
        assert row.n_docs == lengths.count(row.n_tokens)
        assert row.docs_from == sum(n >= row.n_tokens for n in lengths)
        assert row.tokens_from == sum(n for n in lengths if n >= row.n_tokens)
    for limit in (0, 1, 2, 6, 8, 23, 99):
        assert length_histogram.truncated_total(totals, limit).first().tokens == sum(min(n, limit) for n in lengths)
    for share in (0.1, 0.5, 0.7, 1.0):
        expected = min(n for n in lengths if sum(m <= n for m in lengths) >= share * len(lengths))
        assert length_histogram.length_quantile(totals, share).first().n_tokens == expected


def test_totals_of_nothing(documents, tokenizer):
    totals = length_histogram.suffix_totals(length_histogram.length_histogram(documents(["a"]).where("false"), tokenizer))
    assert totals.count() == 0
    assert length_histogram.truncated_total(totals, 5).first().tokens == 0


def test_packed_pieces_hold_every_id_once(documents, tokenizer):
    texts = [None, "", *["word " * n for n in (1, 2, 3, 30, 30, 64, 65, 400)]]
    docs = documents(texts)
    rows = packing.pack_documents(docs.union(docs), tokenizer, sequence_tokens=32, pool_tokens=500).collect()
    by_place, ids_of = {}, {i: encoder(tokenizer).encode(text) + np.uint32(1).tobytes() for i, text in enumerate(texts)}
    held = dict.fromkeys(ids_of, 0)
    for r in rows:
        ids = ids_of[r.doc_id]
        assert r.doc_tokens == len(ids) // 4 and 0 < r.length <= 32
        assert bytes(r.ids) == ids[4 * r.start:4 * (r.start + r.length)] and len(r.ids) == 4 * r.length
        held[r.doc_id] += r.length
        by_place.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert held == {i: 2 * len(ids) // 4 for i, ids in ids_of.items()}
    for pieces in by_place.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]


def test_large_and_missing_ids_survive_packing(documents, tokenizer):
    docs = documents(["a", "b"], first_id=2**60 + 1)
    docs = docs.union(docs.selectExpr("cast(null as long)", *docs.columns[1:])).coalesce(1)
    rows = packing.pack_documents(docs, tokenizer).collect()
    assert {r.doc_id for r in rows} == {2**60 + 1, 2**60 + 2, None} and len(rows) == 4


@settings(max_examples=100, deadline=None)
@given(lengths=st.lists(st.integers(1, 100), min_size=1, max_size=60))
def test_as_few_sequences_as_the_tokens_need(lengths):
    pieces = packing.assign_pieces(np.array(lengths), 16, 0.1)
    filled = {}
    for _, _, length, sequence, _ in pieces:
        filled[sequence] = filled.get(sequence, 0) + length
    assert sum(filled.values()) == sum(lengths) and max(filled.values()) <= 16
    assert len(filled) == -(-sum(lengths) // 16)


def test_costly_documents_go_to_different_sequences():
    lengths = np.array([900, 900, 900, 900, *[50] * 400])
    assert len({sequence for doc, _, _, sequence, _ in packing.assign_pieces(lengths, 2048, 1 / 1024) if doc < 4}) == 4
