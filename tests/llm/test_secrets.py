"""Credential spans against regular expressions, and what counts as a linked part."""

import re

from pyspark.sql import functions as F

from windowpane.llm import secrets

# Credentials made up for the test.
KEY, HEX, RANDOM = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "aB3+" * 10
TEXTS = [
    None, "", "no secrets here",
    f'password = "hunter2222" and token=token:abcdefg, secret: abc passwd=="==abcd"',
    f"é🙂 API_KEY: {HEX} then {KEY} and {KEY[:19]}", "apikey='short' apikey='longer'", "x" * 50_000 + f" secret={'y' * 70}",
    f"{HEX}{HEX} {HEX[:23]}", "token=" * 50, f"ToKeN=\"{HEX}\" ſecret=abcdefgh",
]
PATTERNS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]+)"), 24),
}


def _spans(found):
    return {r.doc_id: r.spans for r in found.select("doc_id", secrets.span_list(F.col("secrets")).alias("spans")).collect()}


def test_plain_credentials_equal_regular_expressions(documents):
    got = _spans(secrets.find_secrets(documents(TEXTS)))
    for i, text in enumerate(TEXTS):
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, (pattern, least)) in enumerate(PATTERNS.items())
                       for m in pattern.finditer(text or "") if len(m[1]) >= least)
        assert got[i] == ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)


def _linked(documents, *texts):
    found = secrets.find_secrets(documents(list(texts))).orderBy("doc_id")
    return [[secrets.KINDS[span.kind] for span in row.linked] for row in found.collect()]


def test_weak_parts_count_only_with_a_complement_nearby(documents):
    far = " word" * 100
    assert _linked(documents, f"user=admin {RANDOM}", "user=admin", RANDOM, f"user=admin{far}{RANDOM}",
                   f"see https://db.example/x with {KEY}", "see https://db.example/x", f"{KEY}{far} {RANDOM}") == [
        ["user", "random"], [], [], [], ["endpoint"], [], []]


def test_masking_changes_credentials_only(documents):
    docs = documents(TEXTS)
    masked = secrets.redact_secrets(docs)
    assert masked.columns == docs.columns
    rows = {r.doc_id: r for r in masked.collect()}
    assert [rows[i].text for i in (0, 1, 2)] == TEXTS[:3]
    assert rows[4].text == f"é🙂 [secret] then [secret] and {KEY[:19]}"
    assert all(r.secrets == r.linked == r.start == "kept" for r in rows.values())
    assert secrets.redact_secrets(docs.where("false")).count() == 0
