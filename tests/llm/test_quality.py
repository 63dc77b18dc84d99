"""Text metrics against brute force, and verdicts that depend on the host."""

import re
from collections import Counter

import pytest

from windowpane.llm import quality

GOOD = " ".join(f"word{i}" for i in range(40))
PRICES = " ".join(f"item{i} $5 & $6" for i in range(20))  # many symbols, but no base rule fails
TEXTS = [None, "", " \n\t ", GOOD, "a b c d e f g h i a b c d e f g h", "one\none\n\n\none two\r\none two", "x" * 100_000,
         "the " * 300, "é🙂 #*$%&|<> #", "a b " * 9, " ".join("abcdefgh" * 3), "1\x0b2\x0c3 4"]


def _metrics(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated))


@pytest.mark.parametrize("text", TEXTS)
def test_metrics(text):
    assert quality.text_metrics(text) == _metrics(text)


def test_a_weak_rule_counts_only_on_hosts_where_it_often_fails(documents):
    texts = [PRICES] * 30 + [GOOD] + [PRICES] + [GOOD] * 400 + [None, PRICES]
    hosts = ["junk"] * 31 + ["fine"] * 401 + [None, "tiny"]
    rows = {r.doc_id: r for r in quality.judged_documents(documents(texts, hosts)).collect()}
    assert len(rows) == len(texts)
    assert not any(rows[i].kept for i in range(30))
    assert rows[30].kept                        # a good text of a bad host
    assert rows[31].kept                        # a failing text of a good host
    assert all(rows[i].kept for i in range(32, 432))
    assert rows[432].base_failed and not rows[432].kept


def test_small_hosts_are_shrunk_towards_the_others():
    failures, successes = quality.beta_prior(0.1, 0.01, 0.001)
    one_of_one, many_of_many = ((k + failures) / (n + failures + successes) for k, n in ((1, 1), (100, 100)))
    assert 0.1 < one_of_one < 0.5 < many_of_many


def test_kept_rows_keep_all_columns(documents):
    docs = documents([GOOD, "short", None, GOOD, GOOD], [None, "a", None, "a", "a"])
    kept = quality.kept_documents(docs.union(docs.where("doc_id = 3")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 3, 4]
    assert quality.kept_documents(docs.where("false")).count() == 0
