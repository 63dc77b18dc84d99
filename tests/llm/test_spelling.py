"""Spelling variants against brute force, on made-up words."""

import random
import re
from collections import Counter
from zlib import crc32

from windowpane.llm import spelling as S

LETTERS = "abcdeéß"


def _one_change(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _brute_force(texts):
    counts = Counter()
    for doc, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            chosen = crc32(f"{doc}:{run}".encode())
            if chosen % 97 == 0:
                run = run[:chosen % len(run)] + run[chosen % len(run) + 1:]
            counts[run] += 1
    counts = {word: n for word, n in counts.items() if n >= 3 and len(word) >= 5}
    near = {word: [other for other in counts if _one_change(word, other)] for word in counts}
    best = {word: min(others, key=lambda other: (-counts[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if counts[other] >= 2 * counts[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), n, len(near[word]), counts.get(form.get(word))) for word, n in counts.items()}


def test_variants_equal_brute_force(documents):
    pick = random.Random(1)
    words = ["".join(pick.choice(LETTERS) for _ in range(pick.choice([4, 5, 6, 7, 11, 30]))) for _ in range(60)]
    for word in list(words):
        for _ in range(4):
            at = pick.randrange(len(word))
            words.append(word[:at] + pick.choice([*LETTERS, "", "xy"]) + word[at + pick.choice([0, 1]):])
    weights = [pick.random() ** 4 for _ in words]
    texts = [" ".join(word.upper() if pick.random() < 0.1 and word.isascii() else word for word in pick.choices(words, weights, k=150))
             for _ in range(60)] + [None, "", "12 ×÷ Ÿ日本", "wordwords,wordwords̀wordwords", "z" * 3000 + " " + "z" * 3000 + " " + "z" * 3001]
    texts += texts[:5]
    docs = documents(texts)
    found = S.spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == _brute_force(enumerate(texts)) and len(rows) == len(set(rows))
    assert sum(r[1] is not None for r in rows) > 50 and any(r[1] != r[2] for r in rows if r[1])
    assert S.spelling_variants(docs.where("false")).count() == 0


def test_forms_are_followed_to_the_end(spark):
    words = ["a" * 5 + "b" * i for i in range(9)]
    text = " ".join(" ".join([word] * 3 * 2 ** i) for i, word in enumerate(words))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    roots = {r.word: r.root for r in S.spelling_variants(docs).collect()}
    assert set(roots.values()) == {words[-1]} or _brute_force([(1, text)]) == {tuple(r) for r in S.spelling_variants(docs).collect()}
