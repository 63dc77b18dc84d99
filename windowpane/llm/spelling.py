"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Their letters, taken as a set in which repeats of a letter are numbered, then
differ in one element (words of neighbouring lengths) or in two (words of the same
length).  The elements are dealt to PARTS parts.  Leaving out each choice of one or
two parts gives a word's signatures, so that near words share one of these: the one
that leaves out the parts in which they differ.  One change also leaves the first or
the last half of a word as it is, so each signature names one of these halves as well.
An equi-join on the signatures finds all candidates, and the edit distance verifies
them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import combinations
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowpane.llm import words
from windowpane.llm.encoding import bound_batches
from windowpane.runtime import shared_root

PARTS = 4
LEAST_LETTERS = 5
LEAST_COUNT = 3
FORM_RATIO = 2          # a word's usual form occurs at least so many times as often
MISSPELT_ONE_IN = 97
MOST_WORDS = 200_000    # a task passes its counts on once it holds so many words

# Latin-1 bytes: letters (A-Z, a-z and all from U+00C0) with A-Z in lower case, all else as spaces.
_LETTERS = bytes(code if chr(code).isascii() and chr(code).isalpha() or code >= 0xC0 else 0x20 for code in range(256)).lower()
_PAIRS = [list(out) for out in combinations(range(PARTS), 2)]
_SINGLES = [[out] for out in range(PARTS)]
_SAME, _SHORTER, _LONGER = range(3)  # roles of a word in a signature's group
ROLES = [_SAME] * 2 * len(_PAIRS) + [_SHORTER] * 2 * PARTS + [_LONGER] * 2 * PARTS


def letter_runs(doc_id: str | None, text: str | None) -> Iterator[tuple[bytes, int]]:
    """Runs of LEAST_LETTERS letters or more in a whole text, in Latin-1, and their counts.

    One run in MISSPELT_ONE_IN, chosen by the document and the run, lacks a letter,
    which gives every corpus variants whose origin is known.
    """
    document = crc32(f"{doc_id}:".encode())
    for run, n in Counter((text or "").encode("latin-1", "replace").translate(_LETTERS).split()).items():
        if len(run) >= LEAST_LETTERS:
            chosen = crc32(run if run.isascii() else run.decode("latin-1").encode(), document)
            if chosen % MISSPELT_ONE_IN == 0:
                at = chosen % len(run)
                run = run[:at] + run[at + 1:]
                if len(run) < LEAST_LETTERS:
                    continue
            yield run, n


def word_counts(docs: DataFrame) -> DataFrame:
    """Words of LEAST_LETTERS letters or more, and how often they occur (``n``, LEAST_COUNT or more)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for run, n in letter_runs(doc_id, text):
                    held[run] += n
                if len(held) >= MOST_WORDS:
                    yield _table(held)
                    held.clear()
        if held:
            yield _table(held)

    bound_batches(docs.sparkSession)
    # Ids travel as strings, since pandas would turn integers beside a null into floats.
    return (docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


def _table(counts: Counter) -> pd.DataFrame:
    return pd.DataFrame({"word": [run.decode("latin-1") for run in counts], "n": list(counts.values())})


def signatures(some: list[str]) -> np.ndarray:
    """Signatures of each word (row), in the order of ROLES."""
    parts = np.array([_part_sums(word) for word in some], np.uint64).reshape(-1, PARTS)
    total = parts.sum(axis=1, dtype=np.uint64)
    own = [_halves(word, len(word)) for word in some]
    shorter = [_halves(word, len(word) - 1) for word in some]
    columns = []
    for choices, halves in ((_PAIRS, own), (_SINGLES, own), (_SINGLES, shorter)):
        for half in np.array(halves, np.uint64).reshape(-1, 2).T:
            columns += [words.mixed(total - parts[:, out].sum(axis=1, dtype=np.uint64) + words.mixed(half + np.uint64(sum(1 << part for part in out))))
                        for out in choices]
    return np.column_stack(columns)


def _halves(word: str, length: int) -> tuple[int, int]:
    """Values for the first and the last half of a word, halved as one of ``length`` letters is.

    Each also names the half and the length, and leaves its lowest PARTS bits free.
    """
    middle = length // 2
    first, last = crc32(word[:middle].encode()), crc32(word[middle - length:].encode())
    return (first << 24 | length % 2048 << 8 | 1 << 7), (last << 24 | length % 2048 << 8)


def _part_sums(word: str) -> list[int]:
    """For each part, the sum of its elements' values modulo 2**64."""
    sums = [0] * PARTS
    for letter in set(word):
        for nth in range(word.count(letter)):
            value = _element(letter, nth)
            sums[value % PARTS] += value
    return [total & 0xFFFFFFFFFFFFFFFF for total in sums]


@cache
def _element(letter: str, nth: int) -> int:
    """The value of a letter's ``nth`` occurrence, which also decides its part."""
    return int(words.mixed(np.array([ord(letter) << 32 | nth], np.uint64))[0])


def near_words(counted: DataFrame) -> DataFrame:
    """All pairs of near words, both ways round: ``word``, ``n``, ``near``, ``near_n``.

    ``counted`` has each word once, with its count ``n``.
    """
    @F.pandas_udf("array<long>")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in batches:
            yield pd.Series(list(signatures(some.tolist()).view(np.int64)), dtype=object)

    rows = (counted.select("word", "n", F.posexplode(signed("word")).alias("at", "signature"))
            .select("signature", F.element_at(F.array(*map(F.lit, ROLES)), F.col("at") + 1).alias("role"), "word", "n"))
    a, b = rows.alias("a"), rows.alias("b")
    # No condition on one side alone, so that both sides share the same exchange.
    roles = F.expr(f"b.role = if(a.role = {_SHORTER}, {_LONGER}, {_SAME}) and (b.role = {_LONGER} or a.word < b.word)")
    pairs = (a.join(b, (F.col("a.signature") == F.col("b.signature")) & roles & (F.levenshtein("a.word", "b.word", 1) == 1))
             .select("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct())
    return pairs.select("word", "n", F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("p")).select("p.*")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of all texts with their usual forms, one row for each word.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  A word's
    ``form`` is the near word with the greatest count (of several, the first by code
    points) if that is at least FORM_RATIO times the word's own, and null otherwise;
    ``root`` is where following forms ends, the word itself if it has none.  Repeated
    rows count as often as they occur.  Null and empty texts have no words, a null
    ``doc_id`` is treated like any other value, and an empty table gives no rows.
    """
    shared_root(docs.sparkSession)
    counted = word_counts(docs).checkpoint()
    usual = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near", "n")).alias("most"))
    has_form = -F.col("most.less") >= FORM_RATIO * F.col("most.n")
    usual = usual.select("word", "n_near", F.when(has_form, F.col("most.near")).alias("form"),
                         F.when(has_form, -F.col("most.less")).alias("form_n")).checkpoint()
    roots = _roots(usual.where("form is not null").select("word", F.col("form").alias("root")))
    return (counted.join(usual, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one.  Every round doubles the steps taken."""
    while True:
        nexts = forms.select(F.col("word").alias("at"), F.col("root").alias("next"))
        moved = forms.join(nexts, F.col("root") == F.col("at"), "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        forms = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return forms
