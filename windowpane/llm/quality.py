"""Quality rules for documents, judged together with the host they come from.

Some rules reject a document by themselves.  The others are too weak for that:
a price list may hold many symbols, a poem may repeat lines.  They count only
on hosts where they fail often.  A small host's failure rate says little, so
every rate is shrunk towards the usual one by a beta prior that is fitted to
the rates of all hosts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windowpane.llm.encoding import bound_batches
from windowpane.runtime import shared_root

WINDOW_WORDS = 8
_SYMBOLS = "#*$%&|<>"
_HAS_WORD = re.compile("[^\x20\x09-\x0d]").search
METRICS = ("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
           "n_repeat_words long")

# Rules that reject a document whatever its host.
BASE_RULES = {
    "short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}
# Rules that reject a document only on hosts where they fail often.
HOST_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "dup_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}


def text_metrics(text: str | None) -> tuple[int, ...]:
    """The METRICS of a whole text; all are 0 for a null or blank one.

    Words are separated by ASCII white space.  ``n_lines`` counts lines with a
    word and ``n_dup_lines`` those equal to an earlier line.
    ``n_repeat_words`` counts the words in 8-word windows that the text holds
    twice or more, the first occurrence included.
    """
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if _HAS_WORD(line)]
    return (len(words), len(b"".join(words).decode()), sum(map(text.count, _SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), _words_in_repeated_windows(words))


def _words_in_repeated_windows(words: list[bytes]) -> int:
    if len(words) <= WINDOW_WORDS:
        return 0
    runs = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    width = 1
    while width < WINDOW_WORDS:  # a run's hash combines those of its two halves
        runs = (runs[:-width] ^ (runs[:-width] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + runs[width:]
        width *= 2
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(runs, twice))
    change[starts] += 1
    change[starts + WINDOW_WORDS] -= 1
    return int((np.cumsum(change) > 0).sum())


def judged_documents(docs: DataFrame, host: str = "source", host_limit: float = 0.05) -> DataFrame:
    """Metrics and verdict of every document, one row for each input row.

    Returns ``doc_id``, the host column, ``text_hash``, the METRICS,
    ``base_failed`` and ``kept``.  A document is kept unless a base rule
    fails, or a host rule fails that fails on more than ``host_limit`` of the
    host's documents (shrunk rate).  Documents with a null host are judged as
    one host of its own.  An empty table gives no rows.
    """
    @F.pandas_udf(METRICS)
    def metrics(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in METRICS.split(", ")]
        for texts in batches:
            yield pd.DataFrame([text_metrics(text) for text in texts], columns=names)

    spark = docs.sparkSession
    bound_batches(spark)
    shared_root(spark)
    measured = docs.select("doc_id", F.col(host).alias("host"), F.xxhash64("text").alias("text_hash"),
                           metrics("text").alias("m")).select("doc_id", "host", "text_hash", "m.*")
    # Written once: the host rates and the verdicts both need the metrics.
    measured = measured.withColumns(
        {"base_failed": _any(map(F.expr, BASE_RULES.values()))} | {f"{name}_failed": F.expr(rule) for name, rule in HOST_RULES.items()}
    ).checkpoint()

    hosts = host_rates(measured).select("host", *[
        (F.col(f"{name}_rate") > host_limit).alias(f"{name}_strict") for name in HOST_RULES])
    # Only documents that fail a host rule need their host's verdict.  The others
    # get keys that match no host, so that a large host's rows spread.
    needs_host = _any(F.col(f"{name}_failed") for name in HOST_RULES)
    spread = F.when(needs_host, F.lit(0)).otherwise(1 + F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(1 << 20)))
    left, right = measured.withColumn("spread", spread).alias("d"), hosts.withColumn("spread", F.lit(0).cast("long")).alias("h")
    judged = left.join(right, F.expr("d.host <=> h.host and d.spread = h.spread"), "left")
    rejected_by_host = _any(F.col(f"{name}_failed") & F.coalesce(f"{name}_strict", F.lit(False)) for name in HOST_RULES)
    return judged.select("d.doc_id", F.col("d.host").alias(host), "text_hash",
                         *[column.split()[0] for column in METRICS.split(", ")],
                         "base_failed", (~F.col("base_failed") & ~rejected_by_host).alias("kept"))


def host_rates(measured: DataFrame) -> DataFrame:
    """Failure rate of each host rule on each host, shrunk by an empirical beta prior.

    Expects ``host`` and a ``<rule>_failed`` column for each host rule;
    returns ``host``, ``n_docs`` and the ``<rule>_rate`` columns.  The prior is
    fitted by moments: its mean is the mean host rate, and its weight follows
    from how much rates differ beyond what chance explains.
    """
    counts = measured.groupBy("host").agg(F.count("*").alias("n_docs"), *[
        F.sum(F.col(f"{name}_failed").cast("long")).alias(name) for name in HOST_RULES])
    moments = counts.agg(F.avg(1 / F.col("n_docs")).alias("chance"), *[
        part for name in HOST_RULES for part in (
            F.avg(F.col(name) / F.col("n_docs")).alias(f"{name}_mean"),
            F.var_pop(F.col(name) / F.col("n_docs")).alias(f"{name}_variance"))]).first()
    return counts.select("host", "n_docs", *[
        _shrunk(F.col(name), F.col("n_docs"), moments[f"{name}_mean"], moments[f"{name}_variance"], moments["chance"])
        .alias(f"{name}_rate") for name in HOST_RULES])


def beta_prior(mean: float | None, variance: float | None, chance: float | None) -> tuple[float, float]:
    """Failures and successes that the prior adds to a host's counts.

    ``chance`` is the mean of 1/n over the hosts: rates differ by about
    ``mean * (1 - mean) * chance`` even when all hosts are alike.
    """
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    spread = mean * (1 - mean)
    real = max((variance or 0.0) - spread * (chance or 0.0), spread * 1e-4)
    weight = max(spread / real - 1, 1.0)
    return mean * weight, (1 - mean) * weight


def _shrunk(failed: Column, total: Column, mean: float, variance: float, chance: float) -> Column:
    failures, successes = beta_prior(mean, variance, chance)
    return (failed + failures) / (total + failures + successes)


def kept_documents(docs: DataFrame, host: str = "source", host_limit: float = 0.05) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the rules keep."""
    rejected = (judged_documents(docs, host, host_limit).where(~F.col("kept"))
                .select("doc_id", host, "text_hash").distinct().alias("r"))
    return docs.alias("d").join(
        rejected, F.expr(f"d.doc_id <=> r.doc_id and d.`{host}` <=> r.`{host}` and xxhash64(d.text) = r.text_hash"),
        "left_anti")


def _any(conditions) -> Column:
    return F.coalesce(F.greatest(*conditions), F.lit(False))
