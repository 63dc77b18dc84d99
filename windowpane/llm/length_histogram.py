"""Token totals for every context limit, from an exact histogram of encoded lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windowpane.llm.encoding import bound_batches, count_tokens
from windowpane.runtime import shared_root

# Lengths that are summed as one block before the blocks are summed.
BLOCK = 1024


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of documents of each encoded length: ``n_tokens``, ``n_docs``.

    A null or empty text has length 0.  The count is exact and combines before
    the shuffle, so neither a frequent length nor a repeated row costs more.
    """
    bound_batches(docs.sparkSession)
    return (docs.select(count_tokens(F.col("text"), tokenizer).alias("n_tokens"))
            .groupBy("n_tokens").agg(F.count("*").alias("n_docs")))


def suffix_totals(histogram: DataFrame) -> DataFrame:
    """Totals that answer any context limit, one row for each length that occurs.

    For the row of length L, ``docs_from`` and ``tokens_from`` count the
    documents of L tokens or more and their tokens, ``truncated_tokens`` is
    the corpus size when every text is cut at L tokens, and ``quantile`` the
    share of documents of at most L tokens.  ``docs_beyond`` documents are
    longer than L, so that cutting at a limit M up to the next length leaves
    ``truncated_tokens + (M - L) * docs_beyond`` tokens.  An empty histogram
    gives no rows.

    Lengths are summed within blocks and the few block totals across blocks,
    so that no task receives all lengths.  The histogram is written once, so
    that its two uses don't encode the texts twice.
    """
    shared_root(histogram.sparkSession)
    rows = histogram.checkpoint().withColumns({
        "block": F.floor(F.col("n_tokens") / BLOCK), "tokens": F.col("n_tokens") * F.col("n_docs")})
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (rows.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("block_tokens"))
              .select("block",
                      F.coalesce(F.sum("docs").over(later), F.lit(0)).alias("docs_after"),
                      F.coalesce(F.sum("block_tokens").over(later), F.lit(0)).alias("tokens_after"),
                      F.sum("docs").over(everything).alias("all_docs"),
                      F.sum("block_tokens").over(everything).alias("all_tokens")))
    onwards = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    totals = rows.join(blocks, "block").withColumns({
        "docs_from": F.sum("n_docs").over(onwards) + F.col("docs_after"),
        "tokens_from": F.sum("tokens").over(onwards) + F.col("tokens_after")})
    beyond = F.col("docs_from") - F.col("n_docs")
    return totals.select(
        "n_tokens", "n_docs", "docs_from", "tokens_from", beyond.alias("docs_beyond"),
        (F.col("all_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("docs_from")).alias("truncated_tokens"),
        (1 - beyond / F.col("all_docs")).alias("quantile"))


def length_quantile(totals: DataFrame, share: float) -> DataFrame:
    """The least length that at least ``share`` of the documents don't exceed."""
    return totals.where(F.col("quantile") >= share).agg(F.min("n_tokens").alias("n_tokens"))


def truncated_total(totals: DataFrame, limit: int) -> DataFrame:
    """Tokens left when every text is cut at ``limit`` tokens, for any limit from 0."""
    below = totals.where(F.col("n_tokens") <= limit).agg(
        F.max_by(F.struct("n_tokens", "truncated_tokens", "docs_beyond"), "n_tokens").alias("at"))
    every = totals.agg(F.max("docs_from").alias("all_docs"))
    # Below the shortest text, every text is cut at the limit.
    return below.join(every).select(F.coalesce(
        F.col("at.truncated_tokens") + (limit - F.col("at.n_tokens")) * F.col("at.docs_beyond"),
        limit * F.col("all_docs"), F.lit(0)).alias("tokens"))
