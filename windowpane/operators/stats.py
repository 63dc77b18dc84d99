"""Per-window statistics and input-quality counts.

Aggregations use only algebraic aggregates (count, sum, min, max), so Spark
combines rows within each task before the shuffle: a URL holding a large
share of all messages still sends one row per window from each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windowpane.functions.windows import window_end, window_seconds, window_start

STATS_COLUMNS = ("url", "num_reviews", "score", "first_date", "last_date")


def _stats_aggregates() -> list[Column]:
    return [F.count(F.lit(1)).alias("num_reviews"),
            F.avg("score").alias("score"),
            F.min("processing_time").alias("first_date"),
            F.max("processing_time").alias("last_date")]


def window_stats(reviews: DataFrame, seconds: int = 60, keep_window: bool = False,
                 time_col: str = "publish_time") -> DataFrame:
    """Statistics per tumbling window and exact URL value.

    ``reviews`` holds scored, stamped rows (``url``, ``score``,
    ``processing_time`` and the event time).  Each row counts, repeats
    included; a null URL is a group of its own.  Output columns: ``url``,
    ``num_reviews``, ``score`` (mean score), ``first_date`` and
    ``last_date`` (least and greatest processing time), preceded by
    ``window_start`` and ``window_end`` when ``keep_window`` is set.
    Works on streaming input with a watermark on ``time_col``.
    """
    length = window_seconds(seconds)
    grouped = (reviews
               .groupBy(F.window(time_col, f"{length} seconds").alias("window"), "url")
               .agg(*_stats_aggregates()))
    if keep_window:
        return grouped.select(F.col("window.start").alias("window_start"),
                              F.col("window.end").alias("window_end"), *STATS_COLUMNS)
    return grouped.select(*STATS_COLUMNS)


def multi_window_stats(reviews: DataFrame, lengths: Sequence[int] = (60, 300, 3600),
                       time_col: str = "publish_time") -> DataFrame:
    """Window statistics for several window lengths in one pass.

    Each row is counted once per length, labelled ``window_seconds``; all
    lengths share one scan and one shuffle.
    """
    lengths = sorted({int(x) for x in lengths})
    if not lengths or lengths[0] < 1:
        raise ValueError(f"window lengths must be whole seconds >= 1: {lengths}")
    per_length = reviews.withColumn(
        "window_seconds", F.explode(F.array(*[F.lit(x) for x in lengths])))
    start = window_start(F.col(time_col), F.col("window_seconds"))
    grouped = (per_length
               .groupBy("window_seconds", start.alias("window_start"), "url")
               .agg(*_stats_aggregates()))
    return grouped.select(
        "window_seconds", "window_start",
        window_end(F.col("window_start"), F.col("window_seconds")).alias("window_end"),
        *STATS_COLUMNS)


def reject_reason_counts(rejected: DataFrame) -> DataFrame:
    """Rejected rows per topic and reason, and how many distinct messages they are."""
    return (rejected.groupBy("topic", "reason")
            .agg(F.count(F.lit(1)).alias("num_rows"),
                 F.countDistinct("message_id").alias("num_messages")))


def rollup_window_stats(stats: DataFrame, seconds: int, source_seconds: int = 60) -> DataFrame:
    """Roll window statistics up into longer windows, without the messages.

    ``stats`` holds rows of ``window_stats(..., keep_window=True)`` for
    windows of ``source_seconds``; ``seconds`` must be a whole multiple of
    it, so every short window lies in exactly one long window.  Counts add
    up, first and last dates combine by min and max, and the score is
    recombined exactly: each row's positives are ``round(num_reviews *
    score)``.
    """
    seconds, source_seconds = int(seconds), int(source_seconds)
    if seconds < source_seconds or seconds % source_seconds:
        raise ValueError(f"{seconds} s windows are not made of whole {source_seconds} s windows")
    start = window_start(F.col("window_start"), seconds)
    positives = F.round(F.col("num_reviews") * F.col("score")).cast("bigint")
    grouped = (stats.groupBy(start.alias("window_start"), "url")
               .agg(F.sum("num_reviews").alias("num_reviews"),
                    F.sum(positives).alias("positives"),
                    F.min("first_date").alias("first_date"),
                    F.max("last_date").alias("last_date")))
    return grouped.select(
        "window_start", window_end(F.col("window_start"), seconds).alias("window_end"), "url",
        "num_reviews", (F.col("positives") / F.col("num_reviews")).alias("score"),
        "first_date", "last_date")
