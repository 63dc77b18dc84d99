"""Decode, parse, score and stamp review messages.

Every function takes and returns a DataFrame and works the same on batch and
streaming input.  Inputs carry the message envelope (at least ``value``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, DoubleType, StringType, StructField, StructType,
                               TimestampType)

from windowpane.functions import payload as P
from windowpane.functions.windows import whole_seconds, window_seconds
from windowpane.runtime import prepare_session


class RejectedMessageError(RuntimeError):
    """Raised by strict jobs when a message cannot be decoded or parsed."""


def decode_payloads(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``text`` (the payload as strict UTF-8) and ``error`` (bad_utf8).

    One row per input row.  Invalid bytes give a null text and never a
    replacement character.
    """
    text = P.utf8_text(F.col(value))
    return (messages
            .withColumn("text", text)
            .withColumn("error", F.when(F.col("text").isNull(), F.lit(P.BAD_UTF8))))


def parse_reviews(messages: DataFrame, value: str = "value") -> DataFrame:
    """Parse each payload as one JSON object and keep ``url`` and ``review``.

    Adds ``url`` (the string or null), ``review`` (the string, or null when
    the review is not a JSON string), ``error`` (the first reject reason or
    null) and, for re-encoding, ``url_variant`` and ``review_variant`` with
    the parsed JSON values.  With an error, all four are null.

    The parse runs once per row: it sits behind a generator, which the
    optimizer neither copies into later filters nor merges into projections.
    """
    prepare_session(messages.sparkSession)
    staged = messages.withColumn("_text", P.utf8_text(F.col(value)))
    parsed = staged.select(
        *[F.col(c) for c in messages.columns],
        F.inline(F.array(F.struct(
            F.col("_text").alias("_text"),
            P.json_element_count(F.col("_text")).alias("_count"),
            P.json_url_review(F.col("_text")).alias("_fields")))))
    error = P.reject_reason(F.col("_text"), F.col("_count"), F.col("_fields"))
    parsed = parsed.withColumn("error", error)
    ok = F.col("error").isNull()
    url_v = F.col("_fields").getField("url")
    review_v = F.col("_fields").getField("review")
    return (parsed.select(
        *[F.col(c) for c in messages.columns],
        F.when(ok, F.call_function("variant_get", url_v, F.lit("$"), F.lit("string"))).alias("url"),
        F.when(ok, P.variant_string(review_v)).alias("review"),
        F.col("error"),
        F.when(ok, url_v).alias("url_variant"),
        F.when(ok, review_v).alias("review_variant")))


def repair_reviews(messages: DataFrame, value: str = "value") -> DataFrame:
    """Mend the usual faults of senders in payloads, and parse what comes out.

    In this order: a leading byte-order mark goes; bytes that aren't valid UTF-8 are
    read as ISO-8859-1; a missing ``url`` is taken from the last key of that name in
    other capitals, and a missing ``review`` from the last such ``review`` or
    ``reviews``.  Adds ``url``, ``review`` and ``error`` as ``parse_reviews`` does.
    """
    prepare_session(messages.sparkSession)
    raw = F.col(value)
    unmarked = F.when(F.startswith(raw, F.unhex(F.lit("EFBBBF"))), F.substring(raw, 4, 2**31 - 1)).otherwise(raw)
    text = F.coalesce(P.utf8_text(F.col("_bytes")), F.decode("_bytes", "ISO-8859-1"))
    # Behind a generator, the text is parsed once and not again in each expression on it.
    parsed = (messages.withColumn("_bytes", unmarked).withColumn("_text", text)
              .select(*messages.columns, F.inline(F.array(F.struct(
                  F.col("_text"), P.json_element_count(F.col("_text")).alias("_count"), P.json_entries(F.col("_text")).alias("_entries"))))))
    url, review = P.entry_named(F.col("_entries"), "url", "url"), P.entry_named(F.col("_entries"), "review", "review", "reviews")
    parsed = parsed.withColumn("_fields", F.when(F.col("_entries").isNotNull(), F.struct(url.alias("url"), review.alias("review"))))
    parsed = parsed.withColumn("error", P.reject_reason(F.col("_text"), F.col("_count"), F.col("_fields")))
    ok = F.col("error").isNull()
    return parsed.select(*messages.columns, F.when(ok, P.variant_string(F.col("_fields.url"))).alias("url"),
                         F.when(ok, P.variant_string(F.col("_fields.review"))).alias("review"), "error")


def accepted_reviews(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_reviews`` without an error."""
    return parsed.where(F.col("error").isNull())


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_reviews`` with an error, the reason in ``reason``."""
    return parsed.where(F.col("error").isNotNull()).withColumnRenamed("error", "reason")


def score_reviews(reviews: DataFrame) -> DataFrame:
    """Add ``score``: 1.0 for a review of exactly ``positive``, else 0.0."""
    return reviews.withColumn("score", P.review_score(F.col("review")))


def strict_scores(parsed: DataFrame) -> DataFrame:
    """Score every row and fail the job on the first rejected message.

    The error names the message and the reason.  Nothing downstream commits
    once a task fails, so a failing job writes no output.
    """
    fail = F.raise_error(F.concat(
        F.lit(f"{RejectedMessageError.__name__}: message "),
        F.coalesce(F.col("message_id"), F.lit("?")),
        F.lit(" rejected: "), F.col("error")))
    return parsed.withColumn(
        "score", F.when(F.col("error").isNotNull(), fail)
        .otherwise(P.review_score(F.col("review"))).cast("double"))


def stamp_processing_time(reviews: DataFrame, clock: str | None = "pull_time") -> DataFrame:
    """Add ``processing_time``: the worker clock truncated to whole seconds.

    ``clock`` names the column holding the worker's clock reading (for a
    delivery log, ``pull_time``).  Without one, the current time is used;
    Spark fixes it once per query or micro-batch.
    """
    reading = F.col(clock) if clock else F.current_timestamp()
    return reviews.withColumn("processing_time", whole_seconds(reading))


def assign_windows(reviews: DataFrame, seconds: int = 60,
                   time_col: str = "publish_time") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window by event time."""
    w = F.window(time_col, f"{window_seconds(seconds)} seconds")
    return (reviews.withColumn("_window", w)
            .withColumn("window_start", F.col("_window.start"))
            .withColumn("window_end", F.col("_window.end"))
            .drop("_window"))


def prepare_reviews(messages: DataFrame, clock: str | None = "pull_time",
                    strict: bool = False) -> DataFrame:
    """Parse, score and stamp messages: the input of the window statistics.

    Lenient mode keeps accepted rows only; strict mode fails on a rejected one.
    """
    parsed = parse_reviews(messages)
    scored = strict_scores(parsed) if strict else score_reviews(accepted_reviews(parsed))
    return stamp_processing_time(scored, clock)


# One parsed message: accepted ones as a narrow projection for the
# statistics, rejected ones with their envelope and reason.  ``outcome`` is
# ``accepted`` or ``rejected``.
OUTCOME_SCHEMA = StructType([
    StructField("message_id", StringType()),
    StructField("topic", StringType()),
    StructField("publish_time", TimestampType()),
    StructField("pull_time", TimestampType()),
    StructField("value", BinaryType()),
    StructField("url", StringType()),
    StructField("review", StringType()),
    StructField("score", DoubleType()),
    StructField("processing_time", TimestampType()),
    StructField("reason", StringType()),
    StructField("outcome", StringType()),
])


def parse_outcomes(messages: DataFrame, clock: str | None = "pull_time") -> DataFrame:
    """Parse, score and stamp every message, keeping rejected ones whole.

    The result has ``OUTCOME_SCHEMA``; written once, it feeds both the
    window statistics (accepted rows) and the quarantine (rejected rows),
    so payloads are parsed a single time.  Payload bytes are kept only for
    rejected messages.
    """
    parsed = parse_reviews(messages)
    rejected = F.col("error").isNotNull()
    present = set(messages.columns)
    stamped = stamp_processing_time(
        parsed.withColumn("score", P.review_score(F.col("review"))), clock)
    cols = []
    for field in OUTCOME_SCHEMA.fields:
        name = field.name
        if name == "value":
            cols.append(F.when(rejected, F.col("value")).alias(name))
        elif name == "reason":
            cols.append(F.col("error").alias(name))
        elif name == "outcome":
            cols.append(F.when(rejected, F.lit("rejected")).otherwise(F.lit("accepted")).alias(name))
        elif name in present or name in ("url", "review", "score", "processing_time"):
            cols.append(F.col(name).cast(field.dataType).alias(name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(name))
    return stamped.select(*cols)
