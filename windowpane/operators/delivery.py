"""Delivery-quality reports over a delivery log.

The bus delivers at least once and out of order.  These reports show how
often messages are delivered again and how late deliveries arrive, which
is what the stream's watermark delay has to cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windowpane.functions.windows import window_end, window_start

# Lag thresholds reported by the lag profile, in seconds.
LAG_THRESHOLDS = (60, 600, 3600)


def redelivery_summary(log: DataFrame) -> DataFrame:
    """Per topic: deliveries, distinct messages, messages delivered more than
    once, and rows that exactly repeat another row.

    Copies of a row share ``message_id`` and ``pull_time``.  Every step
    combines rows within each task before its shuffle, and the first
    shuffle is keyed by the delivery time as well, so even a message whose
    copies are a large share of the log is spread and collapsed early
    instead of landing whole on one task.
    """
    per_delivery = (log.select("topic", "message_id", "pull_time")
                    .groupBy("topic", "message_id", "pull_time")
                    .agg(F.count(F.lit(1)).alias("copies")))
    per_message = (per_delivery.groupBy("topic", "message_id")
                   .agg(F.sum("copies").alias("rows"),
                        F.count(F.lit(1)).alias("deliveries"),
                        F.sum(F.col("copies") - 1).alias("repeated_rows")))
    return (per_message.groupBy("topic")
            .agg(F.sum("rows").alias("num_rows"),
                 F.count(F.lit(1)).alias("num_messages"),
                 F.count(F.when(F.col("deliveries") > 1, True)).alias("redelivered_messages"),
                 F.sum("repeated_rows").alias("repeated_rows")))


def delivery_lag_profile(log: DataFrame) -> DataFrame:
    """Per topic and publish hour: deliveries, how many arrived later than
    one minute, ten minutes and one hour after publishing, how many arrived
    before their publish time (clock skew), and the largest lag in seconds.
    """
    lag_us = F.unix_micros("pull_time") - F.unix_micros("publish_time")
    # Hours counted from the Unix epoch, whatever the session time zone.
    hour = window_start(F.col("publish_time"), 3600)
    aggs = [F.count(F.lit(1)).alias("num_rows")]
    for seconds in LAG_THRESHOLDS:
        label = f"{seconds // 60}m" if seconds < 3600 else f"{seconds // 3600}h"
        aggs.append(F.count(F.when(F.col("lag_us") > seconds * 1_000_000, True))
                    .alias(f"lag_over_{label}"))
    aggs.append(F.count(F.when(F.col("lag_us") < 0, True)).alias("pulled_before_publish"))
    aggs.append((F.max("lag_us") / F.lit(1_000_000.0)).alias("max_lag_seconds"))
    return (log.select("topic", hour.alias("publish_hour"), lag_us.alias("lag_us"))
            .groupBy("topic", "publish_hour").agg(*aggs))


# Watermark delays compared by the late-delivery report, in seconds.
LATE_DELAYS = (60, 600, 3600)


def late_delivery_report(reviews: DataFrame, trigger_seconds: int = 60,
                         window_seconds: int = 60,
                         delays: tuple[int, ...] = LATE_DELAYS) -> DataFrame:
    """Accepted deliveries a live stream would drop as late, per watermark delay.

    A stream with a processing-time trigger of ``trigger_seconds`` takes its
    micro-batches as slices of pull time aligned to the epoch, one stream
    per topic.  Spark drops a message in a batch when its window ended at or
    before the watermark of two batches back: the latest publish time seen
    up to that batch, minus the delay.  A trigger without messages counts as a
    batch, since it moves the watermark too.  ``reviews`` holds accepted
    reviews (``topic``, ``publish_time``, ``pull_time``).  Output, per topic
    and publish hour: ``num_rows`` and, for each delay, ``dropped_<delay>``.

    Messages are counted per slice and window first, so that a busy minute
    doesn't meet in one task; only counts are joined with the marks.
    """
    trigger_us = int(trigger_seconds) * 1_000_000
    start = window_start(F.col("publish_time"), int(window_seconds))
    counts = (reviews.select(
        "topic", "publish_time",
        F.expr(f"unix_micros(pull_time) div {trigger_us}").alias("slice"),
        window_start(F.col("publish_time"), 3600).alias("publish_hour"),
        window_end(start, int(window_seconds)).alias("window_end"))
        .groupBy("topic", "slice", "publish_hour", "window_end")
        .agg(F.count(F.lit(1)).alias("n"), F.max("publish_time").alias("latest")))
    per_slice = counts.groupBy("topic", "slice").agg(F.max("latest").alias("latest"))
    two_back = Window.partitionBy("topic").orderBy("slice").rangeBetween(Window.unboundedPreceding, -2)
    marks = per_slice.select("topic", "slice", F.max("latest").over(two_back).alias("mark"))
    joined = counts.join(marks, ["topic", "slice"])
    aggs = [F.sum("n").alias("num_rows")]
    for delay in delays:
        late = F.col("window_end") <= F.col("mark") - F.expr(f"INTERVAL {int(delay)} SECONDS")
        label = f"{delay // 60}m" if delay < 3600 else f"{delay // 3600}h"
        aggs.append(F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias(f"dropped_{label}"))
    return joined.groupBy("topic", "publish_hour").agg(*aggs)
