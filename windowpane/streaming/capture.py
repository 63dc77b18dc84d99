"""Capture a live subscription in a message log, each message once.

A subscription may deliver a message several times.  The first delivery of each
message id is kept, and the id is remembered for a bounded time by the subscriber's
clock, so that the state doesn't grow forever.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from windowpane.streaming import review_stream as RS

REMEMBERED_DAYS = 7
_TIMES = {"published": "publish_time", "pulled": "pull_time"}  # microseconds in Python, which mean the same in any time zone
_CAPTURED = "message_id string, published long, pulled long, value binary"
_DELIVERY = ["pull_id", "place"]


def delivered_messages(pulls: DataFrame) -> DataFrame:
    """Every message of every answer, with its place there; null entries are left out."""
    return (pulls.select("pull_id", "pull_time", F.posexplode("messages").alias("place", "message")).where("message is not null")
            .select("message.message_id", "message.publish_time", "pull_time", "message.value", *_DELIVERY))


def first_deliveries(pulls: DataFrame, remembered_days: int = REMEMBERED_DAYS) -> DataFrame:
    """The first delivery of each message of a stream of answers, which come in order of time.

    A message that is delivered again more than ``remembered_days`` after its first
    delivery may count as new.  Messages without an id can't be recognised and all stay.
    """
    def unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        if not state.exists:
            first = min((batch.nsmallest(1, _DELIVERY) for batch in batches), key=lambda row: tuple(row[_DELIVERY].iloc[0]))
            # The watermark lags behind the clock by the time that ids are remembered.
            pulled = int(first["pulled"].iloc[0]) // 1000
            state.update((True,))
            state.setTimeoutTimestamp(max(pulled, state.getCurrentWatermarkMs()) + 1)
            yield first[["message_id", *_TIMES, "value"]]

    messages = delivered_messages(pulls.withWatermark("pull_time", f"{int(remembered_days)} days"))
    in_micros = {name: F.unix_micros(time) for name, time in _TIMES.items()}
    known = (messages.where("message_id is not null").withColumns(in_micros).groupBy("message_id")
             .applyInPandasWithState(unseen, _CAPTURED, "seen boolean", "append", GroupStateTimeout.EventTimeTimeout)
             .select("message_id", *[F.timestamp_micros(name).alias(time) for name, time in _TIMES.items()], "value"))
    return known.unionByName(messages.where("message_id is null").drop(*_DELIVERY))


def start_capture(pulls: DataFrame, log_path: str, checkpoint: str, trigger: dict | None = None,
                  state_partitions: int | None = None) -> StreamingQuery:
    """Append each message of the subscription once to the message log at ``log_path``.

    A stopped capture resumes from its checkpoint, and a repeated batch adds nothing
    twice: readers of the log see the files of finished batches only.
    """
    RS.use_state_store(pulls.sparkSession)
    with RS.shuffle_partitions(pulls.sparkSession, state_partitions):
        return (first_deliveries(pulls).writeStream.format("parquet").option("path", log_path)
                .option("checkpointLocation", f"{checkpoint}/capture").trigger(**(trigger or RS.AVAILABLE_NOW)).start())
