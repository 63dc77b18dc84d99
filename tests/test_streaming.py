"""Streaming statistics: late data, restarts, replayed batches, stream equals batch."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from windowpane.operators import reviews as R
from windowpane.operators import stats as S
from windowpane.plans import runs
from windowpane.sources import messages as M
from windowpane.sources import tables as T
from windowpane.streaming import review_stream as RS
from windowpane.testing import normal_rows

BASE = dt.datetime(2024, 1, 1)


def _publish(spark, log, rows, start_id):
    data = [(f"m{start_id + i}", "t", BASE + dt.timedelta(seconds=s), BASE + dt.timedelta(seconds=s),
             None, bytearray(f'{{"url":"{u}","review":"positive"}}'.encode()))
            for i, (u, s) in enumerate(rows)]
    spark.createDataFrame(data, M.ENVELOPE).coalesce(1).write.mode("append").parquet(log)


def test_late_data_dropped_and_restart_never_repeats(spark, scratch):
    log, ckpt, parsed = f"{scratch}/log", f"{scratch}/ckpt", f"{scratch}/parsed"
    table = f"{scratch}/t"
    windowed = [T.Field("window_start", "timestamp", True)] + T.STATS_FIELDS
    T.create_table(spark, table, windowed)

    def step(rows, start_id):
        if rows:
            _publish(spark, log, rows, start_id)
        RS.run_review_stats_available(M.read_message_stream(spark, log), table, ckpt, parsed,
                                      seconds=60, watermark_delay_seconds=0, fields=windowed,
                                      keep_window=True)
        got = T.read_table(spark, table, windowed).collect()
        return sorted((int((r.window_start - BASE).total_seconds()), r.url, r.num_reviews) for r in got)

    assert step([("a", 1), ("a", 59), ("b", 30), ("a", 70)], 0) == [(0, "a", 2), (0, "b", 1)]
    # a@10 arrives after its window closed and is dropped; a@65 is kept.
    assert step([("a", 10), ("a", 65)], 10) == [(0, "a", 2), (0, "b", 1)]
    assert step([("a", 120)], 20) == [(0, "a", 2), (0, "b", 1), (60, "a", 2)]
    assert step([], 30) == [(0, "a", 2), (0, "b", 1), (60, "a", 2)]


class _StopAfter:
    """Sink wrapper that raises right after a batch was written."""

    def __init__(self, sink, batch_id):
        self.sink, self.batch_id = sink, batch_id

    def __call__(self, df, batch_id):
        self.sink(df, batch_id)
        if batch_id == self.batch_id:
            raise RuntimeError("stop after write")


def test_replayed_batch_replaces_its_own_rows(spark, scratch):
    log, control, table, ckpt, parsed = (f"{scratch}/log", f"{scratch}/control", f"{scratch}/t",
                                         f"{scratch}/ckpt", f"{scratch}/parsed")
    T.create_table(spark, table, T.STATS_FIELDS)
    RS.create_control_log(spark, control)
    for k in range(4):
        _publish(spark, log, [(f"u{k % 2}", 3600 * k + j) for j in range(5)], 100 * k)

    def process(wrapper=None):
        stream = (M.read_message_stream(spark, log, max_files_per_trigger=1)
                  .unionByName(M.read_message_stream(spark, control)))
        RS.run_review_stats_available(stream, table, ckpt, parsed,
                                      watermark_delay_seconds=10 ** 6, sink_wrapper=wrapper,
                                      stats_files_per_trigger=1)

    with pytest.raises(StreamingQueryException):
        process(lambda s: _StopAfter(s, 1))
    RS.replay_to_end(process, lambda: M.publish_sentinel(spark, control, "control"))
    got = normal_rows(T.read_table(spark, table, T.STATS_FIELDS).collect())
    batch = S.window_stats(R.prepare_reviews(M.read_message_log(spark, log)), 60)
    assert got == normal_rows(batch.collect())
    assert len(got) == 4


def test_rejected_messages_stay_in_the_parsed_log(spark, scratch):
    log, table, ckpt, parsed = f"{scratch}/log", f"{scratch}/t", f"{scratch}/ckpt", f"{scratch}/parsed"
    T.create_table(spark, table, T.STATS_FIELDS)
    # Payloads made up for the test, one of them damaged.
    rows = [("m1", "t", BASE, BASE, None, bytearray(b'{"url":"a","review":"positive"}')),
            ("m2", "t", BASE, BASE, None, bytearray(b'{"url":"a","review":"positive"'))]
    spark.createDataFrame(rows, M.ENVELOPE).write.parquet(log)
    RS.run_review_stats_available(M.read_message_stream(spark, log), table, ckpt, parsed)
    quarantined = RS.read_quarantine(spark, parsed).collect()
    assert [(r.message_id, r.reason, bytes(r.value)) for r in quarantined] == \
        [("m2", "bad_json", b'{"url":"a","review":"positive"')]


def test_state_partitions_fixed_per_query_and_session_restored(spark, scratch):
    log, table, ckpt, parsed = f"{scratch}/log", f"{scratch}/t", f"{scratch}/ckpt", f"{scratch}/parsed"
    T.create_table(spark, table, T.STATS_FIELDS)
    _publish(spark, log, [("a", 1), ("b", 2)], 0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    RS.await_all([RS.start_parse(M.read_message_stream(spark, log), parsed, ckpt)])
    query = RS.start_window_stats(spark, parsed, table, ckpt, state_partitions=3)
    query.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    progress = [p for p in query.recentProgress if p["stateOperators"]]
    assert progress and progress[0]["stateOperators"][0]["numShufflePartitions"] == 3


def test_configured_streams_equal_batch(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from windowpane.plans import batch as B

    settings = spark.read.parquet(f"{sf001}/job_settings.parquet")
    jobs = (B.settings_with_validity(settings).where(F.col("problem").isNull())
            .select("job_id", "topic", "window_seconds", "dataset", "table_name").collect())
    control, parsed = f"{scratch}/control", f"{scratch}/parsed"
    RS.create_control_log(spark, control)
    stream = (M.read_message_stream(spark, sf001, file_filter="review_log.parquet")
              .unionByName(M.read_message_stream(spark, control)))

    def table_for(dataset, name):
        return f"{scratch}/wh/{dataset}/{name}"

    def process():
        RS.await_all([RS.start_parse(stream, parsed, f"{scratch}/ckpt", parse_partitions=8)])
        RS.await_all(RS.start_configured_stats(spark, parsed, jobs, table_for, f"{scratch}/jobs",
                                               watermark_delay_seconds=8 * RS.DAY_SECONDS,
                                               state_partitions=4))

    def close():
        for topic in {j.topic for j in jobs}:
            M.publish_sentinel(spark, control, topic)

    RS.replay_to_end(process, close)
    staged, _ = B.configured_jobs_run(runs.review_log(spark, sf001), settings,
                                      lambda d, n: f"{scratch}/wh-batch/{d}/{n}",
                                      f"{scratch}/stage", f"{scratch}/batch-ckpt")
    names = [f.name for f in T.STATS_FIELDS]
    for job in jobs:
        streamed = T.read_table(spark, table_for(job.dataset, job.table_name), T.STATS_FIELDS)
        batch = staged.where(F.col("job_id") == job.job_id).select(*names)
        assert normal_rows(streamed.collect()) == normal_rows(batch.collect())
