"""Landing folders, message logs and publishing."""

import os
import time

from windowpane.operators import reviews as R
from windowpane.sources import messages as M
from windowpane.streaming import review_stream as RS

# Message files made up for the test: multi-line, CRLF, byte-order mark,
# Latin-1, two objects, white space only, empty.
FILES = {
    "a.json": b'{\n\t"review": "positive",\n\n\t"url": "https://shop.example/lamp"\n}',
    "b.json": b'{\r\n "url": "u", "review": "negative"\r\n}\r\n',
    "c.json": b'\xef\xbb\xbf{"url":"u","review":"positive"}',
    "d.json": '{"url":"café","review":"positive"}'.encode("latin-1"),
    "e.json": b'{"url":"u","review":"positive"}\n{"url":"v","review":"positive"}',
    "f.json": b"  \n ",
    "g.json": b"",
}


def _landing(folder):
    os.makedirs(folder, exist_ok=True)
    for name, content in FILES.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)


def test_whole_files_become_messages(spark, scratch):
    _landing(f"{scratch}/landing")
    got = {os.path.basename(r.path): bytes(r.value)
           for r in M.read_message_files(spark, f"{scratch}/landing").collect()}
    assert got == {k: v for k, v in FILES.items() if v}
    parsed = {os.path.basename(r.path): r.error for r in
              R.parse_reviews(M.read_message_files(spark, f"{scratch}/landing")).collect()}
    assert parsed == {"a.json": None, "b.json": None, "c.json": "bad_json", "d.json": "bad_utf8",
                      "e.json": "bad_json", "f.json": "bad_json"}


def test_file_stream_counts_each_file_once(spark, scratch):
    _landing(f"{scratch}/landing")
    _landing(f"{scratch}/landing/2026-03-02")
    table = f"{scratch}/mirror"
    for _ in range(2):
        stream = M.read_message_file_stream(spark, f"{scratch}/landing")
        q = (stream.writeStream.format("parquet").option("path", table)
             .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start())
        q.awaitTermination()
    assert spark.read.parquet(table).count() == 12


def test_publish_keeps_bytes_and_earlier_rows(spark, scratch):
    log = f"{scratch}/log"
    rows = [(bytearray(v),) for v in FILES.values() if v]
    first = M.publish_messages(spark.createDataFrame(rows, "value binary"), log, "reviews-main")
    second = M.publish_messages(spark.createDataFrame(rows, "value binary"), log, "reviews-main")
    assert sorted(bytes(r.value) for r in first.collect()) == sorted(bytes(v[0]) for v in rows)
    ids = [r.message_id for r in first.collect()] + [r.message_id for r in second.collect()]
    assert len(set(ids)) == len(ids) == 2 * len(rows)
    assert M.read_message_log(spark, log).count() == 2 * len(rows)


def test_sentinel_is_a_valid_message(spark, scratch):
    M.publish_sentinel(spark, f"{scratch}/control", "control")
    parsed = R.parse_reviews(M.read_message_log(spark, f"{scratch}/control")).first()
    assert parsed.error is None
    assert parsed.publish_time.year == M.FAR_FUTURE.year


def test_writer_id_is_stable_per_checkpoint():
    assert RS.writer_id("/a/b/") == RS.writer_id("/a/b")
    assert RS.writer_id("/a/b") != RS.writer_id("/a/c")


def test_kafka_records_map_to_the_envelope(spark):
    import datetime as dt
    # Records made up for the test, in the Kafka source's schema.
    t = dt.datetime(2026, 3, 2, 12, 0, 0)
    records = spark.createDataFrame(
        [(bytearray(b"https://x/item/1"), bytearray(b'{"url":"u","review":"positive"}'),
          "reviews-main", 3, 41, t, 0),
         (bytearray(b"\xff"), bytearray(b"{}"), "reviews-main", 3, 42, t, 0),
         (None, bytearray(b"{}"), "reviews-mobile", 0, 7, t, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int")
    rows = M.kafka_to_envelope(records).collect()
    assert [f.name for f in M.ENVELOPE.fields] == list(rows[0].asDict())
    assert [r.message_id for r in rows] == ["reviews-main/3/41", "reviews-main/3/42",
                                            "reviews-mobile/0/7"]
    assert [r.ordering_key for r in rows] == ["https://x/item/1", None, None]
    assert rows[0].publish_time == t and rows[0].pull_time is None
    assert R.parse_reviews(M.kafka_to_envelope(records)).first().url == "u"


def test_publish_attributes_travel_with_the_publish_only(spark, scratch):
    from pyspark.sql import functions as F

    # Payloads made up for the test.
    rows = spark.createDataFrame([("s1", bytearray(b'{"url":"u","review":"x"}'))],
                                 "source string, value binary")
    out = M.publish_messages(rows, f"{scratch}/log", "reviews-clean",
                             attributes={"source_message_id": F.col("source")})
    assert out.first().source_message_id == "s1"
    logged = M.read_message_log(spark, f"{scratch}/log")
    assert logged.columns == [f.name for f in M.ENVELOPE.fields]
    assert logged.first().message_id == out.first().message_id


def _age(folder, days):
    """Date every data file in the folder this many days back."""
    then = time.time() - days * 86_400
    for place, _, names in os.walk(folder):
        for name in names:
            os.utime(os.path.join(place, name), (then, then))


def test_old_files_that_arrive_late_are_read(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)

    def arrive(name, days):
        with open(f"{landing}/{name}", "wb") as fh:
            fh.write(FILES["b.json"])
        os.utime(f"{landing}/{name}", (time.time() - days * 86_400,) * 2)

    def run():
        (M.read_message_file_stream(spark, landing).writeStream.format("parquet").option("path", f"{scratch}/out")
         .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start().awaitTermination())

    arrive("first.json", 0)
    run()
    arrive("old.json", 9)
    arrive("new.json", 0)
    run()
    assert spark.read.parquet(f"{scratch}/out").count() == 3


def test_message_log_stream_resumes_with_files_unread_and_old_ones_added(spark, scratch):
    log, mirror = f"{scratch}/log", f"{scratch}/mirror"
    payloads = spark.createDataFrame([(bytearray(FILES["b.json"]),)], "value binary")
    for _ in range(3):
        M.publish_messages(payloads, log, "reviews-main")
    once = {"once": True}  # takes one file and leaves two unread
    RS.mirror_stream(M.read_message_stream(spark, log, max_files_per_trigger=1), mirror, f"{scratch}/ckpt",
                     once).awaitTermination()
    M.publish_messages(payloads, f"{scratch}/elsewhere", "reviews-main")
    _age(f"{scratch}/elsewhere", 9)
    os.rename(f"{scratch}/elsewhere", f"{log}/moved-here")
    RS.mirror_stream(M.read_message_stream(spark, log, max_files_per_trigger=1), mirror,
                     f"{scratch}/ckpt").awaitTermination()
    ids = [row.message_id for row in spark.read.parquet(mirror).collect()]
    assert len(ids) == len(set(ids)) == 4
