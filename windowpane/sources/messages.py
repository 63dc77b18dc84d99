"""Message logs and landing folders.

A *message log* is an append-only folder of Parquet files in the message
envelope: one row per delivered or published message.  It plays the part of
a bus topic: each publish adds a subfolder of new files, batch jobs scan
it, and streaming jobs read it incrementally, remembering in a checkpoint
which files they have read.  Logs are read recursively, so a log may be a
single file, a flat folder or a folder of publishes.

A *landing folder* holds message files, each file one whole message even if
it spans many lines.  Its listing has the columns of Spark's ``binaryFile``
source (``path``, ``modificationTime``, ``length``, ``content``); a table of
such listings with ``modification_time`` works the same way.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, LongType, StringType, StructField,
                               StructType, TimestampType)

# The envelope of one message: bus metadata around the raw payload bytes.
ENVELOPE = StructType([
    StructField("message_id", StringType()),
    StructField("topic", StringType()),
    StructField("publish_time", TimestampType()),
    StructField("pull_time", TimestampType()),
    StructField("ordering_key", StringType()),
    StructField("value", BinaryType()),
])

# A landing folder as Spark's binaryFile source lists it.
BINARY_FILE = StructType([
    StructField("path", StringType()),
    StructField("modificationTime", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])

# The same listing kept as a table.
FILE_LISTING = StructType([
    StructField("path", StringType()),
    StructField("modification_time", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])

# File streams otherwise skip files much older than the newest one they have
# read, and so lose messages that were written late or copied with their times.
ANY_FILE_AGE = {"maxFileAge": "36500d"}

# A publish time far beyond any real message.  A valid message with this
# time moves the event-time watermark past every real window, so that a
# finite replay emits all of them; its own window never closes.
FAR_FUTURE = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)

# Payload of the closing message: a valid review, so it passes parsing and
# advances the watermark like any other message.
SENTINEL_PAYLOAD = b'{"url": "end-of-replay", "review": "none"}'


def read_message_log(spark: SparkSession, path: str,
                     file_filter: str | None = None) -> DataFrame:
    """Scan a message log in batch with the fixed envelope schema.

    ``path`` is the log folder; ``file_filter`` is a glob on file names for a
    log kept next to other tables (for instance ``review_log.parquet``).
    """
    reader = spark.read.schema(ENVELOPE).option("recursiveFileLookup", "true")
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(path)


def read_message_stream(spark: SparkSession, path: str,
                        file_filter: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a message log as an unbounded stream with the envelope schema.

    New files are picked up as they are appended; the query's checkpoint
    records which files were read, so a restarted query resumes without
    repeats or gaps.
    """
    reader = spark.readStream.schema(ENVELOPE).options(recursiveFileLookup="true", **ANY_FILE_AGE)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_file_listing_stream(spark: SparkSession, path: str, file_filter: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landing-folder listings that are kept as a table, as a stream."""
    reader = spark.readStream.schema(FILE_LISTING).options(**ANY_FILE_AGE)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def files_to_messages(files: DataFrame) -> DataFrame:
    """Turn a landing-folder listing into messages: one per non-empty file.

    The value is the file's bytes unchanged and the publish time is the file
    time.  Files are never split into lines; empty files carry no message.
    """
    time_col = ("modificationTime" if "modificationTime" in files.columns
                else "modification_time")
    return (files
            .where(F.col("length") > 0)
            .select("path",
                    F.col(time_col).alias("publish_time"),
                    F.col("content").alias("value")))


def read_message_files(spark: SparkSession, folder: str,
                       file_filter: str | None = None) -> DataFrame:
    """Read a landing folder in batch, each whole file one message."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return files_to_messages(reader.load(folder))


def read_message_file_stream(spark: SparkSession, folder: str,
                             file_filter: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder as a stream of whole-file messages.

    The checkpoint records which files were read, so each file counts once,
    also across restarts.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE)
              .options(recursiveFileLookup="true", **ANY_FILE_AGE))
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return files_to_messages(reader.load(folder))


def _publish_id() -> str:
    return uuid.uuid4().hex[:16]


def publish_messages(messages: DataFrame, log_path: str, topic: str,
                     value: str | Column = "value",
                     ordering_key: str | Column | None = None,
                     attributes: dict[str, Column] | None = None) -> DataFrame:
    """Append messages to the log of ``topic`` and return the appended rows.

    Payloads are published as they are, unvalidated.  Each message gets a
    new unique id and the publish time of this write (whole seconds).  The
    publish is one new subfolder of the log, written all or nothing, so the
    log is created if absent and earlier rows stay readable.  Columns in
    ``attributes`` are stored with the messages, like bus attributes; log
    readers, which use the envelope schema, do not see them.  The returned
    rows are read back from this publish's subfolder only.
    """
    spark = messages.sparkSession
    publish_id = _publish_id()
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    value_col = F.col(value) if isinstance(value, str) else value
    if ordering_key is None:
        key_col = F.lit(None).cast("string")
    else:
        key_col = F.col(ordering_key) if isinstance(ordering_key, str) else ordering_key
    attributes = attributes or {}
    rows = messages.select(
        F.concat(F.lit(publish_id + "-"), F.expr("uuid()")).alias("message_id"),
        F.lit(topic).alias("topic"),
        F.lit(now).cast("timestamp").alias("publish_time"),
        F.lit(None).cast("timestamp").alias("pull_time"),
        key_col.alias("ordering_key"),
        value_col.cast("binary").alias("value"),
        *[c.alias(n) for n, c in attributes.items()])
    folder = f"{log_path.rstrip('/')}/publish-{publish_id}"
    rows.write.mode("error").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def publish_sentinel(spark: SparkSession, log_path: str, topic: str,
                     publish_time: dt.datetime = FAR_FUTURE) -> None:
    """Append one valid far-future message that closes every real window.

    Streaming statistics emit a window only when the watermark passes its
    end.  A finite replay therefore ends with this message: afterwards all
    real windows are closed and emitted, while the sentinel's own window
    stays open and never reaches the output.
    """
    publish_id = _publish_id()
    row = [(f"sentinel-{publish_id}", topic, publish_time, publish_time, None,
            bytearray(SENTINEL_PAYLOAD))]
    (spark.createDataFrame(row, ENVELOPE).coalesce(1).write.mode("error")
     .parquet(f"{log_path.rstrip('/')}/publish-{publish_id}"))


def publish_sentinel_file(spark: SparkSession, folder: str,
                          modification_time: dt.datetime = FAR_FUTURE) -> None:
    """Append a far-future sentinel entry to a landing-folder listing table.

    The listing counterpart of ``publish_sentinel``, for streams that read
    file listings kept as a table.
    """
    row = [(f"sentinel/{_publish_id()}.json", modification_time,
            len(SENTINEL_PAYLOAD), bytearray(SENTINEL_PAYLOAD))]
    spark.createDataFrame(row, FILE_LISTING).coalesce(1).write.mode("append").parquet(folder)


def kafka_to_envelope(records: DataFrame) -> DataFrame:
    """Kafka records (as Spark's Kafka source gives them) in the message envelope.

    The message id is ``topic/partition/offset``, unique per record; the
    record timestamp is the publish time; the key, when it is UTF-8, is the
    ordering key.  A redelivered record keeps its id, so redeliveries can be
    recognised.  There is no delivery clock, so ``pull_time`` is null and
    jobs stamp processing time with the worker's clock.
    """
    key_text = F.col("key").cast("string")
    return records.select(
        F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"),
                    F.col("offset").cast("string")).alias("message_id"),
        F.col("topic"),
        F.col("timestamp").alias("publish_time"),
        F.lit(None).cast("timestamp").alias("pull_time"),
        F.when(F.call_function("is_valid_utf8", key_text), key_text).alias("ordering_key"),
        F.col("value"))


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                      starting_offsets: str = "earliest",
                      options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to Kafka topics as a message stream in the envelope.

    Needs Spark's Kafka connector on the classpath.  Offsets are kept in the
    query's checkpoint, so a restarted query resumes where it stopped.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return kafka_to_envelope(reader.load())


def bus_records(messages: DataFrame) -> DataFrame:
    """One record for each distinct message, in the order in which a bus must get them.

    Of several deliveries, that of the least ``pull_time`` counts; messages without an
    id are the same only if all else is equal.  Payloads are passed on unread.  Records
    with the same topic and key lie in one partition, by ``publish_time`` and then
    ``message_id``; those without a key are spread.
    """
    unnamed = F.when(F.col("message_id").isNull(), F.xxhash64("topic", "publish_time", "pull_time", "ordering_key", "value"))
    record = F.struct("topic", F.col("ordering_key").alias("key"), "value", "publish_time")
    first = messages.groupBy("message_id", unnamed.alias("unnamed")).agg(
        F.coalesce(F.min_by(record, "pull_time"), F.any_value(record)).alias("record"))
    return (first.select("message_id", "record.*")
            .repartition("topic", F.when(F.col("key").isNull(), F.col("message_id")).otherwise(F.col("key")))
            .sortWithinPartitions("topic", "key", "publish_time", "message_id").select("message_id", "topic", "key", "value", "publish_time"))


def kafka_records(records: DataFrame) -> DataFrame:
    """Bus records as Spark's Kafka sink takes them; id and publish time travel as headers."""
    def header(name: str, text: Column) -> Column:
        return F.struct(F.lit(name).alias("key"), F.encode(text, "UTF-8").alias("value"))

    published = F.date_format("publish_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return records.select("topic", F.encode("key", "UTF-8").alias("key"), "value",
                          F.array(header("message_id", F.col("message_id")), header("publish_time", published)).alias("headers"))


def forward_messages(messages: DataFrame, log_path: str, bootstrap_servers: str | None = None,
                     options: dict[str, str] | None = None) -> DataFrame:
    """Send each distinct message once, and return the records sent.

    The records are written to a new folder of the message log ``log_path`` and, with
    ``bootstrap_servers``, from there to Kafka (needs Spark's Kafka connector), which
    creates missing topics if it is set up to.  A record that the bus refuses fails the
    job with the bus's reason.  Each task has one producer, which keeps the order of
    its records when it sends some again.
    """
    spark = messages.sparkSession
    folder = f"{log_path.rstrip('/')}/publish-{_publish_id()}"
    records = bus_records(messages)
    records.write.mode("error").parquet(folder)
    if bootstrap_servers:
        (kafka_records(records).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("includeHeaders", "true").option("kafka.enable.idempotence", "true").options(**(options or {})).save())
    return spark.read.schema(records.schema).parquet(folder)
