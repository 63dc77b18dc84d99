"""Streaming review statistics.

The job is two chained queries, so that every payload is parsed once:

1. **Parse.**  Messages are decoded, parsed, scored and stamped with their
   processing time, and appended to a *parsed log* through Spark's
   exactly-once file sink.  Accepted reviews are a narrow projection;
   rejected messages keep their bytes and reason, so the rejected rows are
   the quarantine.  They never stop the statistics.
2. **Statistics.**  The accepted rows are read back as a stream (the
   file sink's log guarantees each committed file is read once), a
   publish-time watermark is set, and reviews are aggregated per tumbling
   window and URL in append mode: a window's rows are emitted once, when
   the watermark passes its end, and never updated.  Messages whose window
   has already closed when they arrive are dropped.

Each statistics micro-batch is written with ``foreachBatch`` as one load of
the output table, named after the checkpoint and the batch id.  A batch that
was written but not yet recorded as done when the query stopped is replayed
on restart and replaces its own load, so nothing is lost or repeated.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windowpane.operators import reviews as R
from windowpane.operators import stats as S
from windowpane.plans.batch import QUARANTINE_FIELDS, job_key
from windowpane.sources import messages as M
from windowpane.sources import tables as T

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
log = logging.getLogger(__name__)
_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"

DAY_SECONDS = 86_400
LONGEST_WINDOW_SECONDS = 10**11  # about 3,000 years; timestamps end soon after
AVAILABLE_NOW = {"availableNow": True}


def writer_id(checkpoint: str) -> str:
    """A stable name for the writer that owns ``checkpoint``.

    Batch ids restart at 0 with a new checkpoint, so load names combine
    this id with the batch id.
    """
    return "s" + hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:12]


class LoadWriter:
    """``foreachBatch`` sink writing each micro-batch as one table load."""

    def __init__(self, location: str, fields: list[T.Field], writer: str):
        self.location = location
        self.fields = fields
        self.writer = writer

    def load_id(self, batch_id: int) -> str:
        return f"{self.writer}-{batch_id:012d}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # An empty batch writes no load and leaves every other load alone.
        T.write_load(batch, self.location, self.fields, self.load_id(batch_id), check=False)


@contextmanager
def shuffle_partitions(spark: SparkSession, partitions: int | None):
    """Use ``partitions`` shuffle partitions for queries started inside the block.

    A streaming query copies the session's settings when it starts, and a
    stateful query keeps the partition count of its first start for the
    life of its checkpoint; the session setting is restored afterwards.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(partitions)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def use_state_store(spark: SparkSession, provider: str | None = ROCKSDB_STATE_STORE) -> None:
    """Keep window state in RocksDB (spills to local disk, checkpointed).

    Applies to new checkpoints; a restarted query keeps the provider it
    started with.
    """
    if provider and spark.conf.get(_STATE_STORE_KEY, None) != provider:
        spark.conf.set(_STATE_STORE_KEY, provider)


# -- the parse query ---------------------------------------------------------

def start_parse(messages: DataFrame, parsed_log: str, checkpoint: str,
                clock: str | None = "pull_time", trigger: dict | None = None,
                parse_partitions: int | None = None) -> StreamingQuery:
    """Append the parse outcome of every message to the parsed log.

    A micro-batch is parsed by as many tasks as its files give; for a log
    of few large files, ``parse_partitions`` spreads each batch over that
    many tasks first (a round-robin shuffle of the payloads).
    """
    if parse_partitions:
        messages = messages.repartition(int(parse_partitions))
    return (R.parse_outcomes(messages, clock).writeStream
            .format("parquet")
            .option("path", parsed_log)
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/parse")
            .trigger(**(trigger or AVAILABLE_NOW))
            .start())


def read_parsed_log(spark: SparkSession, parsed_log: str) -> DataFrame:
    """The committed rows of a parsed log, in batch."""
    return spark.read.schema(R.OUTCOME_SCHEMA).parquet(parsed_log)


def read_quarantine(spark: SparkSession, parsed_log: str) -> DataFrame:
    """Rejected messages of a parsed log, with their reason."""
    rejected = read_parsed_log(spark, parsed_log).where(F.col("outcome") == "rejected")
    return rejected.select(*[f.name for f in QUARANTINE_FIELDS])


def accepted_stream(spark: SparkSession, parsed_log: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Accepted reviews of a parsed log, as a stream of committed files.

    Files are read in the order they were committed; a file limit per
    micro-batch makes the statistics batches follow the parse batches.
    """
    reader = spark.readStream.schema(R.OUTCOME_SCHEMA).options(**M.ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(parsed_log).where(F.col("outcome") == "accepted")


# -- the statistics query ----------------------------------------------------

def window_stats_stream(reviews: DataFrame, seconds: int = 60,
                        watermark_delay_seconds: int | None = None,
                        keep_window: bool = False) -> DataFrame:
    """Append-mode window statistics of a stream of scored, stamped reviews.

    The watermark delay defaults to one window length.
    """
    delay = seconds if watermark_delay_seconds is None else watermark_delay_seconds
    watermarked = reviews.withWatermark("publish_time", f"{int(delay)} seconds")
    return S.window_stats(watermarked, seconds=seconds, keep_window=keep_window)


def start_window_stats(spark: SparkSession, parsed_log: str, table: str, checkpoint: str,
                       seconds: int = 60, watermark_delay_seconds: int | None = None,
                       fields: list[T.Field] = T.STATS_FIELDS, keep_window: bool = False,
                       trigger: dict | None = None,
                       state_store: str | None = ROCKSDB_STATE_STORE,
                       sink_wrapper: Callable | None = None,
                       max_files_per_trigger: int | None = None,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Aggregate the accepted reviews of a parsed log into ``table``.

    ``table`` must exist with the declared ``fields``; it is checked before
    the start.  ``state_partitions`` sets the number of window-state
    partitions for a new checkpoint (default: the session's shuffle
    partitions); a restarted query keeps the number it started with.
    """
    T.check_table(spark, table, fields)
    use_state_store(spark, state_store)
    stats_ckpt = f"{checkpoint.rstrip('/')}/stats"
    stats = window_stats_stream(accepted_stream(spark, parsed_log, max_files_per_trigger),
                                seconds, watermark_delay_seconds, keep_window)
    sink = LoadWriter(table, fields, writer_id(stats_ckpt))
    if sink_wrapper is not None:
        sink = sink_wrapper(sink)
    writer = (stats.writeStream.outputMode("append").foreachBatch(sink)
              .option("checkpointLocation", stats_ckpt)
              .trigger(**(trigger or AVAILABLE_NOW)))
    with shuffle_partitions(spark, state_partitions):
        return writer.start()


# -- both together -----------------------------------------------------------

def start_review_stats(messages: DataFrame, table: str, checkpoint: str, parsed_log: str,
                       seconds: int = 60, watermark_delay_seconds: int | None = None,
                       clock: str | None = "pull_time",
                       fields: list[T.Field] = T.STATS_FIELDS,
                       trigger: dict | None = None, keep_window: bool = False,
                       state_store: str | None = ROCKSDB_STATE_STORE,
                       state_partitions: int | None = None) -> list[StreamingQuery]:
    """Start the parse and statistics queries side by side, for a live stream.

    ``checkpoint`` holds both queries' read positions and the open window
    state; restarting on it resumes where the last run stopped.  Returns
    the started queries.
    """
    parse = start_parse(messages, parsed_log, checkpoint, clock, trigger)
    stats = start_window_stats(messages.sparkSession, parsed_log, table, checkpoint, seconds,
                               watermark_delay_seconds, fields, keep_window, trigger,
                               state_store, state_partitions=state_partitions)
    return [parse, stats]


def run_review_stats_available(messages: DataFrame, table: str, checkpoint: str,
                               parsed_log: str, seconds: int = 60,
                               watermark_delay_seconds: int | None = None,
                               clock: str | None = "pull_time",
                               fields: list[T.Field] = T.STATS_FIELDS,
                               keep_window: bool = False,
                               state_store: str | None = ROCKSDB_STATE_STORE,
                               sink_wrapper: Callable | None = None,
                               stats_files_per_trigger: int | None = None,
                               parse_partitions: int | None = None,
                               state_partitions: int | None = None) -> None:
    """Process everything available now: first the parse, then the statistics.

    By default the statistics read all newly parsed reviews in one
    micro-batch.  When a replay must keep arrival order (late messages
    dropped as they would be live), ``stats_files_per_trigger`` limits each
    statistics batch to the files of about one parse batch: a parse batch
    writes one file per parse task.
    """
    spark = messages.sparkSession
    T.check_table(spark, table, fields)
    await_all([start_parse(messages, parsed_log, checkpoint, clock,
                           parse_partitions=parse_partitions)])
    await_all([start_window_stats(spark, parsed_log, table, checkpoint, seconds,
                                  watermark_delay_seconds, fields, keep_window,
                                  state_store=state_store, sink_wrapper=sink_wrapper,
                                  max_files_per_trigger=stats_files_per_trigger,
                                  state_partitions=state_partitions)])


def job_checkpoint(checkpoint_root: str, job_id: str) -> str:
    """The checkpoint folder of one configured job."""
    return f"{checkpoint_root.rstrip('/')}/{job_key(job_id)}"


def start_configured_stats(spark: SparkSession, parsed_log: str, jobs: list, table_for,
                           checkpoint_root: str,
                           watermark_delay_seconds: int | None = None,
                           trigger: dict | None = None,
                           state_partitions: int | None = None,
                           fields: list[T.Field] = T.STATS_FIELDS) -> list[StreamingQuery]:
    """Start one statistics query per configured job over a shared parsed log.

    ``jobs`` are rows with ``job_id``, ``topic``, ``window_seconds``,
    ``dataset`` and ``table_name`` (see ``plans.batch.settings_with_validity``);
    ``table_for(dataset, table_name)`` gives each job's output table.  One
    parse query feeds them all, so each payload is parsed once however many
    jobs read its topic; each job keeps its own checkpoint below
    ``checkpoint_root`` and its own window length.  A job whose windows are longer
    than a stream's clock can tell is reported, not run.  If a query fails to start,
    those started before it are stopped.
    """
    queries = []
    try:
        for job in jobs:
            if job.window_seconds > LONGEST_WINDOW_SECONDS:
                log.warning("job %s not run: windows of %s s never close", job.job_id, job.window_seconds)
                continue
            queries.append(_start_job(spark, parsed_log, job, table_for(job.dataset, job.table_name), checkpoint_root,
                                      watermark_delay_seconds, trigger, state_partitions, fields))
    except Exception:
        for query in queries:
            query.stop()
        raise
    return queries


def _start_job(spark: SparkSession, parsed_log: str, job, table: str, checkpoint_root: str, watermark_delay_seconds: int | None,
               trigger: dict | None, state_partitions: int | None, fields: list[T.Field]) -> StreamingQuery:
    T.create_table(spark, table, fields)
    use_state_store(spark)
    ckpt = job_checkpoint(checkpoint_root, job.job_id)
    reviews = accepted_stream(spark, parsed_log).where(F.col("topic") == job.topic)
    stats = window_stats_stream(reviews, int(job.window_seconds), watermark_delay_seconds)
    writer = (stats.writeStream.outputMode("append")
              .foreachBatch(LoadWriter(table, fields, writer_id(ckpt)))
              .option("checkpointLocation", ckpt)
              .trigger(**(trigger or AVAILABLE_NOW)))
    with shuffle_partitions(spark, state_partitions):
        return writer.start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; stop the others and re-raise if one fails."""
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def create_control_log(spark: SparkSession, folder: str) -> None:
    """Create an empty message log for control messages such as the sentinel."""
    spark.createDataFrame([], M.ENVELOPE).write.mode("append").parquet(folder)


def replay_to_end(run: Callable[[], None], close: Callable[[], None]) -> None:
    """Run a finite replay to its end and emit every real window.

    ``run`` processes what is available on the job's checkpoints; ``close``
    publishes the far-future sentinel message to a log the stream reads.
    The sentinel comes only after everything else was read, so no real
    message is late because of it.
    """
    run()
    close()
    run()


def replay_parsed_to_end(parse: Callable[[], None], stats: Callable[[], None],
                         close: Callable[[], None]) -> None:
    """Run a finite replay with the statistics query started once, at the end.

    ``parse`` and ``stats`` each process what is available on their
    checkpoints; ``close`` publishes the far-future sentinel.  The parse
    reads everything, then the sentinel; the statistics query reads the
    parsed files in the order they were written, so the sentinel's comes
    last and no real message is late because of it.
    """
    parse()
    close()
    parse()
    stats()


def mirror_stream(messages: DataFrame, location: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Copy a message stream unchanged into a table, one load per micro-batch."""
    fields = [T.Field(f.name, f.dataType.simpleString(), True) for f in M.ENVELOPE.fields]
    T.create_table(messages.sparkSession, location, fields)
    sink = LoadWriter(location, fields, writer_id(checkpoint))
    return (messages.select(*[f.name for f in fields]).writeStream.outputMode("append")
            .foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())
