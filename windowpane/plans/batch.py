"""Batch review-statistics jobs.

The lenient job parses the messages once and writes the outcome to a
staging table in the run's shared folder: accepted reviews as a narrow
projection, rejected messages whole.  Statistics and the quarantine are
both read from it, so the payloads are parsed once, and a lost executor
costs a re-read of the staged table rather than a re-parse of the log.
"""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowpane.functions.windows import hour_name, window_start
from windowpane.operators import reviews as R
from windowpane.operators.stats import window_stats
from windowpane.sources import storage
from windowpane.sources import tables as T
from windowpane.sources.versions import VersionedTable

# Columns of the quarantine table: the envelope of the rejected message and why.
QUARANTINE_FIELDS = [
    T.Field("message_id", "string", True),
    T.Field("topic", "string", True),
    T.Field("publish_time", "timestamp", True),
    T.Field("pull_time", "timestamp", True),
    T.Field("value", "binary", True),
    T.Field("reason", "string", False),
]

QUARANTINE_COLUMNS = [f.name for f in QUARANTINE_FIELDS]

log = logging.getLogger(__name__)


def new_load_id(prefix: str = "batch") -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def stage_parsed(messages: DataFrame, staging: str, clock: str | None = "pull_time") -> DataFrame:
    """Parse once and write the outcome of every message to ``staging``.

    Returns the staged table (``OUTCOME_SCHEMA``).  It is not partitioned
    by outcome, which would make every task sort its rows, payloads
    included; readers take their few columns and filter on ``outcome``.
    """
    R.parse_outcomes(messages, clock).write.mode("error").parquet(staging)
    return messages.sparkSession.read.schema(R.OUTCOME_SCHEMA).parquet(staging)


def write_quarantine(staged: DataFrame, location: str, load_id: str) -> None:
    """Copy the staged rejected rows to the quarantine table, as one load."""
    spark = staged.sparkSession
    T.create_table(spark, location, QUARANTINE_FIELDS)
    rejected = staged.where(F.col("outcome") == "rejected")
    T.write_load(rejected.select(*QUARANTINE_COLUMNS), location, QUARANTINE_FIELDS,
                 load_id, check=False)


def review_stats_job(messages: DataFrame, table: str, staging: str,
                     quarantine: str | None = None, seconds: int = 60,
                     clock: str | None = "pull_time", fields: list[T.Field] = T.STATS_FIELDS,
                     load_id: str | None = None, keep_window: bool = False) -> str:
    """Compute window statistics of ``messages`` and append them to ``table``.

    Rejected messages go to ``quarantine`` with their reason.  Returns the
    load id of the appended rows; running again with the same load id
    replaces them instead of adding a second copy.
    """
    spark = messages.sparkSession
    load_id = load_id or new_load_id()
    T.check_table(spark, table, fields)
    staged = stage_parsed(messages, staging, clock)
    if quarantine:
        write_quarantine(staged, quarantine, load_id)
    accepted = staged.where(F.col("outcome") == "accepted")
    stats = window_stats(accepted, seconds=seconds, keep_window=keep_window)
    T.write_load(stats, table, fields, load_id, check=False)
    return load_id


_REASON = re.compile(r"RejectedMessageError: message (\S+) rejected: (\w+)")


def strict_review_stats_job(messages: DataFrame, table: str, seconds: int = 60,
                            clock: str | None = "pull_time",
                            fields: list[T.Field] = T.STATS_FIELDS,
                            load_id: str | None = None) -> str:
    """Like ``review_stats_job``, but any rejected message fails the job.

    The error names the message and the reason, and the table is left
    unchanged: the load commits only when every task succeeds.
    """
    spark = messages.sparkSession
    load_id = load_id or new_load_id()
    T.check_table(spark, table, fields)
    reviews = R.stamp_processing_time(R.strict_scores(R.parse_reviews(messages)), clock)
    stats = window_stats(reviews, seconds=seconds)
    try:
        T.write_load(stats, table, fields, load_id, check=False)
    except PySparkException as err:
        found = _REASON.search(str(err))
        if found:
            raise R.RejectedMessageError(
                f"message {found.group(1)} rejected: {found.group(2)}") from None
        raise
    return load_id


# -- several configured jobs in one pass -------------------------------------

JOB_STATS_SCHEMA = ("job_id string, dataset string, table_name string, window_start timestamp, url string, "
                    "num_reviews bigint, score double, first_date timestamp, last_date timestamp, job_key string")


# A rejected message once for each job that reads its topic.
JOB_QUARANTINE_FIELDS = [T.Field("job_id", "string", False), *QUARANTINE_FIELDS]


def job_key(job_id: str) -> str:
    """A plain name for a job's folders and loads, different for every job id."""
    return hashlib.sha1(job_id.encode("utf-8")).hexdigest()[:16]


def settings_with_validity(settings: DataFrame) -> DataFrame:
    """Job settings with ``window_seconds``, ``dataset``, ``table_name`` and ``problem``.

    ``window_interval`` is truncated toward zero to whole seconds; a job is
    valid when that is at least 1.  ``output_table`` is
    ``[PROJECT:]DATASET.TABLE``.
    """
    interval = F.col("window_interval").cast("double")
    # Truncates toward zero; NaN, infinities and out-of-range values give null.
    seconds = interval.try_cast("bigint")
    before_last_dot = F.regexp_extract(F.col("output_table"), r"^(.*)\.[^.]*$", 1)
    return settings.select(
        "*",
        seconds.alias("window_seconds"),
        F.regexp_replace(before_last_dot, r"^[^:]*:", "").alias("dataset"),
        F.substring_index(F.col("output_table"), ".", -1).alias("table_name"),
        F.when(F.col("window_interval").isNull(), F.lit("window_interval is not set"))
        .when(seconds.isNull(), F.lit("window_interval is not a usable number"))
        .when(seconds < 1, F.lit("window_interval is under one second")).alias("problem"))


def parsed_staging(staging: str) -> str:
    """Where a run of configured jobs keeps the outcome of every message, below ``staging``."""
    return f"{staging.rstrip('/')}/parsed"


def valid_jobs(settings: DataFrame) -> tuple[list, DataFrame]:
    """The valid job settings, on the driver, and the invalid ones, reported.

    Each valid job is started by the driver, which therefore needs its row.
    Invalid settings are logged, not run.
    """
    checked = settings_with_validity(settings)
    invalid = checked.where(F.col("problem").isNotNull()).select("job_id", "problem")
    for bad in invalid.toLocalIterator():
        log.warning("job %s not run: %s", bad.job_id, bad.problem)
    return _runnable(checked).orderBy("job_id").collect(), invalid


def _runnable(checked: DataFrame) -> DataFrame:
    return (checked.where(F.col("problem").isNull())
            .select("job_id", "topic", "window_seconds", "dataset", "table_name"))


def configured_stats(reviews: DataFrame, jobs: DataFrame) -> DataFrame:
    """Window statistics for every job, in one pass over the reviews.

    ``jobs`` has the columns ``job_id``, ``topic``, ``window_seconds``,
    ``dataset`` and ``table_name``.  Each review is counted once for every
    job reading its topic (compared exactly), with that job's window length.
    """
    start = window_start(F.col("publish_time"), F.col("window_seconds"))
    return (reviews.join(jobs, "topic")
            .groupBy("job_id", "dataset", "table_name", start.alias("window_start"), "url")
            .agg(F.count(F.lit(1)).alias("num_reviews"), F.avg("score").alias("score"),
                 F.min("processing_time").alias("first_date"),
                 F.max("processing_time").alias("last_date")))


def configured_jobs_run(messages: DataFrame, settings: DataFrame, table_for,
                        staging: str, checkpoints: str, quarantine: str | None = None,
                        clock: str | None = "pull_time",
                        run_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Run review statistics for every valid configured job.

    ``table_for(dataset, table_name)`` gives each job's output location.
    Invalid settings are reported, not run.  The messages are parsed once;
    rejected ones go to ``quarantine`` with each job's id and the reason.  The
    statistics are staged by job, and each job's rows are appended to its own
    table as one load, named after the job and ``run_id``.  The load is recorded
    in the job's own checkpoint folder: running again with the same ``run_id``
    (and new staging folders) skips jobs that are done, and a new run, the
    default, counts the messages it is given anew.  Returns the staged
    statistics and the invalid settings.
    """
    spark = messages.sparkSession
    run_id = run_id or uuid.uuid4().hex[:12]
    jobs, invalid = valid_jobs(settings)
    runnable = _runnable(settings_with_validity(settings))
    wanted = messages.join(runnable.select("topic").distinct(), "topic", "left_semi").select(messages.columns)
    outcomes = stage_parsed(wanted, parsed_staging(staging), clock)
    if quarantine:
        T.create_table(spark, quarantine, JOB_QUARANTINE_FIELDS)
        rejected = outcomes.where(F.col("outcome") == "rejected").join(runnable.select("job_id", "topic"), "topic")
        T.write_load(rejected, quarantine, JOB_QUARANTINE_FIELDS, f"jobs-{run_id}", check=False)
    stats = configured_stats(outcomes.where(F.col("outcome") == "accepted"), runnable)
    by_job = f"{staging.rstrip('/')}/stats"
    (stats.withColumn("job_key", F.substring(F.sha1("job_id"), 1, 16))
     .write.mode("error").partitionBy("job_key").parquet(by_job))
    staged = spark.read.schema(JOB_STATS_SCHEMA).parquet(by_job)

    def append_job(j) -> None:
        key = job_key(j.job_id)
        done = f"{checkpoints}/{key}/{run_id}.txt"
        if storage.exists(spark, done):
            return
        table = table_for(j.dataset, j.table_name)
        T.create_table(spark, table, T.STATS_FIELDS)
        load_id = f"job-{key}-{run_id}"
        T.write_load(staged.where(F.col("job_key") == key), table, T.STATS_FIELDS, load_id, check=False)
        storage.write_text(spark, done, load_id)

    # The per-job appends are small and independent: submit them together.
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(jobs)))) as pool:
        for finished in [pool.submit(append_job, j) for j in jobs]:
            finished.result()
    return staged.drop("job_key"), invalid


def backfill_review_stats(messages: DataFrame, table: str, staging: str,
                          start, end, quarantine: str | None = None,
                          seconds: int = 60, clock: str | None = "pull_time",
                          fields: list[T.Field] = T.STATS_FIELDS,
                          load_id: str | None = None) -> str:
    """Recompute the statistics of the publish-time range ``[start, end)`` and append them.

    The range must consist of whole windows, so that every window in it is
    complete.  The filter on the event time reaches the Parquet scan, so
    files and row groups outside the range are skipped.  Existing rows of
    the table stay as they are.  Returns the load id.
    """
    in_range = messages_of_windows(messages, start, end, seconds)
    return review_stats_job(in_range, table, staging, quarantine=quarantine, seconds=seconds,
                            clock=clock, fields=fields,
                            load_id=load_id or new_load_id("backfill"))


def messages_of_windows(messages: DataFrame, start, end, seconds: int = 60) -> DataFrame:
    """Messages published in ``[start, end)``, which must consist of whole windows."""
    step = int(seconds) * 1_000_000
    for bound in (start, end):
        micros = int(round(bound.timestamp() * 1_000_000))
        if micros % step:
            raise ValueError(f"bound {bound} is not on a {seconds}-second window edge")
    return messages.where((F.col("publish_time") >= F.lit(start)) & (F.col("publish_time") < F.lit(end)))


def restate_window_stats(messages: DataFrame, table: VersionedTable, staging: str, start, end,
                         quarantine: str | None = None, seconds: int = 60,
                         clock: str | None = "pull_time", load_id: str | None = None) -> str:
    """Put a recomputation in the place of the table's windows that start in ``[start, end)``.

    ``table`` keeps the window bounds.  No earlier row of the range stays, even for a
    window or URL without a message; all other rows, and their files, are left alone.
    The new rows count from one moment on, and a job that fails changes nothing.
    Rejected messages go to ``quarantine`` with their reason.  Returns the load id.
    """
    load_id = load_id or new_load_id("restated")
    staged = stage_parsed(messages_of_windows(messages, start, end, seconds), staging, clock)
    if quarantine:
        write_quarantine(staged, quarantine, load_id)
    stats = window_stats(staged.where(F.col("outcome") == "accepted"), seconds=seconds, keep_window=True)
    table.replace_range(stats, "window_start", start, end, load_id)
    return load_id


def without_withdrawn(messages: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """The messages that no row of ``withdrawals`` names; use it before every recomputation."""
    return messages.join(withdrawals.select("message_id"), "message_id", "left_anti").select(messages.columns)


def withdraw_reviews(messages: DataFrame, withdrawals: DataFrame, table: VersionedTable, staging: str, since,
                     seconds: int = 60, clock: str | None = "pull_time") -> None:
    """Take withdrawn messages out of the statistics of the windows that start at ``since`` or later.

    ``table`` keeps the window bounds, and from ``since`` on its loads are the hours
    named by ``hour_name``.  Only rows in which a withdrawn message counted are computed
    again, from the messages that are left; a row without any goes.  All rows change in
    one step, and a second run changes nothing.
    """
    spark = messages.sparkSession
    start = window_start(F.col("publish_time"), seconds)
    withdrawn = messages.where((F.col("publish_time") >= F.lit(since)) & (start >= F.lit(since))).join(withdrawals.select("message_id"), "message_id", "left_semi")
    (R.prepare_reviews(withdrawn, clock=clock).select(start.alias("start"), F.col("url").alias("of_url")).distinct()
     .withColumn("hour", hour_name(F.col("start"))).write.mode("error").parquet(staging))
    touched = spark.read.parquet(staging)
    first, last, hours = touched.agg(F.min(F.unix_timestamp("start")), F.max(F.unix_timestamp("start")), F.collect_set("hour")).first()
    if not hours:
        return
    in_span = ((F.col("publish_time") >= F.timestamp_seconds(F.lit(first)))
               & (F.col("publish_time") < F.timestamp_seconds(F.lit(last + seconds))))
    left = without_withdrawn(messages.where(in_span & hour_name(start).isin(hours)), withdrawals)
    same = (F.col("window_start") == F.col("start")) & F.col("url").eqNullSafe(F.col("of_url"))

    def counted_again(rows: DataFrame) -> DataFrame:
        again = window_stats(R.prepare_reviews(left, clock=clock), seconds=seconds, keep_window=True).join(touched, same, "left_semi")
        return rows.join(touched, same, "left_anti").unionByName(again.withColumn(T.LOAD_COLUMN, hour_name(F.col("window_start"))))

    table.update_loads(hours, counted_again)


def redrive_job(quarantined: DataFrame, table: str, staging: str, quarantine: str, seconds: int = 60,
                clock: str | None = "pull_time", load_id: str | None = None) -> DataFrame:
    """Repair quarantined messages and count those that are accepted now.

    Their window statistics are appended to ``table``; what still fails goes to the
    table ``quarantine`` with the reason that now applies.  Both are loads of one name,
    so that a repeated run replaces its rows.  Returns every message's outcome, with
    ``first_reason`` for the original reason.
    """
    load_id = load_id or new_load_id("redriven")
    repaired = R.stamp_processing_time(R.score_reviews(R.repair_reviews(quarantined)), clock)
    ok = F.col("error").isNull()
    (repaired.withColumnRenamed("reason", "first_reason")
     .withColumns({"score": F.when(ok, F.col("score")), "value": F.when(~ok, F.col("value"))}).write.mode("error").parquet(staging))
    outcomes = quarantined.sparkSession.read.parquet(staging)
    T.create_table(quarantined.sparkSession, quarantine, QUARANTINE_FIELDS)
    T.write_load(outcomes.where(~ok).withColumn("reason", F.col("error")), quarantine, QUARANTINE_FIELDS, load_id, check=False)
    T.write_load(window_stats(outcomes.where(ok), seconds=seconds), table, T.STATS_FIELDS, load_id)
    return outcomes
