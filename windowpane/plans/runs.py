"""Jobs over a folder of tables.

Each function takes a SparkSession and the folder holding the input tables
(``review_log``, ``message_files``, ``stats_archive``, ``table_fields``,
``job_settings``, one Parquet file or folder each), runs one job and returns
its result as a DataFrame.  Jobs that write (output tables, quarantine,
message logs) do so under a new folder of their own below the session's
shared folder (``spark.checkpoint.dir``), and return the rows they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowpane.functions import payload as P
from windowpane.operators import delivery as D
from windowpane.operators import items as I
from windowpane.operators import reviews as R
from windowpane.operators import stats as S
from windowpane.plans import batch as B
from windowpane.runtime import new_run_folder
from windowpane.sources import messages as M
from windowpane.sources import tables as T

WINDOW_SECONDS = 60
MAIN_TOPIC = "reviews-main"
CLEAN_TOPIC = "reviews-clean"
MULTI_WINDOW_LENGTHS = (60, 300, 3600)
OUTPUT_SHEET = "schema"
ARCHIVE_SHEET = "schema_v0"
WINDOWED_SHEET = "schema_windowed"
DAY_SECONDS = 86_400


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def review_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery log, read with the explicit envelope schema."""
    return M.read_message_log(spark, table_path(tables_dir, "review_log"))


def message_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(M.FILE_LISTING).parquet(table_path(tables_dir, "message_files"))


def stats_table_fields(spark: SparkSession, tables_dir: str, sheet: str = OUTPUT_SHEET) -> list[T.Field]:
    sheets = spark.read.parquet(table_path(tables_dir, "table_fields"))
    return T.schema_from_sheet(sheets, sheet)


class RunSpace:
    """Folders of one job run: warehouse tables, quarantine, staging, parsed
    log, message logs and checkpoints."""

    def __init__(self, spark: SparkSession, job: str):
        self.root = new_run_folder(spark, job)
        self.database = self.root.rsplit("/", 1)[1].replace("-", "_")
        self.warehouse = f"{self.root}/warehouse"
        self.quarantine = f"{self.root}/quarantine"
        self.staging = f"{self.root}/staging"
        self.parsed = f"{self.root}/parsed"
        self.logs = f"{self.root}/logs"
        self.checkpoints = f"{self.root}/checkpoints"

    def table(self, dataset: str, name: str) -> str:
        """Location of table ``name`` of ``dataset`` (``default`` when blank)."""
        return f"{self.warehouse}/{dataset or 'default'}/{name}"

    def topic(self, topic: str) -> str:
        return f"{self.logs}/{topic}"


# -- per-step views of the pipeline ------------------------------------------

def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads decoded as strict UTF-8, with ``bad_utf8`` where they are not."""
    return (R.decode_payloads(review_log(spark, tables_dir))
            .select("message_id", "publish_time", "text", "error"))


def parse_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payload parsed to ``url`` and ``review``, or the reason it cannot be."""
    return (R.parse_reviews(review_log(spark, tables_dir))
            .select("message_id", "publish_time", "url", "review", "error"))


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.accepted_reviews(R.parse_reviews(review_log(spark, tables_dir)))


def score_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted reviews scored 1.0 for exactly ``positive``, else 0.0."""
    return (R.score_reviews(_accepted(spark, tables_dir))
            .select("message_id", "publish_time", "url", "score"))


def stamp_processing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted reviews with the worker clock (pull time) truncated to seconds."""
    return (R.stamp_processing_time(_accepted(spark, tables_dir), "pull_time")
            .select("message_id", "publish_time", "pull_time", "processing_time"))


def tumbling_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted reviews with their 60-second publish-time window."""
    return (R.assign_windows(_accepted(spark, tables_dir), WINDOW_SECONDS)
            .select("message_id", "url", "publish_time", "window_start", "window_end"))


def _windowed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = R.prepare_reviews(review_log(spark, tables_dir), clock="pull_time")
    return S.window_stats(reviews, WINDOW_SECONDS, keep_window=True)


def group_by_window_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review statistics per 60-second window and URL, window bounds kept."""
    return _windowed_stats(spark, tables_dir)


def window_review_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages per window and URL, repeats included."""
    return _windowed_stats(spark, tables_dir).select("window_start", "url", "num_reviews")


def window_positive_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of positive reviews per window and URL."""
    return _windowed_stats(spark, tables_dir).select("window_start", "url", "score")


def window_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest processing time per window and URL."""
    return _windowed_stats(spark, tables_dir).select("window_start", "url", "first_date", "last_date")


def multi_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics for 60 s, 5 min and hourly windows in one pass."""
    reviews = R.prepare_reviews(review_log(spark, tables_dir), clock="pull_time")
    return S.multi_window_stats(reviews, MULTI_WINDOW_LENGTHS).withColumn(
        "window_seconds", F.col("window_seconds").cast("int"))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows and distinct rejected messages per topic and reason."""
    parsed = R.parse_reviews(review_log(spark, tables_dir))
    return S.reject_reason_counts(R.rejected_messages(parsed))


def redelivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, messages, redelivered messages and repeated rows per topic."""
    return D.redelivery_summary(review_log(spark, tables_dir))


def delivery_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery lag per topic and publish hour, for sizing the watermark delay."""
    return D.delivery_lag_profile(review_log(spark, tables_dir))


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries a stream with 1-minute triggers would drop, per watermark delay.

    The report reads its input twice (per-slice marks, then the rows they
    judge), so the accepted deliveries' three columns are staged once
    instead of parsing the log twice.
    """
    run = RunSpace(spark, "late_delivery_report")
    reviews = R.accepted_reviews(R.parse_reviews(review_log(spark, tables_dir)))
    reviews.select("topic", "publish_time", "pull_time").write.mode("error").parquet(run.staging)
    staged = spark.read.parquet(run.staging)
    return D.late_delivery_report(staged, trigger_seconds=60, window_seconds=WINDOW_SECONDS)


def declared_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every schema sheet read into typed field rows, with problems flagged."""
    return T.declared_fields(spark.read.parquet(table_path(tables_dir, "table_fields")))


def conform_schema(spark: SparkSession, tables_dir: str, sheet: str = ARCHIVE_SHEET) -> DataFrame:
    """Archived statistics conformed to a declared sheet (order, types, REQUIRED)."""
    fields = stats_table_fields(spark, tables_dir, sheet)
    archive = spark.read.parquet(table_path(tables_dir, "stats_archive"))
    return T.conform(archive, fields)


def message_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files as messages: each non-empty file one message, bytes unchanged."""
    return M.files_to_messages(message_file_listing(spark, tables_dir))


def item_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall standing of every item across archived statistics and the delivery log."""
    archive = spark.read.parquet(table_path(tables_dir, "stats_archive"))
    return I.item_standings(archive, R.prepare_reviews(review_log(spark, tables_dir), clock="pull_time"))


def review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of reviews on one URL, each message counted once."""
    parsed = R.score_reviews(R.parse_reviews(review_log(spark, tables_dir)))
    return I.review_bursts(I.first_deliveries(parsed))


def item_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ranking of all items by how reliably good their reviews are, each message counted once."""
    run = RunSpace(spark, "item_ranking")
    parsed = R.score_reviews(R.parse_reviews(review_log(spark, tables_dir)))
    I.daily_item_counts(I.first_deliveries(parsed)).write.mode("error").parquet(run.staging)
    return I.item_ranking(spark.read.parquet(run.staging))


# -- jobs that write ---------------------------------------------------------

def review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review statistics job: parse, score, window, aggregate, append.

    Rejected messages are set aside in the run's quarantine table.  Returns
    the rows appended to the output table.
    """
    run = RunSpace(spark, "review_stats")
    table = run.table("review_stats", "url_stats")
    T.create_table(spark, table, T.STATS_FIELDS)
    load = B.review_stats_job(review_log(spark, tables_dir), table, run.staging,
                              quarantine=run.quarantine, seconds=WINDOW_SECONDS)
    return T.read_table(spark, table, T.STATS_FIELDS, load_id=load)


def strict_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics job in fail mode, into a new table; returns its rows.

    A rejected message fails the job with an error naming it and the reason,
    before anything is written.
    """
    run = RunSpace(spark, "strict_review_stats")
    table = run.table("review_stats", "url_stats")
    T.create_table(spark, table, T.STATS_FIELDS)
    B.strict_review_stats_job(review_log(spark, tables_dir), table, seconds=WINDOW_SECONDS)
    return T.read_table(spark, table, T.STATS_FIELDS)


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected message with its reason, written to the quarantine table."""
    run = RunSpace(spark, "quarantine_rejects")
    rejected = R.rejected_messages(R.parse_reviews(review_log(spark, tables_dir)))
    load = B.new_load_id()
    T.create_table(spark, run.quarantine, B.QUARANTINE_FIELDS)
    T.write_load(rejected.select(*B.QUARANTINE_COLUMNS), run.quarantine,
                 B.QUARANTINE_FIELDS, load, check=False)
    return T.read_table(spark, run.quarantine, B.QUARANTINE_FIELDS, load_id=load)


def redrive_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the messages in quarantine and count those that are accepted now.

    Their statistics are appended to the output table; the others stay in quarantine
    with the reason that is left.  Returns one row for each rejected message.
    """
    run = RunSpace(spark, "redrive_rejects")
    T.create_table(spark, run.quarantine, B.QUARANTINE_FIELDS)
    rejected = R.rejected_messages(R.parse_reviews(review_log(spark, tables_dir)))
    T.write_load(rejected, run.quarantine, B.QUARANTINE_FIELDS, "rejected", check=False)
    table = run.table("review_stats", "url_stats")
    T.create_table(spark, table, T.STATS_FIELDS)
    outcomes = B.redrive_job(T.read_table(spark, run.quarantine, B.QUARANTINE_FIELDS), table, run.staging, f"{run.root}/still-rejected")
    return outcomes.select("message_id", "publish_time", "first_reason", "url", "score", "error")


def forward_messages_to_bus(spark: SparkSession, tables_dir: str, bus: str | None = None) -> DataFrame:
    """Send each message of the delivery log once, to the bus at address ``bus`` or else to a new message log."""
    run = RunSpace(spark, "forward_messages_to_bus")
    return M.forward_messages(review_log(spark, tables_dir), run.topic("forwarded"), bus)


def create_stats_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the database and statistics table of the declared sheet, and report its columns.

    The table can be queried by name, in a database of this run's own.  Types
    and nullability are those stored with the table, positions the sheet's.
    """
    run = RunSpace(spark, "create_stats_table")
    sheets = spark.read.parquet(table_path(tables_dir, "table_fields"))
    fields = T.schema_from_sheet(sheets, OUTPUT_SHEET)
    location = run.table("review_stats", "url_stats")
    T.register_table(spark, f"{run.database}.url_stats", location, fields, database_location=run.warehouse)
    columns = spark.createDataFrame(T.table_columns(T.existing_schema(spark, location)),
                                    "column int, name string, data_type string, nullable boolean")
    positions = T.declared_fields(sheets.where(F.col("sheet") == OUTPUT_SHEET)).select("position", "name")
    return columns.join(positions, "name").select("position", "name", "data_type", "nullable")


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each non-empty landing file, bytes unchanged, to topic reviews-main."""
    run = RunSpace(spark, "publish_messages")
    files = M.files_to_messages(message_file_listing(spark, tables_dir))
    return (M.publish_messages(files, run.topic(MAIN_TOPIC), MAIN_TOPIC)
            .select("message_id", "topic", "publish_time", "value"))


def republish_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each accepted review again as compact JSON of url and review only."""
    run = RunSpace(spark, "republish_reviews")
    accepted = _accepted(spark, tables_dir)
    clean = P.url_review_json(F.col("value"), F.col("url_variant"), F.col("review_variant"))
    published = M.publish_messages(
        accepted, run.topic(CLEAN_TOPIC), CLEAN_TOPIC,
        value=F.encode(clean, "UTF-8"),
        attributes={"source_message_id": F.col("message_id")})
    return published.select("message_id", "source_message_id", "topic", "value")


def file_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review statistics over landing files, each file one message at its file time.

    Processing times come from the worker clock.  Rejected files are set
    aside with their path (as message id) and reason.
    """
    run = RunSpace(spark, "file_review_stats")
    files = M.files_to_messages(message_file_listing(spark, tables_dir))
    messages = files.withColumnRenamed("path", "message_id")
    table = run.table("review_stats", "file_stats")
    T.create_table(spark, table, T.STATS_FIELDS)
    load = B.review_stats_job(messages, table, run.staging, quarantine=run.quarantine,
                              seconds=WINDOW_SECONDS, clock=None)
    return T.read_table(spark, table, T.STATS_FIELDS, load_id=load)


def configured_review_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review statistics for every job in the settings table, each with its
    own topic, window length, output table and checkpoint folder."""
    run = RunSpace(spark, "configured_review_jobs")
    settings = spark.read.parquet(table_path(tables_dir, "job_settings"))
    staged, _ = B.configured_jobs_run(review_log(spark, tables_dir), settings, run.table,
                                      run.staging, run.checkpoints, quarantine=run.quarantine)
    return staged.select("job_id", "dataset", "table_name", "url", "num_reviews", "score",
                         "first_date", "last_date")


def job_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every configured job into its own named table and account for the messages.

    Per settings row: whether the job is valid and ran, the messages of its topic,
    how many of them were accepted and rejected, the rows it wrote, and the rows
    its table then holds, counted by name.  Counts are null for invalid jobs.
    The databases are this run's own.
    """
    run = RunSpace(spark, "job_run_report")
    settings = B.settings_with_validity(spark.read.parquet(table_path(tables_dir, "job_settings")))
    staged, _ = B.configured_jobs_run(review_log(spark, tables_dir), settings.drop("window_seconds", "dataset", "table_name", "problem"),
                                      run.table, run.staging, run.checkpoints, quarantine=run.quarantine)
    fields = stats_table_fields(spark, tables_dir)
    held = []
    for dataset, table in settings.where("problem is null").select("dataset", "table_name").distinct().toLocalIterator():
        name = f"{run.database}_{T.catalog_name(dataset or 'default')}.{T.catalog_name(table)}"
        T.register_table(spark, name, run.table(dataset, table), fields, f"{run.warehouse}/{dataset or 'default'}")
        held.append((dataset, table, spark.table(name).count()))
    tables = spark.createDataFrame(held, "dataset string, table_name string, table_rows long")

    outcomes = spark.read.schema(R.OUTCOME_SCHEMA).parquet(B.parsed_staging(run.staging))
    messages = outcomes.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages_read"), F.count_if(F.col("outcome") == "accepted").alias("messages_accepted"),
        F.count_if(F.col("outcome") == "rejected").alias("messages_rejected"))
    written = staged.groupBy("job_id").agg(F.count(F.lit(1)).alias("rows_written"))
    valid = F.col("problem").isNull()
    return (settings.join(messages, "topic", "left").join(written, "job_id", "left")
            .join(tables, ["dataset", "table_name"], "left")
            .select("job_id", valid.alias("valid"), *[
                F.when(valid, F.coalesce(name, F.lit(0))).alias(name)
                for name in ("messages_read", "messages_accepted", "messages_rejected", "rows_written", "table_rows")]))


def url_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics per URL, rolled up from a table of minute statistics.

    The minute statistics are appended with their window bounds to a table
    declared by the windowed schema sheet; the daily rows are computed from
    that table alone, as a report over a long-lived windowed table would be.
    """
    run = RunSpace(spark, "url_daily_rollup")
    fields = stats_table_fields(spark, tables_dir, WINDOWED_SHEET)
    table = run.table("review_stats", "url_minute_windows")
    T.create_table(spark, table, fields)
    B.review_stats_job(review_log(spark, tables_dir), table, run.staging,
                       quarantine=run.quarantine, seconds=WINDOW_SECONDS, fields=fields,
                       keep_window=True)
    minutes = T.read_table(spark, table, fields)
    return S.rollup_window_stats(minutes, DAY_SECONDS, WINDOW_SECONDS)
