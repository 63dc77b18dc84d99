"""Window statistics that are current after every batch.

Open windows show at once, and a late message corrects its window however late it
comes.  No window is held as streaming state: each batch is counted by itself and
added to the rows that the output table has for the same hours, and these hours are
replaced in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windowpane.functions.windows import hour_name, window_start
from windowpane.operators import stats as S
from windowpane.sources import tables as T
from windowpane.sources.versions import VersionedTable
from windowpane.streaming import review_stream as RS


class LiveWriter:
    """``foreachBatch`` sink that adds each batch's reviews to the table; a repeated batch counts once."""

    def __init__(self, table: VersionedTable, seconds: int, writer: str):
        self._table, self._seconds, self._writer = table, seconds, writer

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        hour = hour_name(window_start(F.col("publish_time"), self._seconds))
        hours = [row.hour for row in batch.select(hour.alias("hour")).distinct().collect()]

        def added(rows: DataFrame) -> DataFrame:
            new = S.window_stats(batch, self._seconds, keep_window=True)
            both = S.rollup_window_stats(rows.drop(T.LOAD_COLUMN).unionByName(new), self._seconds, self._seconds)
            return both.withColumn(T.LOAD_COLUMN, hour_name(F.col("window_start")))

        self._table.update_loads(hours, added, step=(self._writer, batch_id))


def start_live_stats(spark: SparkSession, parsed_log: str, table: VersionedTable, checkpoint: str, seconds: int = 60,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``table`` (with window bounds) equal to the statistics of all accepted reviews read so far."""
    location = f"{checkpoint}/live"
    return (RS.accepted_stream(spark, parsed_log, max_files_per_trigger).writeStream
            .foreachBatch(LiveWriter(table, seconds, RS.writer_id(location)))
            .option("checkpointLocation", location).trigger(**(trigger or RS.AVAILABLE_NOW)).start())
