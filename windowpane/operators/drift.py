"""Compare written window statistics with those that the messages give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORE_TOLERANCE = 1e-9
_EXACT = ("window_end", "num_reviews", "first_date", "last_date")


def stats_drift(written: DataFrame, truth: DataFrame) -> DataFrame:
    """Every window and URL for which ``written`` doesn't hold exactly the row of ``truth``.

    Both have the columns of ``window_stats`` with window bounds, and ``truth`` has one
    row for each window and URL.  ``problem`` is ``missing`` (nothing written),
    ``unfounded`` (no such messages), ``repeated`` (written several times) or
    ``changed``.  Null is a URL of its own.

    Both sides are combined by window and URL in one exchange.  Two rows are equal if
    the least and greatest value of each column are.
    """
    both = written.withColumn("source", F.lit(1)).unionByName(truth.withColumn("source", F.lit(0)))
    is_written = F.col("source") == 1

    def total(condition, value):
        return F.sum(F.when(condition, value).otherwise(0))

    differs = F.max("score") - F.min("score") > SCORE_TOLERANCE
    for name in (*_EXACT, "score"):
        # A null equals only another null.
        differs = differs | (F.count(name) == 1) | (F.min(name) != F.max(name) if name in _EXACT else F.lit(False))
    compared = both.groupBy("window_start", "url").agg(
        total(is_written, F.lit(1)).alias("written_rows"), total(~is_written, F.lit(1)).alias("true_rows"),
        total(is_written, F.col("num_reviews")).alias("written_reviews"), total(~is_written, F.col("num_reviews")).alias("log_reviews"),
        F.coalesce(differs, F.lit(False)).alias("differs"))
    problem = (F.when(F.col("written_rows") == 0, "missing").when(F.col("true_rows") == 0, "unfounded")
               .when(F.col("written_rows") > 1, "repeated").when(F.col("differs"), "changed"))
    return (compared.withColumn("problem", problem).where("problem is not null")
            .select("window_start", "url", "problem", *[F.col(name).cast("long") for name in ("written_rows", "written_reviews", "log_reviews")]))
