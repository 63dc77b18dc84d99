"""Reports on single reviewed items: overall standing and bursts of reviews."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    """Texts in the composed Unicode normal form, for which Spark has no function."""
    return texts.map(lambda text: None if text is None else unicodedata.normalize("NFC", text))


def item_of_url(url: Column) -> Column:
    """The part of a URL that its spellings share, but for the Unicode normal form.

    Surrounding white space, query, fragment and trailing slashes go, and
    scheme and host become lower case.
    """
    place = F.regexp_extract(F.btrim(url, F.lit(" \t\r\n")), "^[^?#]*", 0)
    head = F.regexp_extract(place, "^(?s:.*?)://[^/]*", 0)
    rest = F.substring(place, F.length(head) + 1, F.length(place))
    return F.rtrim(F.concat(F.translate(head, _CAPITALS, _SMALL), rest), F.lit("/"))


def item_standings(archive: DataFrame, reviews: DataFrame) -> DataFrame:
    """Overall standing of every item across archived statistics and new reviews.

    ``archive`` holds statistics per URL, ``reviews`` scored and stamped
    reviews; repeats count in both.  Output per item: ``num_reviews``,
    ``score`` (share of positive ones), ``archived_score`` and ``new_score``
    (the same share within each input, null without reviews there) and the
    range of dates.  Null URLs are one item.

    Rows are combined by exact URL first, so that spellings are compared once
    for each URL and not for each review.
    """
    archived = archive.groupBy("url").agg(
        F.sum("num_reviews").alias("old"), F.sum(F.col("num_reviews") * F.col("score")).alias("old_positive"),
        F.lit(0).cast("long").alias("new"), F.lit(0.0).alias("new_positive"),
        F.min(F.least("first_date", "last_date")).alias("first"), F.max(F.greatest("first_date", "last_date")).alias("last"))
    added = reviews.groupBy("url").agg(
        F.lit(0).cast("long").alias("old"), F.lit(0.0).alias("old_positive"),
        F.count(F.lit(1)).alias("new"), F.sum("score").alias("new_positive"),
        F.min("processing_time").alias("first"), F.max("processing_time").alias("last"))
    totals = (archived.unionByName(added).withColumn("item", _composed(item_of_url(F.col("url"))))
              .groupBy("item").agg(*[F.sum(name).alias(name) for name in ("old", "old_positive", "new", "new_positive")],
                                   F.min("first").alias("first_date"), F.max("last").alias("last_date")))

    def share(positive: Column, reviews: Column) -> Column:
        return F.when(reviews > 0, positive / reviews)

    old, new = F.col("old"), F.col("new")
    return totals.select(
        "item", (old + new).alias("num_reviews"),
        share(F.col("old_positive") + F.col("new_positive"), old + new).alias("score"),
        share(F.col("old_positive"), old).alias("archived_score"), share(F.col("new_positive"), new).alias("new_score"),
        "first_date", "last_date")


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """Each message once, as it was pulled first; rejected ones are left out.

    Expects the rows of ``parse_reviews`` with an added ``score``.
    """
    first = F.min_by(F.struct("url", "publish_time", "score", "error"), "pull_time")
    return (parsed.groupBy("message_id").agg(first.alias("first")).select("message_id", "first.*")
            .where(F.col("error").isNull()).drop("error"))


def review_bursts(reviews: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Bursts of reviews on one URL: each review at most ``gap_seconds`` after the one before.

    Output: ``url``, ``burst_start``, ``burst_end``, ``num_reviews`` and
    ``score``; a lone review is a burst too, and null is a URL of its own.

    Reviews of a URL within one slice of ``gap_seconds`` always belong
    together.  They are combined first, so that a URL with a large share of all
    reviews brings no more rows to the ordering step than its time span has
    slices.
    """
    gap = int(gap_seconds) * 1_000_000
    slices = (reviews.groupBy("url", F.expr(f"floor(unix_micros(publish_time) / {gap})").alias("slice"))
              .agg(F.min("publish_time").alias("start"), F.max("publish_time").alias("end"),
                   F.count(F.lit(1)).alias("n"), F.sum("score").alias("positive")))
    in_order = Window.partitionBy("url").orderBy("slice")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    numbered = (slices.withColumn("opens", F.when(pause <= gap, 0).otherwise(1))
                .withColumn("burst", F.sum("opens").over(in_order)))
    return (numbered.groupBy("url", "burst")
            .agg(F.min("start").alias("burst_start"), F.max("end").alias("burst_end"),
                 F.sum("n").alias("num_reviews"), (F.sum("positive") / F.sum("n")).alias("score")).drop("burst"))


def reliable_share(positive: Column, reviews: Column, z: float = 1.96) -> Column:
    """Lower bound of the share of positive reviews (Wilson's interval), to 9 decimals.

    Few reviews give a low bound, however good they are.
    """
    share, square = positive / reviews, z * z
    spread = F.lit(z) * F.sqrt(share * (1 - share) / reviews + F.lit(square) / (4 * reviews * reviews))
    return F.round((share + F.lit(square) / (2 * reviews) - spread) / (1 + F.lit(square) / reviews), 9)


def daily_item_counts(reviews: DataFrame) -> DataFrame:
    """Reviews and positive ones of each item (``item_of_url``) and UTC day; null URLs are left out."""
    day = F.date_from_unix_date(F.floor(F.unix_timestamp("publish_time") / 86_400).cast("int"))
    by_url = (reviews.where("url is not null").groupBy(day.alias("day"), "url")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("score").cast("long").alias("positive")))
    return (by_url.withColumn("item", _composed(item_of_url(F.col("url")))).groupBy("day", "item")
            .agg(F.sum("n").alias("n"), F.sum("positive").alias("positive")))


def item_ranking(counts: DataFrame) -> DataFrame:
    """Rank all items on each day by the reliable share of positive reviews up to that day's end.

    ``counts`` holds the rows of ``daily_item_counts``; it is read several times, so
    write it first.  Each day with a review has one row for every item reviewed so far:
    ``num_reviews``, ``num_positive``, ``bound``, ``place`` (equal bounds share one) and
    ``place_before``, the item's place on the day before in the ranking.

    Items with equal bounds are counted before places are given, so that ordering a day
    takes as many rows as it has different bounds.
    """
    in_time = Window.partitionBy("item").orderBy("day")
    days = counts.select(F.col("day").alias("on")).distinct()
    last = F.lit(counts.agg(F.max("day")).first()[0]).cast("date")
    # An item's counts hold until the day before its next reviews.
    until = F.coalesce(F.date_sub(F.lead("day").over(in_time), 1), last)
    standing = (counts.select("item", "day", F.sum("n").over(in_time).alias("num_reviews"), F.sum("positive").over(in_time).alias("num_positive"),
                              until.alias("until"))
                .withColumn("on", F.explode(F.sequence("day", "until"))).drop("day", "until").join(days, "on")
                .withColumn("bound", reliable_share(F.col("num_positive"), F.col("num_reviews"))))
    better = Window.partitionBy("on").orderBy(F.desc("bound")).rowsBetween(Window.unboundedPreceding, -1)
    places = (standing.groupBy("on", "bound").agg(F.count(F.lit(1)).alias("items"))
              .select("on", "bound", (F.coalesce(F.sum("items").over(better), F.lit(0)) + 1).alias("place")))
    return (standing.join(places, ["on", "bound"]).withColumnRenamed("on", "day")
            .select("day", "item", "num_reviews", "num_positive", "bound", "place", F.lag("place").over(in_time).alias("place_before")))
