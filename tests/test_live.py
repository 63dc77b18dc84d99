"""Live statistics, captured subscriptions, withdrawn reviews, drift and rankings, on made-up messages."""

import datetime as dt
import math

import pytest
from windowpane.operators import items as I
from windowpane.operators import reviews as R
from windowpane.operators import stats as S
from windowpane.operators.drift import stats_drift
from windowpane.sources import tables as T

DAY = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)


def at(seconds):
    return DAY + dt.timedelta(seconds=seconds)


def log(spark, *rows):
    """Messages made up for the test: (id, second of publishing, url, review); pulled a second later."""
    return spark.createDataFrame([(key, at(second), at(second + 1), "t", None, f'{{"url": {url}, "review": "{review}"}}'.encode())
                                  for key, second, url, review in rows],
                                 "message_id string, publish_time timestamp, pull_time timestamp, topic string, ordering_key string, value binary")


BATCHES = [
    [("1", 5, '"a"', "positive"), ("2", 3700, '"a"', "bad"), ("3", 6, "null", "positive")],
    [("4", 3701, '"a"', "positive"), ("5", 8000, '"b"', "bad"), ("x", 9, "7", "rejected")],
    [("6", 7, '"a"', "bad"), ("6", 7, '"a"', "bad")],  # hours late, and delivered twice
]


def stats_of(messages):
    return S.window_stats(R.prepare_reviews(messages), keep_window=True)


def test_drift_names_each_problem(spark):
    truth = stats_of(log(spark, *[row for batch in BATCHES for row in batch]))
    rows = truth.collect()
    assert stats_drift(truth, truth).count() == 0
    by_key = {(r.window_start, r.url): r for r in rows}
    assert len(by_key) == 4
    first, second, third, fourth = sorted(rows, key=str)
    unfounded = first.asDict() | {"url": "nowhere"}
    changed = third.asDict() | {"last_date": None}
    written = spark.createDataFrame([second, second, changed, fourth, unfounded], truth.schema)
    found = {(r.window_start, r.url): r[2:] for r in stats_drift(written, truth).collect()}
    assert found == {
        (first.window_start, first.url): ("missing", 0, 0, first.num_reviews),
        (first.window_start, "nowhere"): ("unfounded", 1, first.num_reviews, 0),
        (second.window_start, second.url): ("repeated", 2, 2 * second.num_reviews, second.num_reviews),
        (third.window_start, third.url): ("changed", 1, third.num_reviews, third.num_reviews)}


def test_ranking_prefers_many_good_reviews(spark):
    day = 86_400
    reviews = [("http://A/lucky/", 0, 1.0)] + [("http://a/good", 1, 1.0)] * 20 + [("http://a/good", 2 * day, 0.0)] * 30 + [(None, day, 1.0)]
    counts = I.daily_item_counts(spark.createDataFrame([(url, at(second), score) for url, second, score in reviews],
                                                       "url string, publish_time timestamp, score double"))
    rows = {(r.day.day, r.item): r[2:] for r in I.item_ranking(counts).collect()}

    def bound(k, n, z=1.96):
        p = k / n
        return round((p + z * z / (2 * n) - z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n), 9)

    assert rows == {
        (9, "http://a/lucky"): (1, 1, bound(1, 1), 2, None), (9, "http://a/good"): (20, 20, bound(20, 20), 1, None),
        (11, "http://a/lucky"): (1, 1, bound(1, 1), 2, 2), (11, "http://a/good"): (50, 20, bound(20, 50), 1, 1)}
    assert I.item_ranking(counts.where("false")).count() == 0
