"""Window edges, the two clocks and per-window statistics on hand-built rows."""

import datetime as dt

from windowpane.operators import reviews as R
from windowpane.operators import stats as S

BASE = dt.datetime(2024, 1, 1)


def _messages(spark, rows):
    data = [(str(i), "reviews-main", BASE + dt.timedelta(seconds=pub),
             BASE + dt.timedelta(seconds=clock), None,
             bytearray(f'{{"url":"{url}","review":"{review}"}}'.encode()))
            for i, (url, review, pub, clock) in enumerate(rows)]
    return spark.createDataFrame(
        data, "message_id string, topic string, publish_time timestamp, pull_time timestamp, "
              "ordering_key string, value binary")


# Reviews made up for the test: url, review, publish second, worker clock second.
ROWS = [
    ("a", "positive", 0, 1.9),
    ("a", "negative", 30, 31.2),
    ("a", "positive", 59.999999, 62.5),
    ("b", "Positive", 10, 10.4),
    ("a", "positive", 60, 60.7),
    ("b", "positive", 185, 186),
    ("b", "positive", 185, 190),
]


def _t(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def test_window_edges_and_clocks(spark):
    reviews = R.prepare_reviews(_messages(spark, ROWS))
    got = sorted(tuple(r) for r in S.window_stats(reviews, 60, keep_window=True).collect())
    assert got == [
        (_t(0), _t(60), "a", 3, 2 / 3, _t(1), _t(62)),
        (_t(0), _t(60), "b", 1, 0.0, _t(10), _t(10)),
        (_t(60), _t(120), "a", 1, 1.0, _t(60), _t(60)),
        (_t(180), _t(240), "b", 2, 1.0, _t(186), _t(190)),
    ]


def test_stats_without_window_columns(spark):
    reviews = R.prepare_reviews(_messages(spark, ROWS))
    out = S.window_stats(reviews, 60)
    assert out.columns == ["url", "num_reviews", "score", "first_date", "last_date"]
    assert out.count() == 4


def test_tumbling_windows_half_open(spark):
    reviews = R.assign_windows(R.accepted_reviews(R.parse_reviews(_messages(spark, ROWS))), 60)
    starts = {(r.url, r.publish_time): r.window_start for r in reviews.collect()}
    assert starts[("a", _t(59.999999))] == _t(0)
    assert starts[("a", _t(60))] == _t(60)


def test_multi_window_counts_each_row_once_per_length(spark):
    reviews = R.prepare_reviews(_messages(spark, ROWS))
    out = S.multi_window_stats(reviews, (60, 300, 3600)).collect()
    for length in (60, 300, 3600):
        assert sum(r.num_reviews for r in out if r.window_seconds == length) == len(ROWS)
    hourly = [r for r in out if r.window_seconds == 3600]
    assert sorted((r.url, r.num_reviews) for r in hourly) == [("a", 4), ("b", 3)]


def test_null_url_is_its_own_group_and_urls_compare_exactly(spark):
    # Payloads made up for the test: spellings of one URL that must stay apart.
    data = [(str(i), "t", _t(5), _t(5), None, bytearray(v)) for i, v in enumerate([
        b'{"url":null,"review":"positive"}', b'{"url":null,"review":"x"}',
        b'{"url":"https://x/a","review":"positive"}', b'{"url":"https://x/a/","review":"positive"}',
        b'{"url":"HTTPS://x/a","review":"positive"}', b'{"url":" https://x/a","review":"positive"}',
        '{"url":"\u00e9","review":"positive"}'.encode(), '{"url":"e\u0301","review":"positive"}'.encode()])]
    df = spark.createDataFrame(
        data, "message_id string, topic string, publish_time timestamp, pull_time timestamp, "
              "ordering_key string, value binary")
    out = {r.url: r for r in S.window_stats(R.prepare_reviews(df), 60).collect()}
    assert len(out) == 7
    assert out[None].num_reviews == 2 and out[None].score == 0.5


def test_rollup_equals_direct_statistics(spark):
    import pytest
    reviews = R.prepare_reviews(_messages(spark, ROWS))
    minutes = S.window_stats(reviews, 60, keep_window=True)
    rolled = sorted(tuple(r) for r in S.rollup_window_stats(minutes, 300, 60).collect())
    direct = sorted(tuple(r) for r in S.window_stats(reviews, 300, keep_window=True).collect())
    assert rolled == direct
    with pytest.raises(ValueError):
        S.rollup_window_stats(minutes, 90, 60)


def test_window_length_must_be_a_whole_second_or_more(spark):
    import pytest
    reviews = R.prepare_reviews(_messages(spark, ROWS))
    with pytest.raises(ValueError):
        S.window_stats(reviews, 0)
    assert S.window_stats(reviews, 90.7, keep_window=True).first().window_end.second in (0, 30)


def test_windows_do_not_depend_on_session_time_zone(spark, sf001):
    from windowpane.plans import runs
    from windowpane.testing import normal_rows
    before = spark.conf.get("spark.sql.session.timeZone")
    utc = normal_rows(runs.delivery_lag_profile(spark, sf001).collect()
                      + runs.group_by_window_url(spark, sf001).collect())
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = runs.delivery_lag_profile(spark, sf001).collect() + \
            runs.group_by_window_url(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert normal_rows(shifted) == utc
