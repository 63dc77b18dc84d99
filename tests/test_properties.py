"""Properties of the statistics over the delivery log."""

from pyspark.sql import functions as F

from windowpane.operators import reviews as R
from windowpane.operators import stats as S
from windowpane.plans import runs
from windowpane.testing import normal_rows


def test_counts_bounds_and_dates(spark, sf001):
    stats = runs.group_by_window_url(spark, sf001)
    accepted = R.accepted_reviews(R.parse_reviews(runs.review_log(spark, sf001))).count()
    row = stats.agg(F.sum("num_reviews").alias("n"), F.min("score").alias("lo"),
                    F.max("score").alias("hi"),
                    F.sum(F.when(F.col("first_date") > F.col("last_date"), 1).otherwise(0))
                    .alias("bad_dates"),
                    F.sum(F.when(F.col("score").isNull(), 1).otherwise(0)).alias("null_scores")
                    ).first()
    assert row.n == accepted
    assert 0.0 <= row.lo <= row.hi <= 1.0
    assert row.bad_dates == 0 and row.null_scores == 0


def test_repartitioning_changes_nothing(spark, sf001):
    log = runs.review_log(spark, sf001)
    results = []
    for parts in (1, 3, 11):
        reviews = R.prepare_reviews(log.repartition(parts))
        results.append(normal_rows(S.window_stats(reviews, 60, keep_window=True).collect()))
    assert results[0] == results[1] == results[2]


def test_exact_copies_and_redeliveries_each_count(spark, sf001):
    log = runs.review_log(spark, sf001)
    doubled = log.unionByName(log)
    single = {(r.window_start, r.url): r for r in S.window_stats(
        R.prepare_reviews(log), 60, keep_window=True).collect()}
    twice = {(r.window_start, r.url): r for r in S.window_stats(
        R.prepare_reviews(doubled), 60, keep_window=True).collect()}
    assert single.keys() == twice.keys()
    assert all(twice[k].num_reviews == 2 * single[k].num_reviews and
               twice[k].score == single[k].score for k in single)
