"""Repair of rejected messages against a plain reading in Python, and forwarding to a bus."""

import json
import os
from itertools import combinations

import pytest

from windowpane.operators import reviews as R
from windowpane.plans import runs
from windowpane.sources import messages as M
from windowpane.testing import duckdb_views, normal_rows


def _repaired(value):
    """(url, score, error) of a payload after the repairs."""
    value = value.removeprefix(b"\xef\xbb\xbf")
    try:
        text = value.decode()
    except UnicodeDecodeError:
        text = value.decode("latin-1")
    try:
        pairs = json.loads(text, object_pairs_hook=lambda pairs: ("object", pairs))
    except ValueError:
        return None, None, "bad_json"
    if not isinstance(pairs, tuple):
        return None, None, "bad_json"

    def last(name, *spellings):
        exact = [v for k, v in pairs[1] if k == name]
        return (exact or [v for k, v in pairs[1] if k.lower() in spellings])[-1:]

    url, review = last("url", "url"), last("review", "review", "reviews")
    if not url or not review:
        return None, None, "missing_review" if url else "missing_url"
    if not (url[0] is None or isinstance(url[0], str)):
        return None, None, "bad_url_type"
    return url[0], float(review[0] == "positive"), None


# Damaged messages made up for the test: each fault alone, and each two together.
FAULTS = {
    "mark": lambda value: b"\xef\xbb\xbf" + value,
    "latin": lambda value: value.replace("é".encode(), b"\xe9"),
    "url": lambda value: value.replace(b'"url"', b'"URL": 5, "uRl"'),
    "review": lambda value: value.replace(b'"review"', b'"Review": 1, "REVIEWS"'),
}
WHOLE = '{"url": "é", "review": "positive", "more": {"url": 1}}'.encode()


def test_each_repair_and_each_two(spark):
    values = [fault(WHOLE) for fault in FAULTS.values()] + [FAULTS[b](FAULTS[a](WHOLE)) for a, b in combinations(FAULTS, 2)]
    values += [b'{"url": "a", "URL": "b", "reviews": "x", "review": null}', b"\xef\xbb\xbf\xef\xbb\xbf{}", b"", b"[]", b'{"URL": 5, "review": 1}',
               b"{'url': 1}", b'{"url": "a", "reviewed": 1}', b'{"url": "a", "url": "b", "Reviews": "positive"} x', b'{"n": NaN, "Url": "a", "review": "positive"}']
    rows = spark.createDataFrame([(i, bytearray(value)) for i, value in enumerate(values)], "i int, value binary")
    found = {r.i: (r.url, r.score if r.error is None else None, r.error) for r in R.score_reviews(R.repair_reviews(rows)).collect()}
    assert found == {i: _repaired(value) for i, value in enumerate(values)}
    assert all(found[i] == ("é", 1.0, None) for i in range(10))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_redriven_log(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    rejected = R.rejected_messages(R.parse_reviews(runs.review_log(spark, folder))).collect()
    want = [(r.message_id, r.publish_time, r.reason, *_repaired(bytes(r.value))) for r in rejected]
    found = runs.redrive_rejects(spark, folder)
    assert normal_rows(found.collect()) == normal_rows(want)
    assert 0 < sum(row[-1] is None for row in want) < len(want)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_forwarded_messages(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    want = duckdb_views(folder).sql("""
        SELECT DISTINCT message_id, topic, ordering_key, value, publish_time AT TIME ZONE 'UTC' FROM review_log
        QUALIFY pull_time = min(pull_time) OVER (PARTITION BY message_id)""").fetchall()
    sent = runs.forward_messages_to_bus(spark, folder)
    assert sent.columns == ["message_id", "topic", "key", "value", "publish_time"]
    assert normal_rows(sent.collect()) == normal_rows(want)


def test_records_of_a_key_are_in_order_and_carry_their_id(spark, data_root):
    records = M.bus_records(runs.review_log(spark, os.path.join(data_root, "sf0.01")))
    seen = {}
    for part, rows in enumerate(records.select("topic", "key", "publish_time", "message_id").rdd.glom().collect()):
        for r in rows:
            if r.key is not None:
                before = seen.get((r.topic, r.key), (part, r.publish_time, r.message_id))
                assert before[0] == part and before[1:] <= (r.publish_time, r.message_id)
                seen[r.topic, r.key] = (part, r.publish_time, r.message_id)
    assert seen
    row = M.kafka_records(records).first()
    assert [header.key for header in row.headers] == ["message_id", "publish_time"] and row.value
