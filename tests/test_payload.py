"""Decoding, parsing and scoring of payloads, compared with Python's json module."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.brute_force import classify
from windowpane.operators import reviews as R

# Payloads made up for the test, including damaged ones.
CASES = [
    b'{\n  "url":"u","review":"positive"\n}',
    b'{"url":"a","review":"positive"}\n',
    b'  {"url":"a","review":"positive"}\r\n',
    b'{"url":"a","review":"negative"}',
    b'{"url":"a","review":"Positive"}',
    b'{"url":"a","review":"positive "}',
    b'{"url":"a","review":""}',
    b'{"url":"a","review":null}',
    b'{"url":"a","review":true}',
    b'{"url":"a","review":5}',
    b'{"url":"a","review":["positive"]}',
    b'{"url":"a","review":{"stars":5}}',
    b'{"url":"a","review":"negative","review":"positive"}',
    b'{"url":"a","review":"positive","review":"negative"}',
    b'{"url":"a","review":"positive","x":{"y":1}}',
    b'{"url":"a","review":"positive","x":NaN}',
    b'{"url":"a","review":{"k":1,"k":2}}',
    '{"url":"é","review":"positive"}'.encode(),
    '{"url":"e\u0301","review":"positive"}'.encode(),
    "{\"url\":\"é\",\"review\":\"positive\"}".encode(),
    b'{"url":"\\u00e9\\/x","review":"\\u0070ositive"}',
    b'{"url":"","review":""}',
    b'{"url":null,"review":"positive"}',
    b'{"url":"a"}',
    b'{"review":"positive"}',
    b'{"URL":"a","review":"positive"}',
    b'{"Url":"a","reviews":"positive"}',
    b"{'url':'a','review':'positive'}",
    b'{"url":"a","review":"positive"} x',
    b'{"url":"a","review":"positive"}]',
    b'{"url":"a","review":"positive"}}',
    b'{"url":"a","review":"positive"}] x',
    b'{"url":"a","review":"positive"}} x',
    b'{"url":"a","review":"positive"}{"url":"b","review":"x"}',
    b'{"url":"a","review":"positive"}, {"url":"b"}',
    b'{"url":"a","review":"positive"',
    b'{"url":"a","review":"positive",}',
    b'[{"url":"a","review":"positive"}]',
    b'null',
    b'5',
    b'"text"',
    b'',
    b'   ',
    b'\xef\xbb\xbf{"url":"a","review":"positive"}',
    b'{"url":"\xff","review":"positive"}',
    b'{"url":"a","review":"\xc0\xaf"}',
    b'{"url":"\xed\xa0\x80","review":"positive"}',
    b'{"url":"\xf4\x90\x80\x80","review":"positive"}',
    b'{"url":"\xe2\x82","review":"positive"}',
    b'{"url":7,"review":"positive"}',
    b'{"url":true,"review":"positive"}',
    b'{"url":{"a":1},"review":"positive"}',
    b'{"url":["a"],"review":"positive"}',
    b'{"url":"a\x01","review":"positive"}',
    b'{"url":"a","review":"positive","n":01}',
    b'\x0c{"url":"a","review":"positive"}',
]


def _parse(spark, payloads):
    df = spark.createDataFrame([(str(i), bytearray(p)) for i, p in enumerate(payloads)],
                               "message_id string, value binary")
    parsed = R.score_reviews(R.parse_reviews(df))
    rows = parsed.select("message_id", "error", "url", "review", "score").collect()
    return {int(r.message_id): r for r in rows}


def test_parse_matches_python_json(spark):
    got = _parse(spark, CASES)
    for i, payload in enumerate(CASES):
        error, url, review, score = classify(payload)
        r = got[i]
        assert (r.error, r.url, r.review) == (error, url, review), payload
        if error is None:
            assert r.score == score, payload


def test_one_row_per_message_and_reasons_partition_input(spark):
    df = spark.createDataFrame([(str(i), bytearray(p)) for i, p in enumerate(CASES * 2)],
                               "message_id string, value binary")
    parsed = R.parse_reviews(df)
    assert parsed.count() == 2 * len(CASES)
    accepted = R.accepted_reviews(parsed).count()
    rejected = R.rejected_messages(parsed).count()
    assert accepted + rejected == 2 * len(CASES)


def test_decode_payloads_strict_utf8(spark):
    payloads = [b'\xef\xbb\xbf{"a":1}', b"a\r\nb", b"", b"\xff", b"\xc0\xaf", b"\xed\xa0\x80",
                b"\xe2\x82", "ü".encode()]
    df = spark.createDataFrame([(str(i), bytearray(p)) for i, p in enumerate(payloads)],
                               "message_id string, value binary")
    rows = {int(r.message_id): r for r in R.decode_payloads(df).collect()}
    for i, p in enumerate(payloads):
        try:
            expected = p.decode("utf-8")
        except UnicodeDecodeError:
            expected = None
        assert rows[i].text == expected
        assert rows[i].error == (None if expected is not None else "bad_utf8")
    assert rows[0].text.startswith("﻿")


# Random JSON documents, made up for the test, with url and review keys mixed in.
_scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                     st.floats(allow_nan=False, allow_infinity=False, width=32),
                     st.text(max_size=8), st.sampled_from(["positive", "Positive", "negative"]))
_values = st.recursive(_scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=4), inner, max_size=3)),
    max_leaves=6)
_keys = st.sampled_from(["url", "review", "URL", "x", "text", "réview"])
_documents = st.lists(st.tuples(_keys, _values), max_size=6)
_spacing = st.sampled_from(["", " ", "\n", "\r\n", "\t"])


def _render(pairs, pad_left, pad_right, damage):
    body = ",".join(f"{json.dumps(k, ensure_ascii=False)}:{json.dumps(v, ensure_ascii=False)}"
                    for k, v in pairs)
    text = pad_left + "{" + body + "}" + pad_right
    if damage == "cut" and len(text) > 2:
        text = text[:-2]
    elif damage == "tail":
        text = text + " x"
    elif damage == "bracket":
        text = text + "]"
    return text.encode("utf-8")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(_documents, _spacing, _spacing,
                          st.sampled_from([None, None, None, "cut", "tail", "bracket"])),
                min_size=1, max_size=40))
def test_parse_property_random_documents(spark, docs):
    payloads = [_render(*d) for d in docs]
    got = _parse(spark, payloads)
    for i, payload in enumerate(payloads):
        error, url, review, _ = classify(payload)
        assert (got[i].error, got[i].url, got[i].review) == (error, url, review), payload


@pytest.mark.parametrize("clock", ["pull_time", None])
def test_processing_time_truncates_to_seconds(spark, clock):
    import datetime as dt
    t = dt.datetime(2026, 3, 2, 12, 0, 5, 999000)
    df = spark.createDataFrame([(t,)], "pull_time timestamp")
    got = R.stamp_processing_time(df, clock).first().processing_time
    if clock:
        assert got == dt.datetime(2026, 3, 2, 12, 0, 5)
    else:
        assert got.microsecond == 0



def _random_payload(rnd):
    """One payload made up for the test: random keys and values, sometimes damaged."""
    import json as _json

    def value(depth=0):
        k = rnd.random()
        if depth > 2 or k < 0.5:
            return rnd.choice([None, True, False, 0, -1, 1.5, 1e300, "positive", "Positive",
                               "", "é", " ", 'a"b', "x\\y", [], {}])
        if k < 0.75:
            return [value(depth + 1) for _ in range(rnd.randint(0, 3))]
        return {rnd.choice(["url", "review", "a", "URL"]): value(depth + 1)
                for _ in range(rnd.randint(0, 3))}

    keys = [rnd.choice(["url", "review", "url", "review", "x", "Url"])
            for _ in range(rnd.randint(0, 5))]
    body = ",".join(f"{_json.dumps(k)}{rnd.choice([':', ' : '])}"
                    f"{_json.dumps(value(), ensure_ascii=rnd.random() < 0.5)}" for k in keys)
    text = rnd.choice(["", " ", "\n", "\t", "\r\n"]) + "{" + body + "}" + rnd.choice(["", " ", "\r\n"])
    d = rnd.random()
    if d < 0.05:
        text = text[:-1]
    elif d < 0.10:
        text += rnd.choice(["}", "]", " x", ",", "{}", "null", "}}", "] ", "\x00"])
    elif d < 0.13:
        text = text.replace('"', "'", 2)
    elif d < 0.15:
        text = "[" + text + "]"
    elif d < 0.17:
        text = text.replace(":", "", 1)
    raw = text.encode("utf-8")
    if rnd.random() < 0.03:
        raw += b"\xff"
    if rnd.random() < 0.02:
        raw = b"\xef\xbb\xbf" + raw
    return raw


def test_parse_matches_python_on_seeded_random_payloads(spark):
    import random
    rnd = random.Random(7)
    payloads = [_random_payload(rnd) for _ in range(2000)]
    got = _parse(spark, payloads)
    mismatches = [p for i, p in enumerate(payloads)
                  if (got[i].error, got[i].url, got[i].review) != classify(p)[:3]]
    assert mismatches == []


def test_deep_and_long_values_of_ignored_keys_are_accepted(spark):
    # Payloads made up for the test.
    ends = ', "url": "u", "review": "positive"}'
    values = ['{"x": ' + "[" * 1_100 + "]" * 1_100 + ends, '{"x": ' + "7" * 1_100 + ends, '{"x": NaN' + ends]
    rows = spark.createDataFrame([(bytearray(v.encode()),) for v in values], "value binary")
    assert [(r.error, r.url) for r in R.parse_reviews(rows).collect()] == [(None, "u")] * 3
