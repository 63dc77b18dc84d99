"""Tables whose loads and ranges can be replaced, also after a compaction or a failure."""

import datetime as dt

import pytest

from windowpane.plans import batch as B
from windowpane.sources import messages as M
from windowpane.sources import storage
from windowpane.sources import tables as T
from windowpane.sources.versions import TableChangedError, VersionedTable

FIELDS = [T.Field("at", "timestamp", True), T.Field("url", "string", True), T.Field("n", "bigint", True)]
UTC = dt.timezone.utc


def _rows(spark, *rows):
    """Rows made up for the test: (hour of the day, url, n)."""
    return spark.createDataFrame([(dt.datetime(2026, 3, 2, hour, tzinfo=UTC), url, n) for hour, url, n in rows],
                                 "at timestamp, url string, n long")


def _read(table):
    return sorted(((r.at.hour, r.url, r.n) for r in table.read().collect()), key=str)


@pytest.fixture()
def table(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/table", FIELDS)
    table.write_load(_rows(spark, (1, "a", 1), (1, "a", 1), (2, None, 2)), "first")
    table.write_loads(_rows(spark, (3, "b", 3), (4, "c", 4)).selectExpr("*", "concat('hour-', n) as load_id"))
    return table


ALL = [(1, "a", 1), (1, "a", 1), (2, None, 2), (3, "b", 3), (4, "c", 4)]


def test_loads_stay_replaceable_after_compaction(spark, scratch, table):
    assert _read(table) == ALL and len(table.parts()) == 3
    before = table.read()
    for _ in range(2):
        table.compact()
        assert _read(table) == ALL and len(table.parts()) == 1
    assert before.count() == 5  # a reader that started earlier still finds its files
    for _ in range(2):
        table.write_load(_rows(spark, (3, "z", 9)), "hour-3")
        assert _read(table) == [(1, "a", 1), (1, "a", 1), (2, None, 2), (3, "z", 9), (4, "c", 4)]
    table.write_load(_rows(spark), "first")
    table.compact()
    assert table.remove_replaced() > 0
    assert _read(VersionedTable(spark, f"{scratch}/table", FIELDS)) == [(3, "z", 9), (4, "c", 4)]


def test_a_range_is_replaced_and_the_rest_left_alone(spark, table):
    start, end = dt.datetime(2026, 3, 2, 2, tzinfo=UTC), dt.datetime(2026, 3, 2, 4, tzinfo=UTC)
    files = {part.folder for part in table.parts()}
    for load in ("once", "twice"):
        table.replace_range(_rows(spark, (2, "new", 7)), "at", start, end, load)
        assert _read(table) == [(1, "a", 1), (1, "a", 1), (2, "new", 7), (4, "c", 4)]
    assert files < {part.folder for part in table.parts()}
    with pytest.raises(Exception, match="row outside the range"):
        table.replace_range(_rows(spark, (4, "d", 1)), "at", start, end, "late")
    table.replace_range(_rows(spark), "at", start, end, "empty")
    assert _read(table) == [(1, "a", 1), (1, "a", 1), (4, "c", 4)]


def test_a_change_that_stops_before_its_manifest_changes_nothing(spark, table, monkeypatch):
    def stop(*_):
        raise OSError("stopped")  # stands for a lost driver

    monkeypatch.setattr(storage, "write_new_text", stop)
    changes = [lambda: table.write_load(_rows(spark, (5, "x", 5)), "first"), table.compact,
               lambda: table.replace_range(_rows(spark), "at", dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2027, 1, 1, tzinfo=UTC), "x")]
    for change in changes:
        with pytest.raises(OSError, match="stopped"):
            change()
        assert _read(table) == ALL
    monkeypatch.undo()
    table.compact()
    assert _read(table) == ALL


def test_writers_at_the_same_time(spark, scratch, table, monkeypatch):
    other, write = VersionedTable(spark, f"{scratch}/table", FIELDS), storage.write_new_text

    def after_the_other(change):
        def slow(*args):
            monkeypatch.setattr(storage, "write_new_text", write)
            change()
            return write(*args)
        monkeypatch.setattr(storage, "write_new_text", slow)

    after_the_other(lambda: other.write_load(_rows(spark, (6, "o", 6)), "other"))
    table.write_load(_rows(spark, (5, "x", 5)), "own")
    assert _read(table) == [*ALL, (5, "x", 5), (6, "o", 6)]
    after_the_other(lambda: other.write_load(_rows(spark, (6, "p", 6)), "other"))
    with pytest.raises(TableChangedError):
        table.compact()
    assert _read(table) == [*ALL, (5, "x", 5), (6, "p", 6)]


def test_other_columns_are_refused(spark, scratch, table):
    with pytest.raises(T.SchemaMismatchError):
        VersionedTable(spark, f"{scratch}/table", FIELDS[:2])


def test_restating_statistics_twice_equals_once(spark, scratch):
    minute = [dt.datetime(2026, 3, 2, 0, m, 5, tzinfo=UTC) for m in range(4)]
    # Messages made up for the test; the last one is damaged.
    values = [b'{"url": "a", "review": "positive"}', b'{"url": "a", "review": "bad"}', b'{"url": "b", "review": "positive"}', b'{']
    log = spark.createDataFrame([(str(i), "t", at, at, None, bytearray(value)) for i, (at, value) in enumerate(zip(minute, values))], M.ENVELOPE)
    windowed = [T.Field("window_start", "timestamp", True), T.Field("window_end", "timestamp", True), *T.STATS_FIELDS]
    table = VersionedTable(spark, f"{scratch}/stats", windowed)
    old = (minute[0].replace(second=0), minute[1].replace(second=0))
    table.write_load(spark.createDataFrame([(*old, "old", 5, 0.5, *old), (minute[3].replace(second=0), minute[3], "later", 5, 0.5, *old)],
                                           T.struct_type(windowed)), "archive")
    for run in range(2):
        B.restate_window_stats(log, table, f"{scratch}/staging{run}", old[0], minute[3].replace(second=0), quarantine=f"{scratch}/rejects")
        assert sorted((r.window_start.minute, r.url, r.num_reviews, r.score) for r in table.read().collect()) == [
            (0, "a", 1, 1.0), (1, "a", 1, 0.0), (2, "b", 1, 1.0), (3, "later", 5, 0.5)]
    with pytest.raises(ValueError, match="window edge"):
        B.restate_window_stats(log, table, f"{scratch}/other", minute[0], minute[3])
