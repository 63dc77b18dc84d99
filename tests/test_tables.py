"""Declared schemas, conforming, table creation and idempotent loads."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from windowpane.sources import tables as T


def _sheets(spark, tables_dir):
    return spark.read.parquet(os.path.join(tables_dir, "table_fields.parquet"))


def test_declared_fields_flags_problems(spark, sf001):
    rows = {(r.sheet, r.position): r for r in T.declared_fields(_sheets(spark, sf001)).collect()}
    assert all(pos != 0 for _, pos in rows)
    assert rows[("schema", 2)].data_type == "bigint"
    assert rows[("schema", 3)].data_type == "double"
    assert rows[("schema_v0", 3)].data_type == "double"
    assert rows[("schema_strict", 1)].nullable is False
    broken = {r.name: r for (s, _), r in rows.items() if s == "schema_broken"}
    assert broken["num_reviews"].problem == "unknown_type"
    assert broken["score "].problem == "bad_name"
    assert broken["score "].nullable is True
    assert broken["tags"].problem == "unknown_mode"
    assert broken["first_date"].problem == "unknown_type"
    assert ("schema_v0", 6) not in rows


def test_schema_from_sheet_refuses_unknown_types(spark, sf001):
    with pytest.raises(T.DeclaredSchemaError):
        T.schema_from_sheet(_sheets(spark, sf001), "schema_broken")
    fields = T.schema_from_sheet(_sheets(spark, sf001), "schema")
    assert [f.name for f in fields] == ["url", "num_reviews", "score", "first_date", "last_date"]


def test_conform_required_null_fails(spark, sf001):
    archive = spark.read.parquet(os.path.join(sf001, "stats_archive.parquet"))
    strict = T.schema_from_sheet(_sheets(spark, sf001), "schema_strict")
    assert archive.where(F.col("url").isNull()).count() > 0
    with pytest.raises(PySparkException, match="REQUIRED"):
        T.conform(archive, strict).collect()
    v0 = T.schema_from_sheet(_sheets(spark, sf001), "schema_v0")
    assert T.conform(archive, v0).count() == archive.count()


def test_conform_missing_column_fails(spark):
    df = spark.createDataFrame([("a",)], "url string")
    with pytest.raises(T.DeclaredSchemaError):
        T.conform(df, T.STATS_FIELDS)


def _stats(spark, n, url="u"):
    return spark.createDataFrame(
        [(url, i, 0.5, None, None) for i in range(n)],
        "url string, num_reviews bigint, score double, first_date timestamp, last_date timestamp")


def test_create_is_idempotent_and_checks_schema(spark, scratch):
    loc = f"{scratch}/db/t"
    T.create_table(spark, loc, T.STATS_FIELDS)
    T.write_load(_stats(spark, 3), loc, T.STATS_FIELDS, "first")
    T.create_table(spark, loc, T.STATS_FIELDS)
    assert T.read_table(spark, loc, T.STATS_FIELDS).count() == 3
    other = [T.Field("url", "string", True), T.Field("num_reviews", "double", True)]
    with pytest.raises(T.SchemaMismatchError):
        T.create_table(spark, loc, other)
    with pytest.raises(T.SchemaMismatchError):
        T.write_load(_stats(spark, 1), loc, other, "x")


def test_write_load_replaces_only_itself(spark, scratch):
    loc = f"{scratch}/db/t"
    T.create_table(spark, loc, T.STATS_FIELDS)
    T.write_load(_stats(spark, 3), loc, T.STATS_FIELDS, "a")
    T.write_load(_stats(spark, 2), loc, T.STATS_FIELDS, "b")
    T.write_load(_stats(spark, 2), loc, T.STATS_FIELDS, "b")
    assert T.read_table(spark, loc, T.STATS_FIELDS).count() == 5
    # Identical rows are kept, never deduplicated.
    T.write_load(_stats(spark, 3), loc, T.STATS_FIELDS, "c")
    assert T.read_table(spark, loc, T.STATS_FIELDS).count() == 8


def test_failed_write_leaves_table_unchanged(spark, scratch):
    loc = f"{scratch}/db/t"
    required = [T.Field("url", "string", False)] + T.STATS_FIELDS[1:]
    T.create_table(spark, loc, required)
    T.write_load(_stats(spark, 2), loc, required, "a")
    with pytest.raises(PySparkException):
        T.write_load(_stats(spark, 2, url=None), loc, required, "b")
    assert T.read_table(spark, loc, required).count() == 2


def test_registered_table_sees_new_loads(spark, scratch):
    import uuid
    name = f"wp_{uuid.uuid4().hex[:8]}.url_stats"
    loc = f"{scratch}/db/t"
    T.create_table(spark, loc, T.STATS_FIELDS)
    T.write_load(_stats(spark, 2), loc, T.STATS_FIELDS, "early")
    T.register_table(spark, name, loc, T.STATS_FIELDS)
    assert spark.table(name).count() == 2
    T.write_load(_stats(spark, 3), loc, T.STATS_FIELDS, "later", catalog_name=name)
    T.write_load(_stats(spark, 3), loc, T.STATS_FIELDS, "later", catalog_name=name)
    assert spark.sql(f"SELECT count(*) AS n FROM {name}").first().n == 5
    T.register_table(spark, name, loc, T.STATS_FIELDS)
    with pytest.raises(T.SchemaMismatchError):
        T.register_table(spark, name, f"{scratch}/db/other", T.STATS_FIELDS)


def test_names_that_reach_paths_or_sql_are_checked(spark, scratch):
    loc = f"{scratch}/db/t"
    T.create_table(spark, loc, T.STATS_FIELDS)
    for bad in ["../x", "a/b", "a b", "x'; DROP"]:
        with pytest.raises(ValueError):
            T.write_load(_stats(spark, 1), loc, T.STATS_FIELDS, bad)
    for bad in ["t", "a.b.c", "db.t; DROP", "1db.t"]:
        with pytest.raises(ValueError):
            T.register_table(spark, bad, loc, T.STATS_FIELDS)
    assert T.read_table(spark, loc, T.STATS_FIELDS).count() == 0


def test_required_null_fails_a_count(spark, sf001):
    archive = spark.read.parquet(os.path.join(sf001, "stats_archive.parquet"))
    strict = T.schema_from_sheet(_sheets(spark, sf001), "schema_strict")
    with pytest.raises(PySparkException, match="REQUIRED"):
        T.conform(archive, strict).count()


def test_load_written_again_without_rows_is_empty(spark, scratch):
    table = f"{scratch}/t"
    T.create_table(spark, table, T.STATS_FIELDS)
    T.write_load(_stats(spark, 3), table, T.STATS_FIELDS, "monday")
    T.write_load(_stats(spark, 2), table, T.STATS_FIELDS, "tuesday")
    T.write_load(_stats(spark, 3).where("num_reviews > 9"), table, T.STATS_FIELDS, "monday")
    assert T.read_table(spark, table, T.STATS_FIELDS, load_id="monday").count() == 0
    assert T.read_table(spark, table, T.STATS_FIELDS).count() == 2
