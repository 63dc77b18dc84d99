"""Helpers for checking job results against reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

TABLES = ("review_log", "message_files", "stats_archive", "table_fields", "job_settings",
          "window_archive", "pull_responses", "withdrawals")


def duckdb_views(tables_dir: str):
    """A DuckDB connection with each input table registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(value, digits: int):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def normal_rows(rows, digits: int = 12) -> list[tuple]:
    """Rows as comparable tuples, sorted, so that equal multisets compare equal."""
    out = [tuple(_normal(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def compare(spark_df, con, sql: str) -> tuple[list[str], list[str], list[tuple], list[tuple]]:
    """Column names and normalised rows of a Spark result and a SQL result."""
    rel = con.sql(sql)
    return (spark_df.columns, list(rel.columns),
            normal_rows(spark_df.collect()), normal_rows(rel.fetchall()))
