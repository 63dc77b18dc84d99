"""Each batch job against its reference SQL, run by DuckDB on the same tables."""

import pytest

from windowpane.plans import reference_sql as SQL
from windowpane.plans import runs
from windowpane.testing import duckdb_views


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_file_statistics_match_reference_sql(spark, data_root, tables):
    import os

    from windowpane.testing import normal_rows
    tables_dir = os.path.join(data_root, tables)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {tables} tables")
    rows = runs.file_review_stats(spark, tables_dir).collect()
    want = duckdb_views(tables_dir).sql(SQL.FILE_WINDOW_COUNTS_SQL).fetchall()
    assert normal_rows([(r.url, r.num_reviews, r.score) for r in rows]) == normal_rows(want)
    assert all(r.first_date <= r.last_date for r in rows)
