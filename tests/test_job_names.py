"""Jobs with unusual but valid settings run beside the others."""

import os
from windowpane.sources import tables as T


def _tables(spark, data_root, scratch):
    """The input tables with job settings made up for the test."""
    source = os.path.join(data_root, "sf0.001")
    for name in ("review_log", "table_fields"):
        os.symlink(f"{source}/{name}.parquet", f"{scratch}/{name}.parquet")
    settings = spark.read.parquet(f"{source}/job_settings.parquet")
    jobs = [("dash", "P:reviews.url-stats", 60.0), ("dots", "proj.reviews.stats", 60.0), ("case", "reviews.URL_stats", 60.0),
            ("plain", "reviews.url_stats", 3600.0), ("long", "reviews.long", 1e14)]
    rows = [settings.first().asDict() | {"job_id": job, "output_table": table, "window_interval": seconds, "topic": "reviews-main"}
            for job, table, seconds in jobs]
    spark.createDataFrame(rows, settings.schema).write.parquet(f"{scratch}/job_settings.parquet")
    return scratch


def test_catalog_names_stay_distinct():
    names = ["url_stats", "url-stats", "URL_stats", "url stats", "1a", "é", "a.b"]
    found = [T.catalog_name(name) for name in names]
    assert found[0] == "url_stats" and len(set(found)) == len(names)
    assert all(T._quoted_name(f"db.{name}") for name in found)
