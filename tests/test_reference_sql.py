"""Jobs against their plain SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from changeflow.plans import documents, feed, ledger
from changeflow.plans import dimension as dim
from changeflow.plans.sql import statements

TABLES = ["change_log", "ods_log", "dim_province", "offset_ledger", "movie_docs", "user_status"]

JOBS = {
    "archive_topic_records": feed.archive_topic_records,
    "feed_offset_ranges": feed.feed_offset_ranges,
    "late_records": feed.late_records,
    "duplicate_deliveries": feed.duplicate_deliveries,
    "orphan_area_parents": dim.orphan_area_parents,
    "lookup_areas_by_name": dim.lookup_areas_by_name,
    "load_group_positions": ledger.load_group_positions,
    "consumer_lag": ledger.consumer_lag,
    "ledger_position_regressions": ledger.ledger_position_regressions,
    "index_movie_documents": documents.index_movie_documents,
    "get_movies_by_id": documents.get_movies_by_id,
    "filter_movies_by_actor": documents.filter_movies_by_actor,
    "page_movies_by_score": documents.page_movies_by_score,
}


def normal(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dict):
        return tuple(normal(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normal(v) for v in value)
    return value


def test_every_sql_file_has_a_job():
    assert set(statements()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cursor = con.execute(statements()[name])
    columns = [d[0] for d in cursor.description]
    want = Counter(tuple(normal(v) for v in row) for row in cursor.fetchall())
    df = JOBS[name](spark, data_dir)
    assert df.columns == columns
    got = Counter(tuple(normal(v) for v in row) for row in df.collect())
    assert got == want
