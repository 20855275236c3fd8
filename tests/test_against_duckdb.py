"""Every query that has DuckDB SQL returns the same rows as DuckDB on the given tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from blotter.catalog import QUERIES, check_sql, checked_queries
from blotter.sources.tables import SCHEMAS


def _norm(v):
    """Values compare exactly; only NaN (unequal to itself) and time zone info are normalized."""
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    return [c[0] for c in cur.description], cur.fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", checked_queries())
def test_query_matches_duckdb(spark, test_data_root, folder_name, name):
    folder = os.path.join(test_data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    df = QUERIES[name](spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    columns, rows = _duckdb_rows(folder, check_sql(name))
    want = sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)
    assert df.columns == columns
    assert got == want


CORE_ANALYSES = [
    "busiest_months",
    "busiest_months_sql",
    "street_incidents_by_day_part",
    "descent_top_income",
    "descent_bottom_income",
    "descent_in_extreme_zips",
    "division_avg_distance",
    "division_total_distance",
]
