"""Row order of queries whose result is ordered (value comparisons elsewhere ignore order)."""

from __future__ import annotations

import os

import duckdb
import pytest

from blotter.catalog import QUERIES
from blotter.sources.tables import SCHEMAS


def _duckdb_rows(folder, sql):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", ["descent_top_income", "descent_bottom_income"])
def test_descent_totals_largest_first(spark, sf001, name):
    totals = [r["Total_Victims"] for r in QUERIES[name](spark, sf001).collect()]
    assert totals == sorted(totals, reverse=True)


def test_busiest_month_counts_never_rise_with_rank(spark, sf001):
    rows = QUERIES["busiest_months"](spark, sf001).collect()
    by_year = {}
    for r in rows:
        by_year.setdefault(r["CRIME_YEAR"], []).append((r["counter"], r["count"]))
    for ranks in by_year.values():
        counts = [c for _, c in sorted(ranks)]
        assert counts == sorted(counts, reverse=True)
        assert [k for k, _ in sorted(ranks)] == list(range(1, len(ranks) + 1))


def test_top_locations_ranked(spark, sf001):
    rows = QUERIES["top_locations"](spark, sf001).collect()
    ordered = sorted(rows, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, len(rows) + 1))
    keys = [(-r["reports"], r["location"].encode()) for r in ordered]
    assert keys == sorted(keys)
