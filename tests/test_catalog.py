"""The query catalog: every query documents what it returns, and every SQL file belongs to a query."""

from __future__ import annotations

import inspect
from importlib import resources

from blotter.catalog import QUERIES, check_sql


def test_every_query_says_what_it_returns():
    for name, query in QUERIES.items():
        assert (query.__doc__ or "").strip(), name
        params = list(inspect.signature(query).parameters)
        assert params[:2] == ["spark", "data"], name


def test_every_sql_file_belongs_to_a_query():
    folder = resources.files("blotter.plans").joinpath("sql")
    names = {p.name.removesuffix(".sql") for p in folder.iterdir() if p.name.endswith(".sql")}
    assert names <= set(QUERIES)
    assert all(check_sql(name) for name in names)
