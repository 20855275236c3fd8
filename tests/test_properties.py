"""Property tests: generated inputs against plain-Python statements of the same rules."""

from __future__ import annotations

import csv
import io
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions import day_part, haversine_km, parse_income
from blotter.sources.csv_text import field_count, parse_fields

FEW = settings(max_examples=8, deadline=None)


def python_day_part(t):
    if t is None:
        return "unknown"
    if 500 <= t <= 1159:
        return "morning (05:00-11:59)"
    if 1200 <= t <= 1659:
        return "afternoon (12:00-16:59)"
    if 1700 <= t <= 2059:
        return "night (17:00-20:59)"
    if t >= 2100 or t <= 459:
        return "midnight (21:00-04:59)"
    return "unknown"


@FEW
@given(st.lists(st.one_of(st.none(), st.integers(-3000, 10000)), min_size=1, max_size=200))
def test_day_part_matches_the_rule(spark, times):
    df = spark.createDataFrame([(t,) for t in times], "t int")
    got = [r[0] for r in df.select(day_part(F.col("t"))).collect()]
    assert got == [python_day_part(t) for t in times]


coordinate = st.tuples(st.floats(-89.9, 89.9), st.floats(-179.9, 179.9))


@FEW
@given(st.lists(st.tuples(coordinate, coordinate), min_size=1, max_size=100))
def test_haversine_is_a_distance(spark, pairs):
    rows = [(a[0], a[1], b[0], b[1]) for a, b in pairs]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = df.select(
        haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("ab"),
        haversine_km(F.col("c"), F.col("d"), F.col("a"), F.col("b")).alias("ba"),
        haversine_km(F.col("a"), F.col("b"), F.col("a"), F.col("b")).alias("aa"),
    ).collect()
    for r in out:
        assert abs(r["ab"] - r["ba"]) < 1e-6
        assert r["aa"] == 0.0
        assert 0.0 <= r["ab"] <= math.pi * 6371.0 + 1e-6


@FEW
@given(st.lists(st.tuples(st.integers(0, 10**8), st.integers(0, 99), st.booleans(), st.booleans()), min_size=1, max_size=100))
def test_money_text_parses_to_whole_dollars(spark, values):
    texts = []
    for dollars, cents, with_cents, padded in values:
        text = f"${dollars:,}" + (f".{cents:02d}" if with_cents else "")
        texts.append(f"  {text} " if padded else text)
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_income(F.col("v"))).collect()]
    assert got == [d if d <= 2**31 - 1 else None for d, _, _, _ in values]


field_text = st.text(alphabet=st.sampled_from(list('ab ,"x1')), max_size=6)


@FEW
@given(st.lists(st.lists(field_text, min_size=1, max_size=28), min_size=1, max_size=50))
def test_csv_fields_round_trip(spark, records):
    lines = []
    for fields in records:
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(fields)
        lines.append(out.getvalue())
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = df.select(field_count(F.col("line")).alias("n"), parse_fields(F.col("line")).alias("f")).collect()
    for fields, row in zip(records, got):
        assert row["n"] == len(fields)
        parsed = [row["f"][f"f{i}"] for i in range(len(fields))]
        assert parsed == [v if v != "" else None for v in fields]
