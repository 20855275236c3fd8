"""Targets by water filling, and the systematic draw."""

import pytest

from blotter.llm.mixing import mix_documents, mixed_sources, source_targets


def reshared_targets(sizes: dict) -> dict:
    """Targets by repeated resharing of what full sources cannot take."""
    names = sorted([s for s in sizes if s is not None], key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        free -= full
    return target


@pytest.mark.parametrize("sizes", [{"a": 10}, {"a": 100, "b": 5, None: 40, "é": 7, "Z": 900}, {"a": 0, "b": 0}, {"a": 0, "b": 3}])
def test_targets_match_repeated_resharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(rows).collect()}
    assert found == pytest.approx(reshared_targets(sizes))


def test_taken_words_come_near_the_target(spark, stored):
    rows = [(i, "w " * (1 + i * 37 % 90), None if i % 7 == 0 else f"s{i % 4}") for i in range(2000)]
    rows += [(None, None, "s1"), (5, "", "s2"), (5, "w w", "s2")] + [(3000 + i, "hot " * 8, "s3") for i in range(900)]
    data = stored(rows)
    out = mixed_sources(spark, data).collect()
    assert len(out) == len(rows)
    assert all(r.taken <= 2 * r["size"] for r in out)
    for target, size in {(r.target, r.source_size) for r in out}:
        assert sum(r.taken for r in out if (r.target, r.source_size) == (target, size)) == pytest.approx(target, rel=0.02)
    assert sorted(map(repr, mixed_sources(spark, data).collect())) == sorted(map(repr, out))


def test_mix_repeats_rows_with_all_their_columns(spark, documents):
    rows = documents([(i, "a b c", "x") for i in range(20)]).selectExpr("*", "1 AS size", "'k' AS row")
    out = mix_documents(rows)
    assert out.columns == rows.columns
    assert out.count() == 30 and {r["size"] for r in out.collect()} == {1}
    assert mix_documents(rows.limit(0)).count() == 0
