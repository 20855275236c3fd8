"""The permutation, and where documents end up."""

import zlib

import numpy as np
import pytest

from blotter.llm.shards import permute, sharded_documents


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_a_bijection_with_an_inverse(total):
    numbers = np.arange(total)
    placed = permute(numbers, total, seed=7)
    assert sorted(placed) == list(range(total))
    assert (permute(placed, total, seed=7, inverse=True) == numbers).all()


def test_permutation_spreads_neighbours():
    placed = permute(np.arange(10_000), 10_000)
    assert abs(np.corrcoef(np.arange(10_000), placed)[0, 1]) < 0.05
    assert (permute(np.arange(10_000), 10_000, seed=1) != placed).mean() > 0.99


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark, stored):
    texts = [None, "", "ünï", "x" * 50_000] + ["same"] * 40 + [f"text {i}" for i in range(57)]
    rows = [(None if i % 10 == 0 else i % 60, t) for i, t in enumerate(texts)]  # NULL and repeated ids
    data = stored(rows)
    out = sharded_documents(spark, data).collect()
    assert len(out) == len(rows)
    assert sorted((r.size, r.text_crc32) for r in out) == sorted(
        (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for t in texts
    )
    slots = {s: sorted(r.slot for r in out if r.shard == s) for s in range(8)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted(map(tuple, sharded_documents(spark, data).collect()), key=repr) == sorted(map(tuple, out), key=repr)


def test_empty_table(spark, stored):
    assert sharded_documents(spark, stored([])).collect() == []
