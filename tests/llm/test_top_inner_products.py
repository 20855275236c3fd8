"""The search against all products."""

import numpy as np
from pyspark.sql import functions as F

from blotter.llm.top_inner_products import nearest_embeddings, search, top_inner_products


def test_equals_all_products(spark, scratch):
    r = np.random.default_rng(1)
    vectors = [r.normal(size=6).round(1).tolist() for _ in range(250)]  # few values, so that scores tie
    vectors[3:6] = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6]
    data = f"{scratch}/embeddings-{id(vectors)}"
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(f"{data}/embeddings.parquet")
    whole = {i: np.floor(np.float32(v).astype(float) * 1024) for i, v in enumerate(vectors) if i not in (3, 4, 5)}
    expected = []
    for q in (0, 100, 200):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:10]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, nearest_embeddings(spark, data).collect())) == expected


def test_pruning_loses_nothing():
    r = np.random.default_rng(2)
    values = np.floor(r.normal(size=(20_000, 12)) * 100 * 0.5 ** np.arange(12))
    ids, columns = np.arange(len(values)), np.ascontiguousarray(values.T)
    for q in range(5):
        scores, found, _ = search(values[q], q, columns, ids, ids, columns.max(axis=1), columns.min(axis=1), 10)
        every = values @ values[q]
        expected = [i for i in np.lexsort((ids, -every)) if i != q][:10]
        assert found.tolist() == expected and scores.tolist() == every[expected].tolist()


def test_repeated_and_missing_rows(spark):
    rows = spark.createDataFrame([(100, [2]), (100, [2]), (1, [1])], "vec_id long, vector array<long>")
    found = top_inner_products(rows, F.col("vec_id") == 100).collect()
    assert sorted(map(tuple, found)) == [(100, 1, 100, 4), (100, 1, 100, 4), (100, 2, 1, 2), (100, 2, 1, 2)]
    assert top_inner_products(rows.limit(0), F.col("vec_id") == 100).count() == 0
