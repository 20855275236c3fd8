"""Exact top-k search by inner product with MaxScore.

Each dimension of a query is a term. Within a shard, a term's score cannot
exceed the query's weight times the largest value that the shard holds there.
Terms whose bounds together stay below the score to beat are non-essential: the
essential terms are scored for all vectors, and the others are probed, greatest
bound first, only for vectors that can still get into the top k. The best of
all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.tables import read_corpus_table, settle

SCALE = 1024
TOP = 10
#: Vectors in a shard and queries in a block; each pair of them is a task's group.
SHARD_ROWS = 20_000
QUERY_ROWS = 4_000
#: Vectors scored between two looks at the score to beat.
STEP = 4_000
#: Terms probed between two looks.
PROBE = 8


def best_of(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((rows[near], ids[near], -scores[near]))[:k]]


def search(query: np.ndarray, own: int, columns: np.ndarray, ids: np.ndarray, rows: np.ndarray, highest: np.ndarray, lowest: np.ndarray, k: int):
    """(scores, ids, rows) of the ``k`` best vectors for one query; ``columns`` has a row for each dimension.

    ``highest`` and ``lowest`` are the dimensions' extreme values; the vector whose row is ``own`` takes no part.
    """
    bounds = np.maximum(query * highest, query * lowest)
    order = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # most that the terms from here on can add
    top = (np.empty(0, query.dtype), np.empty(0, np.int64), np.empty(0, np.int64))
    for start in range(0, len(ids), STEP):
        stop = start + STEP
        beat = top[0][-1] if len(top[0]) == k else None
        # Terms behind the first place where the rest alone cannot beat the k-th score are non-essential.
        essential = len(order) if beat is None else max(1, int(np.argmax(rest < beat)) if (rest < beat).any() else len(order))
        terms = order[:essential]
        scores = query[terms] @ columns[terms, start:stop]
        alive = np.flatnonzero(rows[start:stop] != own)
        scores = scores[alive]
        while essential < len(order):
            near = scores + rest[essential] >= beat
            alive, scores = alive[near], scores[near]
            terms = order[essential : essential + PROBE]
            scores = scores + query[terms] @ columns[terms][:, start + alive]
            essential += PROBE
        found = [np.concatenate(pair) for pair in zip(top, (scores, ids[start + alive], rows[start + alive]))]
        best = best_of(*found, k)
        top = tuple(part[best] for part in found)
    return top


def search_shard(queries: pd.DataFrame, shard: pd.DataFrame, k: int) -> pd.DataFrame:
    """The shard's ``k`` best vectors for each query."""
    out = []
    for width, vectors in shard.groupby(shard["vector"].str.len()):
        same = queries[queries["vector"].str.len() == width]
        if not len(same) or not width:
            continue
        values, asked = np.array(vectors["vector"].tolist()), np.array(same["vector"].tolist())
        # Floating point is exact up to 2^53 and has the faster products.
        exact = float(width) * np.abs(values).max() * np.abs(asked).max() < 2.0**53
        values, asked = (x.astype(np.float64 if exact else np.int64) for x in (values, asked))
        columns, ids, rows = np.ascontiguousarray(values.T), vectors["vec_id"].to_numpy(), vectors["row_id"].to_numpy()
        highest, lowest = columns.max(axis=1), columns.min(axis=1)
        for query, query_id, own in zip(asked, same["vec_id"], same["row_id"]):
            scores, found, places = search(query, own, columns, ids, rows, highest, lowest, k)
            out.append(pd.DataFrame({"query_row": own, "query_id": query_id, "vec_id": found, "row_id": places, "score": scores.astype(np.int64)}))
    names = ["query_row", "query_id", "vec_id", "row_id", "score"]
    return pd.concat(out) if out else pd.DataFrame({name: pd.Series(dtype="int64") for name in names})


def top_inner_products(vectors: DataFrame, is_query, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the highest inner product for every query.

    ``vectors`` has vec_id and vector (an array of whole numbers); ``is_query`` is a condition on vec_id.
    Every row but the query's own is searched, and ties go to the smaller vec_id. Vectors of another
    length than the query's are not compared. A repeated vec_id is a row of its own.
    """
    table = settle(vectors.select("vec_id", "vector").withColumn("row_id", F.monotonically_increasing_id()))
    queries = table.filter(is_query)
    shards, blocks = max(1, -(-table.count() // SHARD_ROWS)), max(1, -(-queries.count() // QUERY_ROWS))
    dealt = lambda n: F.pmod(F.xxhash64("row_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("block", dealt(blocks)).withColumn("shard", every(shards))
    searched = table.withColumn("shard", dealt(shards)).withColumn("block", every(blocks))
    found = (
        asked.groupBy("shard", "block")
        .cogroup(searched.groupBy("shard", "block"))
        .applyInPandas(lambda q, s: search_shard(q, s, k), "query_row long, query_id long, vec_id long, row_id long, score long")
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data: str) -> DataFrame:
    """For every hundredth embedding its ten highest inner products over all others, in steps of 1/1024.

    Vectors that are NULL or hold NULL, infinite or undefined components take no part.
    """
    table = read_corpus_table(spark, data, "embeddings").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("e"))
    finite = F.forall("e", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.filter("vec_id IS NOT NULL AND e IS NOT NULL").filter(finite)
    whole = vectors.select("vec_id", F.transform("e", lambda x: F.floor(x * SCALE)).alias("vector"))
    return top_inner_products(whole, F.col("vec_id") % 100 == 0)
