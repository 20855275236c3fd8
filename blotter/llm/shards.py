"""Reproducible shuffling into shards with a Feistel permutation.

Rows get global numbers from 0 without a total sort: they are dealt into
buckets by a hash of their key, numbered within each bucket and shifted by the
sizes of the buckets before it. A keyed Feistel network over the smallest even
number of bits that holds all numbers permutes them; numbers that land outside
the table walk on through the network until they land inside (cycle walking).
The place of every row is therefore computable from its number, and the row
number at any place from the inverse network, without storing the shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.tables import packed, read_corpus_table, settle, text_or_empty

ROUNDS = 6


def _mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers, total: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """Each number of 0..total-1 at its place in the permutation that ``seed`` picks, or back."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = _mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ np.uint64(seed))
    out = np.array(numbers, dtype=np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ (_mix(left + key) & mask), left
            else:
                left, right = right, left ^ (_mix(right + key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def number_rows(rows: DataFrame, key: Column, buckets: int = 4096) -> DataFrame:
    """``rows`` as (row, number, total): gapless numbers from 0 that depend on the keys alone.

    ``key`` is a 64-bit hash that tells rows apart; rows with equal keys take
    neighbouring numbers in either order. The table of bucket sizes has at most
    ``buckets`` rows, which bounds the broadcast.
    """
    keyed = rows.select(packed(rows).alias("row"), key.alias("key")).withColumn("bucket", F.pmod("key", F.lit(buckets)))
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("n"))
    everything = Window.orderBy("bucket")
    before = sizes.select(
        "bucket",
        (F.sum("n").over(everything) - F.col("n")).alias("before"),
        F.sum("n").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    )
    within = F.row_number().over(Window.partitionBy("bucket").orderBy("key"))
    return (
        keyed.withColumn("within", within)
        .join(F.broadcast(before), "bucket")
        .select("row", (F.col("before") + F.col("within") - 1).alias("number"), "total")
    )


def shuffle_into_shards(rows: DataFrame, key: Column, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: shard sizes differ by one at most, slots are gapless from 0.

    Input columns named ``shard`` or ``slot`` are replaced. The row number at a
    place is ``permute([slot * shards + shard], total, seed, inverse=True)``.
    """

    @F.pandas_udf("long")
    def place(number: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series(permute(number, int(total.iloc[0]), seed) if len(number) else number)

    kept = [F.col(f"row.`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    return (
        number_rows(rows, key)
        .withColumn("place", place("number", "total"))
        .select(*kept, (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot"))
    )


def sharded_documents(spark: SparkSession, data: str) -> DataFrame:
    """Every document's place in a reproducible shuffle over 8 shards of equal row counts.

    ``size`` is the text's UTF-8 bytes plus 1 and ``text_crc32`` its checksum; a
    NULL text counts as empty. Repeated rows each get a place of their own.
    """
    text = text_or_empty().cast("binary")
    rows = read_corpus_table(spark, data, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    placed = shuffle_into_shards(settle(rows), F.xxhash64("doc_id", "size", "text_crc32"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
