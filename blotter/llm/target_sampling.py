"""Drawing the documents that look most like a target collection.

Documents and target texts are described by the hashed word sequences they hold.
A document weighs as much as its sequences are likelier in the target than in the
corpus, and Gumbel noise on top of the weights makes the highest scores a random
draw without replacement in proportion to them.

The hash of a sequence is the CRC of its bytes. Each text, its words joined by
single spaces, is read once, keeping the running CRC at every word's end. The CRC
between any two places then follows from these two prefixes: shifting the earlier
one by the bytes between, over the two-element field GF(2), cancels what came before.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.tables import packed, read_corpus_table, seeded_id, settle

#: Words in the longest sequence, and buckets that sequences are hashed to.
LONGEST = 1
BUCKETS = 10_000
#: Shorter documents, in words, are never drawn.
LEAST_WORDS = 20
#: Percent of the other documents to draw.
PERCENT = 10
SEED = 2024
#: Bytes of text hashed at a time, or one text if that is longer.
AT_ONCE = 1 << 22

#: Everything but digits, letters and non-ASCII characters separates words; A-Z become lower case.
_NORMAL = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


@cache
def _shifts() -> np.ndarray:
    """[k, i, b]: what byte ``i`` of a CRC, if it is ``b``, turns into after 2**k more zero bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
    one = np.arange(256, dtype=np.uint32) << np.uint32(8) * np.arange(4, dtype=np.uint32)[:, None]
    tables = [(one >> 8) ^ step[one & 0xFF]]
    for _ in range(31):
        tables.append(_apply(tables[-1], tables[-1]))
    return np.stack(tables)


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 0xFF] ^ table[1][crc >> 8 & 0xFF] ^ table[2][crc >> 16 & 0xFF] ^ table[3][crc >> 24]


def shifted(crc: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The part that a prefix with this CRC has in the CRC of a text ``size`` bytes longer."""
    for k in range(int(size.max(initial=0)).bit_length()):
        longer = np.flatnonzero(size >> k & 1)
        crc[longer] = _apply(_shifts()[k], crc[longer])
    return crc


def sequence_hashes(texts: list[str | None], longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words in each text, and the CRC of each sequence of 1 to ``longest`` words with the index of its text."""
    words = [(text or "").encode().translate(_NORMAL).split() for text in texts]
    n_words = np.array([len(w) for w in words], np.int64)
    grow = lambda crc, word: crc32(word, crc32(b" ", crc))
    ends = np.array([crc for w in words if w for crc in accumulate(w[1:], grow, initial=crc32(w[0]))], np.uint32)
    sizes = np.array([len(word) for w in words for word in w], np.int64)
    text = np.repeat(np.arange(len(texts)), n_words)
    # The CRC at a word's start: that at the end before it, after one more space.
    space = ~np.roll(ends, 1)
    starts = ~((space >> 8) ^ _apply(_shifts()[0], (space ^ 0x20) & 0xFF))
    first = np.flatnonzero(np.diff(text, prepend=-1))
    starts[first] = 0
    places = np.cumsum(sizes + 1)
    hashes, owners = [], []
    for n in range(1, longest + 1):
        last = np.arange(n - 1, len(ends))
        last = last[text[last] == text[last - n + 1]]
        begin = last - n + 1
        hashes.append(ends[last] ^ shifted(starts[begin], places[last] - places[begin] + sizes[begin]))
        owners.append(text[last])
    return n_words, np.concatenate(hashes), np.concatenate(owners)


def _in_parts(texts: pa.Array) -> Iterator[list[str | None]]:
    part, size = [], 0
    for text in texts:
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size >= AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many word sequences of the column ``text`` fall into each bucket; each task sends one row a bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _in_parts(batch["text"]):
                total += np.bincount(sequence_hashes(part, longest)[1] % buckets, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down; counts are smoothed by 1."""
    more_corpus, more_target = (float(counts.sum() + len(counts)) for counts in (corpus, target))
    return np.array([floor(1000 * log((t + 1) * more_corpus / ((s + 1) * more_target))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def target_weight(text: Column, gains: np.ndarray, longest: int = LONGEST) -> Column:
    """(n_words, n_features, weight) of a text: its words, its word sequences, and the sum of their gains."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        columns = [[], [], []]
        for part in _in_parts(texts):
            n_words, hashes, owners = sequence_hashes(part, longest)
            columns[0].append(n_words)
            columns[1].append(np.bincount(owners, minlength=len(part)))
            # Sums stay far below 2**53, where doubles hold whole numbers exactly.
            columns[2].append(np.bincount(owners, gains[hashes % len(gains)], minlength=len(part)).astype(np.int64))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c or [np.zeros(0, np.int64)])) for c in columns], ["n_words", "n_features", "weight"])

    return weigh(text)


def noise(key: Column) -> Column:
    """Gumbel noise in thousandths, from the first 32 bits of the key's SHA-256, rounded down."""
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def rank_highest(scored: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``scored`` (row, eligible, doc_id, score) with ``rank`` for the highest ``percent`` of the eligible rows, else NULL.

    Ties go to the smaller doc_id. Rows are sorted over all tasks; a row's rank is its place within its
    task after the rows of the tasks before, so that no task sees all rows.
    """
    scored = settle(scored)
    ordered = scored.orderBy(F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")).withColumn("place", F.monotonically_increasing_id())
    placed = settle(ordered.withColumn("task", F.shiftright("place", 33)))
    tasks = placed.groupBy("task").agg(F.count("*").alias("n"), F.count_if("eligible").alias("eligible"))
    everything = Window.partitionBy(F.lit(0))
    before = tasks.select(
        "task",
        (F.sum("n").over(everything.orderBy("task")) - F.col("n")).alias("before"),
        F.floor(F.sum("eligible").over(everything) * percent / 100).alias("drawn"),
    )
    # One row for each task of the sort, however many rows there are.
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(F.broadcast(before), "task").select("row", "score", F.when(F.col("eligible") & (rank <= F.col("drawn")), rank).alias("rank"))


def score_documents(documents: DataFrame, target: DataFrame, seed: int = SEED) -> DataFrame:
    """(row, doc_id, n_words, n_features, weight, score) of every document; ``row`` holds its columns.

    ``target`` has the texts to come close to. NULL texts have no words.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    weighed = documents.select(packed(documents.drop("text")).alias("row"), "doc_id", target_weight(F.col("text").cast("string"), gains).alias("w"))
    score = F.col("w.weight") + noise(seeded_id(seed))
    return weighed.select("row", "doc_id", "w.*", score.alias("score"))


def drawn_documents(spark: SparkSession, data: str) -> DataFrame:
    """Every document's likeness to the ``benchmark`` texts, and its ``rank`` among the tenth that is drawn (else NULL).

    Only documents of at least 20 words can be drawn. NULL texts have no features; repeated rows each get a
    rank of their own.
    """
    documents = read_corpus_table(spark, data, "documents").select("doc_id", "text")
    scored = score_documents(documents, read_corpus_table(spark, data, "benchmark"))
    rows = scored.select(F.struct("doc_id", "n_features", "weight").alias("row"), (F.col("n_words") >= LEAST_WORDS).alias("eligible"), "doc_id", "score")
    return rank_highest(rows).select("row.*", "score", "rank")
