"""Near-duplicate documents by SetSketch registers.

A document is the set of its five-word shingles. Its sketch holds, for each of a
number of hash functions, the smallest exponentially distributed value over the
set, truncated to a power of a base: such registers merge by maximum, and two
sets agree in a register with about the probability of their Jaccard similarity.

1. Documents with equal sets form a class; only one per class goes on.
2. Bands of registers deal the classes into buckets. Every class is compared with
   the first of its bucket, which is linear in the size of a bucket: by registers,
   and if these make it likely, by text.
3. Classes outside the largest component of their bucket ask the others in it: the
   similarity is estimated from the registers by maximum likelihood, and each sends
   on its most similar likely partner in another component, at first from its largest
   bucket only. Components that links connect merge before the next round, in which
   each class may send more partners, until none is left out. In these rounds a
   sample of the smallest shingle hashes, which holds all of a usual text, turns
   away the many pairs that only seem likely, as texts around a common passage do. So the pairs grow with the classes, not with the squares
   of their groups.
4. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.tables import packed, read_corpus_table, settle

SHINGLE = 5
#: Links need this similarity, in percent.
PERCENT = 75
#: At the threshold, a pair shares no band with a probability of 2 in a million.
BANDS, ROWS = 48, 5
#: Base and rate of the registers, which take 16 bits.
BASE, RATE = 1.001, 20.0
#: Pairs estimated below this similarity are not confirmed: over five standard errors below the threshold.
LIKELY = 0.58
#: Classes of one bucket compared with each other at a time.
BLOCK = 1024
#: Smallest shingle hashes kept to look at likely pairs more closely.
SMALLEST = 512
#: How many times more partners a class may send in each round than in the one before.
MORE = 256
#: Parts that the pairs of one class are split into when its text is moved to them.
PARTS = 64
CACHED_WORDS = 500_000
#: Bits for each key of a table of marks, at most 8 MB of them in all, and bits in one of its rows.
BITS, MOST_BITS, ROW_BITS = 16, 1 << 26, 1 << 15

_seeds = np.random.default_rng(7).integers(1, 2**63, size=(2, BANDS * ROWS), dtype=np.uint64)
_multipliers, _masks = _seeds[0] | np.uint64(1), _seeds[1]


class WordHashes(dict):
    """64-bit hashes of words, each computed once while it is kept."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_words = WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of a text; a shorter text is one shingle, no words give none."""
    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII characters only
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(_words.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE, len(words))
    out = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        out = (out ^ hashes[k : len(out) + k]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The SetSketch of a set of 64-bit hashes."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), 128):  # a part stays in the processor's cache
        part = hashes[start : start + 128, None] ^ _masks
        part *= _multipliers
        np.minimum(least, part.min(axis=0), out=least)
    smallest = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(np.maximum(smallest, 1e-300)) / np.log(BASE)), 0, 65535).astype(np.uint16)


def likely_pairs(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, least: float = LIKELY) -> np.ndarray:
    """Whether the joint likelihood of two sketches peaks at a similarity of ``least`` or more, row by row.

    The likelihood has one peak, so its slope at ``least`` tells on which side the peak lies.
    """
    higher, lower = (left > right).sum(axis=1), (left < right).sum(axis=1)
    same = left.shape[1] - higher - lower
    u = n_left / (n_left + n_right)
    v = 1 - u

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        p = [-np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE) for x in (u - v * similarity, v - u * similarity)]
        return higher * np.log(p[0]) + lower * np.log(p[1]) + same * np.log(np.maximum(1 - p[0] - p[1], 1e-12))

    possible = np.minimum(u / v, v / u) >= least  # similarity cannot exceed the ratio of the sizes
    return possible & (log_likelihood(np.full(len(u), least + 1e-4)) >= log_likelihood(np.full(len(u), least)))


def sketched(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_1, set_2, sketch) of every row.

    ``set_1`` and ``set_2`` together identify the shingle set; ``text_key`` tells texts under one doc_id apart.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for text in batch["text"].to_pylist():
                found = shingles(text)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                sketches.append(registers(found).tobytes() if len(found) else None)
            keys = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
            columns = [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(keys[:, 0].copy()), pa.array(keys[:, 1].copy()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "n_shingles", "set_1", "set_2", "sketch"])

    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(sketch, "doc_id long, text_key long, n_shingles long, set_1 long, set_2 long, sketch binary")


def without_unlikely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The (a, b) of ``pairs`` that their registers make likely, so that the texts of the others are not moved."""

    def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[c]), dtype=np.uint16).reshape(len(batch), -1) for c in ("sketch_a", "sketch_b"))
            sizes = [batch[c].to_numpy(dtype=np.float64) for c in ("n_a", "n_b")]
            yield batch.loc[likely_pairs(left, right, *sizes), ["a", "b"]]

    for end in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("id").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("sketch").alias(f"sketch_{end}")), end)
    return pairs.mapInPandas(estimate, "a long, b long")


def marked(rows: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` with ``perhaps``: False where ``keys`` has no such ``key``, True where it has, and for a few others.

    The keys set bits by their hash in a small table that every task gets, so the rows need not move. With very
    many keys more rows are marked than needed.
    """
    parts = min(MOST_BITS, BITS * keys.count()) // ROW_BITS + 1
    place = F.pmod(F.xxhash64(*key), F.lit(parts * ROW_BITS))
    part, bit = F.floor(place / ROW_BITS).alias("part"), (place % ROW_BITS).alias("bit")
    bits = keys.select(part, bit).repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    found = rows.select("*", part, bit).join(F.broadcast(bits), "part", "left")
    byte = "CAST(conv(hex(substring(bits, CAST(bit DIV 8 AS INT) + 1, 1)), 16, 10) AS INT)"
    perhaps = F.expr(f"coalesce(shiftright({byte}, CAST(bit % 8 AS INT)) % 2 = 1, false)")
    return found.withColumn("perhaps", perhaps).drop("part", "bit", "bits")


def with_texts(wanted: DataFrame, documents: DataFrame) -> DataFrame:
    """``wanted``, whose rows name texts by doc_id and text_key, with ``text`` in place of these; other texts are not moved."""
    key = ["doc_id", "text_key"]
    wanted = settle(wanted)
    rows = marked(documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text"), wanted, key).filter("perhaps")
    return rows.groupBy(*key).agg(F.min("text").alias("text")).join(wanted, key).drop(*key)


def smallest_hashes(texts: DataFrame) -> DataFrame:
    """(id, smallest): the ``SMALLEST`` smallest distinct shingle hashes of each text, in order, by their upper 32 bits."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = [np.unique((shingles(text) >> np.uint64(32)).astype(np.uint32))[:SMALLEST].tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(least, pa.binary())], names=["id", "smallest"])

    return texts.mapInArrow(take, "id long, smallest binary")


def still_likely(mine: np.ndarray, theirs: list[np.ndarray]) -> np.ndarray:
    """Which of ``theirs`` can be similar enough to ``mine``, all of them smallest hashes.

    Below the greatest hash of a full sample nothing is missing, so there the shares of common hashes are
    those of the sets, up to a sampling error of which five times are allowed.
    """
    reach = lambda sample: sample[-1] if len(sample) == SMALLEST else np.uint32(0xFFFFFFFF)
    starts = np.cumsum([0, *map(len, theirs[:-1])])
    hashes = np.concatenate(theirs)
    found = mine[np.minimum(np.searchsorted(mine, hashes), len(mine) - 1)] == hashes
    common = np.add.reduceat(found, starts, dtype=np.int64)
    either = np.searchsorted(mine, np.array([reach(t) for t in theirs]), "right") + np.add.reduceat(hashes <= reach(mine), starts, dtype=np.int64) - common
    sampled = np.array([len(t) == SMALLEST for t in theirs]) | (len(mine) == SMALLEST)
    similarity = PERCENT / 100
    return common + 1 >= either * (similarity - sampled * 5 * np.sqrt(similarity * (1 - similarity) / np.maximum(either, 1)))


def confirmed(pairs: DataFrame, classes: DataFrame, documents: DataFrame) -> DataFrame:
    """The (a, b) of ``pairs`` whose full shingle sets are similar enough; only texts of paired classes are moved."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None
        for batch in batches:
            keep = []
            for b, text in zip(batch["b"].to_pylist(), batch["text"]):
                found = shingles(text.as_py())
                if b is None:  # the text of class a, before those of its partners
                    first = found
                    keep.append(False)
                else:
                    common = len(np.intersect1d(first, found, assume_unique=True))
                    keep.append(100 * common >= PERCENT * (len(first) + len(found) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # The first class of a large bucket has very many partners, so they meet its text in parts.
    part = F.pmod(F.xxhash64("b"), F.lit(PARTS)).alias("part")
    ends = F.array(
        F.struct(F.col("a").alias("id"), "a", part, F.lit(None).cast("long").alias("b")),
        F.struct(F.col("b").alias("id"), "a", part, "b"),
    )
    sent = pairs.select(F.explode(ends).alias("end")).select("end.*").distinct()
    texts = with_texts(sent.join(classes.select("id", "doc_id", "text_key"), "id").drop("id"), documents)
    met = texts.repartition("a", "part").sortWithinPartitions("a", "part", F.asc_nulls_first("b"))
    return met.select("a", "b", "text").mapInArrow(check, "a long, b long")


def best_partners(members: DataFrame, classes: DataFrame, documents: DataFrame, most: int, everywhere: bool = True) -> DataFrame:
    """(id, a, b, left_out, rank): for each class ``id`` its ``most`` likeliest partners, and one more, in other components of its buckets.

    ``members`` is (bucket, id, component). The largest component of a bucket only answers, so a bucket
    that is all but connected costs no more than its size. Unless ``everywhere``, a class asks in the
    largest of its buckets alone, by the registers alone. ``left_out`` tells whether the class has more partners than it could send.
    """
    parts = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("bucket").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main")).filter("n > main.n")
    placed = members.join(mixed.select("bucket", "n", F.col("main.component").alias("main")), "bucket")
    outside = placed.filter("component <> main")
    if not everywhere:
        largest = outside.groupBy("id").agg(F.max(F.struct("n", "bucket")).alias("largest")).select("id", "largest.bucket")
        outside = outside.join(largest, ["id", "bucket"])
    asking_here = settle(outside.groupBy("bucket").agg(F.count("*").alias("n_asking"), F.max("n").alias("size")))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    among = lambda n: F.pmod(F.xxhash64("id"), blocks(n)).cast("int")
    columns = ["bucket", "id", "component", (F.col("component") == F.col("main")).alias("main")]
    asking = outside.join(asking_here, "bucket").select(*columns, F.lit(True).alias("asks"), among("n_asking").alias("i"), each("size").alias("j"))
    answering = placed.join(asking_here, "bucket").select(*columns, F.lit(False).alias("asks"), each("n_asking").alias("i"), among("size").alias("j"))
    # Small buckets share groups, each about as large as a block of a large one.
    shared = max(1, (asking_here.agg(F.sum("size")).first()[0] or 0) // BLOCK)
    group = F.when(F.col("size") > BLOCK, F.xxhash64("bucket", "i", "j")).otherwise(F.pmod("bucket", F.lit(shared)))
    dealt = asking.unionByName(answering).join(asking_here.select("bucket", "size"), "bucket").withColumn("group", group)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bucket", "i", "j", "n_shingles"])
        block = rows[["bucket", "i", "j"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]).any(axis=1)])
        ids, components, main, asks = (rows[c].to_numpy() for c in ("id", "component", "main", "asks"))
        sizes = rows["n_shingles"].to_numpy(dtype=np.float64)
        sketches = np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint16).reshape(len(rows), -1)
        smallest = [np.frombuffer(s, dtype=np.uint32) for s in rows["smallest"]] if everywhere else []
        found = []
        for start, end in zip(starts, np.r_[starts[1:], len(rows)]):
            others = start + np.flatnonzero(~asks[start:end])
            theirs = sketches[others]
            for row in start + np.flatnonzero(asks[start:end]):
                # No set is similar enough to one of a very different size.
                low, high = np.searchsorted(sizes[others], [sizes[row] * PERCENT / 100 - 1, sizes[row] * 100 / PERCENT + 1])
                near, same = others[low:high], np.count_nonzero(theirs[low:high] == sketches[row], axis=1)
                # Of two classes that both ask, the one with the greater id compares them.
                new = (same >= LIKELY * sketches.shape[1]) & (components[near] != components[row])
                new &= main[near] | (ids[near] < ids[row]) | (not everywhere)
                near, same = near[new], same[new]
                if len(near):
                    likely = likely_pairs(sketches[row][None, :], sketches[near], np.full(len(near), sizes[row]), sizes[near])
                    near, same = near[likely], same[likely]
                if everywhere and len(near):
                    likely = still_likely(smallest[row], [smallest[i] for i in near])
                    near, same = near[likely], same[likely]
                if len(near):
                    best = np.argsort(-same, kind="stable")[:most]
                    found += [(ids[row], ids[near[i]], same[i], len(near) > most) for i in best]
        return pd.DataFrame(found, columns=["id", "partner", "same", "left_out"])

    looks = classes.select("id", "n_shingles", "sketch")
    if everywhere:
        asked = classes.select("id", "doc_id", "text_key").join(dealt.select("id").distinct(), "id")
        looks = looks.join(settle(smallest_hashes(with_texts(asked, documents))), "id")
    sent = dealt.join(looks, "id").groupBy("group").applyInPandas(compare, "id long, partner long, same long, left_out boolean")
    partners = sent.groupBy("id", "partner").agg(F.max("same").alias("same"), F.max("left_out").alias("left_out"))
    best_first = Window.partitionBy("id").orderBy(F.desc("same"), "partner")
    ranked = partners.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= most + 1)
    # One more than a class may send shows that it has more.
    return ranked.select(
        "id", F.least("id", "partner").alias("a"), F.greatest("id", "partner").alias("b"), (F.col("left_out") | (F.col("rank") > most)).alias("left_out"), "rank"
    )


#: Columns that tell shingle sets apart.
SAME_SET = ["n_shingles", "set_1", "set_2"]


def linked_classes(documents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sketched rows, their classes of equal shingle sets, and (id, component) of the classes that have links.

    A class has an id and the doc_id and text_key of its first row. Rows without words or doc_id have none.
    """
    table = settle(sketched(documents))
    filled = table.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first = F.min(F.struct("doc_id", "text_key")).alias("first")
    classes = filled.groupBy(*SAME_SET).agg(first, F.first("sketch").alias("sketch")).select(*SAME_SET, "first.*", "sketch")
    classes = settle(classes.withColumn("id", F.monotonically_increasing_id()))

    band = F.expr(f"transform(sequence(0, {BANDS - 1}), k -> xxhash64(k, substring(sketch, k * {2 * ROWS} + 1, {2 * ROWS})))")
    banded = classes.select("id", F.explode(band).alias("bucket"))
    firsts = banded.groupBy("bucket").agg(F.min("id").alias("a"), F.count("*").alias("n")).filter("n > 1")
    members = settle(banded.join(firsts, "bucket").select("bucket", "id", "a"))
    pairs = settle(members.filter("a < id").select("a", F.col("id").alias("b")).distinct())
    found = connected_components(confirmed(without_unlikely(pairs, classes), classes, documents))
    most, everywhere, left_out = 1, False, True
    while left_out:
        labelled = settle(members.join(found, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component")))
        partners = settle(best_partners(labelled, classes, documents, most, everywhere))
        left_out = not everywhere or partners.agg(F.max("left_out")).first()[0]
        if everywhere and left_out:  # all pairs of the other buckets have been sent
            unfinished = members.join(partners.filter("left_out").select("id").distinct(), "id").select("bucket").distinct()
            members = settle(members.join(unfinished, "bucket"))
        fresh = settle(partners.filter(F.col("rank") <= most).select("a", "b").distinct().join(pairs, ["a", "b"], "left_anti"))
        # The components found so far stand for their links.
        found = connected_components(found.toDF("a", "b").unionByName(confirmed(fresh, classes, documents)))
        pairs, most, everywhere = pairs.unionByName(fresh), most * MORE, True
    return table, classes, found


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents``.

    ``component_id`` is the smallest doc_id that a chain of links reaches. A
    document without words is linked with nothing; a NULL doc_id stands alone
    and gets a NULL component. Rows that repeat a doc_id are one node.
    """
    table, classes, found = linked_classes(documents)
    filled = table.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    placed = settle(filled.select("doc_id", *SAME_SET).join(classes.select(*SAME_SET, "id"), SAME_SET).select("doc_id", "id"))

    # A repeated doc_id ties the classes of its rows together.
    ties = placed.withColumn("b", F.min("id").over(Window.partitionBy("doc_id"))).filter("id > b").select(F.col("id").alias("a"), "b")
    tied = connected_components(found.toDF("a", "b").unionByName(ties))
    labelled = settle(classes.select("id", "doc_id").join(tied, "id", "left").select("id", "doc_id", F.coalesce("component", "id").alias("component")))
    firsts = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = placed.join(labelled.select("id", "component").join(firsts, "component"), "id").groupBy("doc_id").agg(F.first("component_id").alias("component_id"))
    return table.join(groups, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first_of_groups(documents: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, with unchanged columns.

    That with the smallest doc_id stays, and of rows that repeat it the first by text. Each row goes by its
    own text, whatever other rows share its doc_id. Rows without words or doc_id all stay.
    """
    table, classes, found = linked_classes(documents)
    key = ["doc_id", "text_key"]
    groups = classes.join(found, "id", "left").groupBy(F.coalesce("component", "id").alias("component"))
    firsts = groups.agg(F.min(F.struct(*key)).alias("first")).select("first.*")
    texts = settle(
        table.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*key)
        .agg(F.count("*").alias("n"))
        .join(firsts.withColumn("stays", F.lit(True)), key, "left")
    )
    rows = documents.select(packed(documents).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"))
    changed = texts.filter("stays IS NULL OR n > 1").select(*key)
    rows = marked(rows, changed, key)
    untouched, rows = rows.filter("NOT perhaps").select("row"), rows.filter("perhaps")
    once = untouched.unionByName(rows.join(changed, key, "left_anti").select("row"))
    repeated = rows.join(texts.filter("stays AND n > 1").select(*key), key).groupBy(*key).agg(F.first("row").alias("row")).select("row")
    return once.unionByName(repeated).select("row.*")


def grouped_documents(spark: SparkSession, data: str) -> DataFrame:
    """Every document's near-duplicate group: Jaccard similarity of 0.75 or more over five-word shingles.

    ``n_shingles`` is the size of the document's set, ``component_id`` the smallest doc_id of its group,
    and ``kept`` marks that document. A text without words is a group of its own.
    """
    groups = near_duplicate_groups(read_corpus_table(spark, data, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
