"""Hashes of word sequences, likeness to target texts, and the draw."""

import hashlib
import random
import re
import zlib
from collections import Counter
from math import floor, log

from blotter.llm.target_sampling import drawn_documents, sequence_hashes

WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_hashes_from_prefixes_equal_hashes_of_the_sequences():
    draw = random.Random(1)
    texts = [None, "", "Hello WORLD x", "é€ a-b_c 12", "!!", " one", " ".join("w" * draw.randint(1, 90) for _ in range(300)), "x" * 70_000 + " y"]
    n_words, hashes, owners = sequence_hashes(texts, longest=4)
    want = []
    for n in range(1, 5):
        for i, text in enumerate(texts):
            w = words(text)
            want += [(i, zlib.crc32(" ".join(w[j : j + n]).encode())) for j in range(len(w) - n + 1)]
    assert n_words.tolist() == [len(words(t)) for t in texts]
    assert list(zip(owners.tolist(), hashes.tolist())) == want


def plain_version(rows, target):
    bucket = lambda word: zlib.crc32(word.encode()) % 10_000
    corpus = Counter(bucket(w) for _, text in rows for w in words(text))
    wanted = Counter(bucket(w) for text in target for w in words(text))
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: floor(1000 * log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
    out = []
    for doc_id, text in rows:
        weight = sum(gain(bucket(w)) for w in words(text))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(words(text)), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), None])
    long_enough = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(long_enough[: len(long_enough) // 10], start=1):
        row[4] = rank
    return sorted(map(tuple, out))


def test_documents_equal_the_plain_version(spark, stored, documents):
    draw = random.Random(2)
    text = lambda n: " ".join(draw.choice(["Alpha", "beta", "gamma", "dél-ta", "7", "eta"]) for _ in range(n))
    rows = [*enumerate([None, "", "?!", "long " * 100_000, *(text(draw.randint(10, 60)) for _ in range(300))])]
    target = ["alpha beta", "beta ETA " * 30, None]
    data = stored(documents(rows).selectExpr("*", "1L AS rank", "2L AS score"))
    documents(target).write.parquet(f"{data}/benchmark.parquet")
    got = sorted(map(tuple, drawn_documents(spark, data).collect()))
    assert got == plain_version(rows, target)
    assert sum(r[4] is not None for r in got) == sum(r[1] >= 20 for r in got) // 10 > 20


def test_repeated_rows_get_ranks_of_their_own(spark, stored, documents):
    data = stored([(i % 3 or None, "word " * 30) for i in range(40)])
    documents(["word"]).write.parquet(f"{data}/benchmark.parquet")
    assert sorted(r.rank for r in drawn_documents(spark, data).collect() if r.rank) == [1, 2, 3, 4]


def test_empty_tables(spark, stored, documents):
    data = stored([])
    documents([]).write.parquet(f"{data}/benchmark.parquet")
    assert drawn_documents(spark, data).collect() == []
