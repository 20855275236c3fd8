"""Removed bytes against a set of all windows."""

import hashlib
import random
from pathlib import Path
from urllib.parse import urlparse

from blotter.llm import repeated_passages
from blotter.llm.repeated_passages import deduplicated_passages
from blotter.llm.tables import settle


def plain(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(windows)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()))
    return out


def test_equals_all_windows(spark, stored):
    pick = random.Random(3)
    letters = lambda n: "".join(pick.choices("abcdé ", k=n))
    shared = [letters(n) for n in (49, 50, 51, 200)]
    texts = [None, "", "a" * 300, "a" * 170 + "b", "ab" * 100, "b" + "ab" * 90]
    texts += [letters(60) + pick.choice(shared) + letters(3) + pick.choice(shared) + letters(70) for _ in range(40)]
    texts += texts[6:10]
    out = {r.doc_id: tuple(r)[1:5] for r in deduplicated_passages(spark, stored(texts)).collect()}
    assert [out[i] for i in range(len(texts))] == plain(texts)


def test_odd_rows(spark, stored):
    text = "".join(map(chr, range(40, 110)))
    out = deduplicated_passages(spark, stored([(1, text), (1, text), (None, text), (2, text)])).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in out) == [("1", 0), ("1", 0), ("2", 70), ("None", 0)]


def test_passages_that_end_differently_cost_one_join_of_the_texts(spark, stored, monkeypatch):
    pick = random.Random(5)
    letters = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    shared = letters(60)
    around = lambda: letters(90) + "<" + shared + ">" + letters(90)
    plans = []
    monkeypatch.setattr(repeated_passages, "settle", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or settle(df))
    data = stored([(1, around()), (1, around()), (None, around()), (2, around()), (3, None)])
    out = sorted((str(r.doc_id), r.n_removed, r.n_spans) for r in deduplicated_passages(spark, data).collect())
    assert out == [("1", 0, 0), ("1", 0, 0), ("2", 62, 1), ("3", 0, 0), ("None", 0, 0)]
    assert sum("Join" in plan for plan in plans) == 1


def test_long_texts(spark, stored):
    pick = random.Random(6)
    long = "".join(pick.choices("abcdefgh ", k=300_000))
    texts = [long[100_000:100_400], long, long[7:150_000] + "é" + long[150_000:], long[131_000:131_200] + "b" * 500]
    out = {r.doc_id: tuple(r)[1:5] for r in deduplicated_passages(spark, stored(texts)).collect()}
    assert [out[i] for i in range(len(texts))] == plain(texts)


def test_stored_steps_are_smaller_than_the_texts(spark, stored):
    pick = random.Random(8)
    letters = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    shared = [letters(120) for _ in range(50)]
    texts = ["".join(letters(40) + pick.choice(shared) for _ in range(20)) for _ in range(1000)]
    data = stored(texts)
    deduplicated_passages(spark, stored(texts[:1])).count()
    folder = Path(urlparse(spark.sparkContext._jsc.sc().getCheckpointDir().get()).path)
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    before = size()
    assert deduplicated_passages(spark, data).filter("n_removed > 0").count() > 900
    assert size() - before < sum(map(len, texts))
