"""Base scores against plain counts, and the model against the base on held-out texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from blotter.llm.language_model import END, scored_documents, summed, tokens


def test_scores(spark, stored):
    pick = random.Random(4)
    follows = {w: pick.sample("abcdefghijklmnop", 3) for w in "abcdefghijklmnop"}
    texts = [None, "", "Unseen ÄB word"]
    for _ in range(400):  # each word allows three successors, which counts of single words cannot tell
        words = ["a"]
        while len(words) < 60:
            words.append(pick.choice(follows[words[-1]]))
        texts.append(" ".join(words))
    out = {r.doc_id: r for r in scored_documents(spark, stored(texts)).collect()}
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if zlib.crc32(str(i).encode()) % 10 for w in t)
    total = sum(counts.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t)
        assert out[i].base_score == pytest.approx(base)
        assert (out[i].n_tokens, out[i].n_known, out[i].train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
    unseen = [r for r in out.values() if r.held_out]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)


def test_infrequent_words_are_predicted_from_context(spark, stored):
    pick = random.Random(5)
    pairs = [f"first{i} second{i}" for i in range(2000)] * 60  # far more words than the first choice has leaves
    pick.shuffle(pairs)
    texts = [" ".join(pairs[i : i + 50]) for i in range(0, len(pairs), 50)]
    unseen = [r for r in scored_documents(spark, stored(texts)).collect() if r.held_out]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)


def test_scores_do_not_return_as_a_row_for_each_text_and_task(spark, stored):
    pick = random.Random(7)
    texts = [" ".join(f"word{pick.randrange(20_000)}" for _ in range(200)) for _ in range(400)]  # words of nearly all sections
    settings = {"spark.sql.shuffle.partitions": "24", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        scores = scored_documents(spark, stored(texts))
        assert len(scores.collect()) == len(texts)
        node = scores._jdf.queryExecution().executedPlan()
        while node.nodeName() != "MapInArrow":
            node = node.children().head()
        assert len(texts) <= node.metrics().apply("pythonNumRowsReceived").value() < 2 * len(texts)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_gradients_are_summed_by_row():
    pick = np.random.default_rng(8)
    values, rows = pick.normal(size=(3000, 5)).astype(np.float32), (pick.pareto(0.5, size=6000) % 700).astype(np.uint16)  # some rows are very frequent
    want = np.zeros((700, 5))
    np.add.at(want, rows, np.tile(values, (2, 1)))
    distinct, n, sums = summed(values, rows)
    assert dict(zip(distinct.tolist(), n.tolist())) == Counter(rows.tolist())
    assert np.allclose(sums, want[distinct], atol=1e-3)


def test_no_rows(spark, stored, documents):
    assert scored_documents(spark, stored(documents(["x"]).limit(0))).count() == 0


def test_tokens_are_words_in_lower_case():
    pick = random.Random(6)
    texts = [None, "", " \t\n", "One\vone\fTWO\x1ctwo \x00a a\x00 Ä ä", "ab ba", "x" * 3_000_000 + " y", " ".join(pick.choices(["ab", "Ba", "abba", "é"], k=600_000))]
    found, lengths = tokens(texts)
    words = [w for t in texts for w in (*(t or "").encode().lower().split(), None)]
    assert lengths.tolist() == [len((t or "").encode().split()) + 1 for t in texts]
    assert len(set(zip(words, found.tolist()))) == len(set(words)) == len(set(found.tolist()))
    assert all((w is None) == (h == END) for w, h in zip(words, found.tolist()))
