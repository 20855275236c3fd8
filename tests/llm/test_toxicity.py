"""Held-out accuracy, gradients, and odd rows."""

import random

import numpy as np

from blotter.llm.toxicity import INPUTS, WINDOW, Network, toxic_documents


def test_gradients_match_differences():
    r = np.random.default_rng(1)
    x, mask = r.normal(size=(WINDOW, 3, INPUTS)), np.ones((WINDOW, 3))
    mask[5:, 1], mask[:, 2], y = 0, 0, np.array([1.0, 0.0, 1.0])
    net = Network()
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    loss = lambda: -np.mean(y * np.log(p := net.forward(x, mask)) + (1 - y) * np.log(1 - p))
    for name, g in net.gradients(x, mask, y).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        net.p[name][at] += 1e-3
        up = loss()
        net.p[name][at] -= 2e-3
        assert abs((up - loss()) / 2e-3 - g[at]) < 1e-4 + 0.01 * abs(g[at]), name
        net.p[name][at] += 1e-3


def test_finds_unseen_toxic_texts(spark, stored):
    pick = random.Random(2)
    plain = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(200)]
    texts, labels = [None, ""], [0, None]
    for i in range(600):
        words = pick.choices(plain, k=pick.choice([10, 60, 200]))
        if i % 5 == 0:  # made-up insults stand for toxic words
            for _ in range(3):
                words.insert(pick.randrange(len(words)), pick.choice(["zorgling", "quimbat", "wuxnard"]))
        texts.append(" ".join(words))
        labels.append(int(i % 5 == 0))
    data = stored(texts)
    spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int").write.parquet(f"{data}/labels.parquet")
    rows = toxic_documents(spark, data).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    held = [r for r in rows if r.held_out and labels[r.doc_id] is not None]
    assert sum(r.predicted == labels[r.doc_id] for r in held) >= 0.95 * len(held)
