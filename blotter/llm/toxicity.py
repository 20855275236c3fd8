"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Every word enters as a few numbers: how much more often the word itself, and the
character 4-grams in it, occur in toxic than in other labelled texts, and its
length. Two gated recurrent passes read a window of words, attention weighs
their states, and a logistic unit scores the window. All overlapping windows of
a text are scored, and the text has the score of its worst one.

The network is fitted on a sample of labelled texts whose size is bounded by
``LABELLED``; scoring covers all texts in full.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import read_corpus_table, text_or_empty

#: Labelled texts used for fitting, at most.
LABELLED = 2000
WINDOW, STRIDE = 48, 24
STATES, INPUTS = 8, 5
GRAM_BUCKETS = 1 << 14
#: Occurrences of an average text that shrink the odds of rare words and grams.
PRIOR = 4.0
EPOCHS, BATCH, RATE = 12, 128, 0.01
CACHED_WORDS = 500_000
MARKS = b".,;:!?\"'()#$%&*|<>[]"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text without punctuation around them."""
    return [word.strip(MARKS) for word in (text or "").lower().encode().split()]


@lru_cache(maxsize=CACHED_WORDS)
def grams_of(word: bytes) -> list[int]:
    """Buckets of the character 4-grams of a word with its borders."""
    bordered = b"^" + word + b"$"
    return [zlib.crc32(bordered[i : i + 4]) % GRAM_BUCKETS for i in range(max(1, len(bordered) - 3))]


class WordInputs:
    """The network's inputs for words, from the counts of texts (toxic, all) that hold them."""

    def __init__(self, words: dict[bytes, tuple[int, int]], grams: np.ndarray, share: float):
        self.words, self.grams, self.share = words, grams, share

    def odds(self, toxic, every):
        p = (toxic + PRIOR * self.share) / (every + PRIOR)
        return np.log(p / (1 - p)) - np.log(self.share / (1 - self.share))

    def of(self, words: list[bytes], own: int | None = None) -> np.ndarray:
        """Inputs for each of ``words``; ``own`` is the label of a text to leave out of the counts."""
        if not words:
            return np.zeros((0, INPUTS), np.float32)
        less = np.array([own or 0, own is not None], dtype=float)
        counts = np.maximum(np.array([self.words.get(word, (0, 0)) for word in words]) - less, 0)
        grams = [grams_of(word) for word in words]
        sizes = np.array([len(g) for g in grams])
        starts = np.cumsum(sizes) - sizes
        held = np.maximum(self.grams[np.concatenate(grams)] - less, 0)
        character = self.odds(held[:, 0], held[:, 1])
        lengths = np.minimum([len(word) for word in words], 20) / 10
        mean, most = np.add.reduceat(character, starts) / sizes, np.maximum.reduceat(character, starts)
        return np.stack([self.odds(counts[:, 0], counts[:, 1]), mean, most, lengths, counts[:, 1] > 0], axis=1).astype(np.float32)


class Network:
    """Two gated recurrent passes, attention pooling and a logistic unit, with Adam updates."""

    def __init__(self, seed: int = 5):
        r = np.random.default_rng(seed)
        n = STATES
        self.p = {}
        for side in "fb":
            self.p |= {f"W{side}": r.normal(0, 0.3, (INPUTS, 3 * n)), f"U{side}": r.normal(0, 0.2, (n, 3 * n)), f"c{side}": np.zeros(3 * n)}
        self.p |= {"a": r.normal(0, 0.3, 2 * n), "o": r.normal(0, 0.3, 2 * n), "d": np.zeros(1)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self.steps = 0

    def read(self, x: np.ndarray, mask: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """States after each word, (words, windows, states); masked places leave the state as it is."""
        n, u = STATES, self.p[f"U{side}"]
        given = x @ self.p[f"W{side}"] + self.p[f"c{side}"]
        h, out = np.zeros((x.shape[1], n), np.float32), np.empty((*x.shape[:2], n), np.float32)
        for t in range(len(x)) if side == "f" else reversed(range(len(x))):
            gates = sigmoid(given[t, :, : 2 * n] + h @ u[:, : 2 * n])
            z, r = gates[:, :n] * mask[t, :, None], gates[:, n:]
            c = np.tanh(given[t, :, 2 * n :] + (r * h) @ u[:, 2 * n :])
            if keep is not None:
                keep.append((t, h, gates, z, r, c))
            out[t] = h = h + z * (c - h)
        return out

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Probability for each window; ``x`` is (words, windows, inputs)."""
        kept = {"f": None, "b": None} if keep is None else keep
        h = np.concatenate([self.read(x, mask, "f", kept["f"]), self.read(x, mask, "b", kept["b"])], axis=2)
        weight = np.exp(np.clip(h @ self.p["a"], -30, 30)) * mask
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = (weight[:, :, None] * h).sum(axis=0)
        if keep is not None:
            keep |= {"h": h, "weight": weight, "pooled": pooled}
        return sigmoid(pooled @ self.p["o"] + self.p["d"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy, back through attention and time."""
        keep, n = {"f": [], "b": []}, STATES
        error = (self.forward(x, mask, keep) - y) / len(y)
        h, weight, pooled = keep["h"], keep["weight"], keep["pooled"]
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        g["o"], g["d"] = pooled.T @ error, error.sum(keepdims=True)
        to_pooled = error[:, None] * self.p["o"]
        to_attention = weight * ((h - pooled) * to_pooled).sum(axis=2)
        g["a"] = np.einsum("tb,tbn->n", to_attention, h)
        to_h = weight[:, :, None] * to_pooled + to_attention[:, :, None] * self.p["a"]
        for side, part in (("f", to_h[:, :, :n]), ("b", to_h[:, :, n:])):
            u, back = self.p[f"U{side}"], np.zeros((x.shape[1], n), np.float32)
            for t, before, gates, z, r, c in reversed(keep[side]):
                back = back + part[t]
                to_c = back * z * (1 - c * c)
                to_z = back * (c - before) * z * (1 - gates[:, :n])
                to_rh = to_c @ u[:, 2 * n :].T
                to_r = to_rh * before * r * (1 - r)
                to_gates = np.concatenate([to_z, to_r], axis=1)
                g[f"U{side}"][:, : 2 * n] += before.T @ to_gates
                g[f"U{side}"][:, 2 * n :] += (r * before).T @ to_c
                every = np.concatenate([to_gates, to_c], axis=1)
                g[f"W{side}"] += x[t].T @ every
                g[f"c{side}"] += every.sum(axis=0)
                back = back * (1 - z) + to_rh * r + to_gates @ u[:, : 2 * n].T
        return g

    def learn(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> None:
        self.steps += 1
        for name, g in self.gradients(x, mask, y).items():
            first, second = self.moments[name]
            first += 0.1 * (g - first)
            second += 0.001 * (g * g - second)
            self.p[name] -= RATE * (first / (1 - 0.9**self.steps)) / (np.sqrt(second / (1 - 0.999**self.steps)) + 1e-8)


def window_starts(n: int) -> np.ndarray:
    """Starts of overlapping windows that cover ``n`` words; an empty text has one empty window."""
    return np.arange(0, max(n - WINDOW + STRIDE, 1), STRIDE)


def laid_out(inputs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(inputs, mask) of windows at ``starts`` within texts that end at ``ends``, words first."""
    at = starts + np.arange(WINDOW)[:, None]
    mask = at < ends
    return inputs[np.where(mask, at, 0)] * mask[:, :, None], mask.astype(np.float32)


def fit(texts: list[str | None], labels: list[int]) -> tuple[WordInputs, Network]:
    """Fit inputs and network. Of each text the window with the highest word odds is learnt, and one at random."""
    split = [words_of(text) for text in texts]
    y = np.array(labels, dtype=np.float32)
    words = {1: Counter(), 0: Counter()}
    grams = np.zeros((GRAM_BUCKETS, 2))
    for found, label in zip(split, labels):
        distinct = set(found)
        words[label].update(distinct)
        grams[list({g for word in distinct for g in grams_of(word)})] += (label, 1)
    share = float((y.sum() + 1) / (len(y) + 2))
    every = words[0] + words[1]
    inputs, network = WordInputs({w: (words[1][w], n) for w, n in every.items()}, grams, share), Network()
    random, xs, masks, ys = np.random.default_rng(3), [], [], []
    known = {label: dict(zip(words[label], inputs.of(list(words[label]), own=label))) for label in (0, 1)}
    for found, label in zip(split, labels):
        x = np.array([known[label][word] for word in found] or [[0.0] * INPUTS], dtype=np.float32)
        starts = window_starts(len(found))
        windows, mask = laid_out(x, starts, np.full(len(starts), len(found)))
        best = int(np.maximum(windows[:, :, 0], 0).sum(axis=0).argmax())
        for at in {best} if label else {best, int(random.integers(len(starts)))}:
            xs.append(windows[:, at]), masks.append(mask[:, at]), ys.append(label)
    if xs:
        x, mask, y = np.stack(xs, axis=1), np.stack(masks, axis=1), np.array(ys, dtype=np.float32)
        for _ in range(EPOCHS):
            order = random.permutation(len(y))
            for start in range(0, len(y), BATCH):
                part = order[start : start + BATCH]
                network.learn(x[:, part], mask[:, part], y[part])
    # A word seen in one or two texts says little and is left to its characters' odds.
    inputs.words = {w: n for w, n in inputs.words.items() if n[1] > 2}
    return inputs, network


def score_texts(documents: DataFrame, inputs: WordInputs, network: Network) -> DataFrame:
    """(doc_id, score) for every row: the highest probability among all windows of the text."""
    shared = documents.sparkSession.sparkContext.broadcast((inputs, network))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, net = shared.value
        places: dict[bytes, int] = {}
        table = np.zeros((CACHED_WORDS, INPUTS), np.float32)
        for batch in batches:
            scores = []
            for first in range(0, len(batch), 64):
                values, lengths = [], []
                for text in batch["text"][first : first + 64].to_pylist():
                    found = words_of(text)
                    for start in range(0, len(found), CACHED_WORDS // 2):
                        part = found[start : start + CACHED_WORDS // 2]
                        new = {word for word in part if word not in places}
                        if len(places) + len(new) > CACHED_WORDS:
                            places, new = {}, set(part)
                        table[len(places) : len(places) + len(new)] = held.of(list(new))
                        places.update(zip(new, range(len(places), len(places) + len(new))))
                        values.append(table[np.fromiter(map(places.__getitem__, part), np.int64, len(part))])
                    lengths.append(len(found))
                x = np.concatenate([*values, np.zeros((1, INPUTS), np.float32)])
                ends = np.cumsum(lengths)
                starts = [window_starts(n) for n in lengths]
                counts = np.array([len(s) for s in starts])
                at = np.concatenate(starts) + np.repeat(ends - lengths, counts)
                stop = np.repeat(ends, counts)
                found = [net.forward(*laid_out(x, at[i : i + 2048], stop[i : i + 2048])) for i in range(0, len(at), 2048)]
                scores.append(np.maximum.reduceat(np.concatenate(found), np.cumsum(counts) - counts))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(scores or [[]]).astype(float))], names=["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def held_out(doc_id: Column) -> Column:
    """Every third document by a checksum of its id; a NULL id counts as an empty one."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, data: str) -> DataFrame:
    """Toxicity of every document between 0 and 1, and 1 as ``predicted`` from 0.7 on.

    Learns from labelled documents that are not held out. A NULL text is empty, and an empty text has a
    score as well. Rows whose label is NULL teach nothing.
    """
    documents = read_corpus_table(spark, data, "documents").select("doc_id", text_or_empty().alias("text"))
    labels = read_corpus_table(spark, data, "labels").filter("toxic IS NOT NULL AND doc_id IS NOT NULL").filter(~held_out(F.col("doc_id")))
    chosen = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    texts = documents.join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(LABELLED).collect()
    inputs, network = fit([r["text"] for r in texts], [int(r["toxic"]) for r in texts])
    scored = score_texts(documents, inputs, network)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
