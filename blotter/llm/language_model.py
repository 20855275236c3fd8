"""Scoring texts with a hashed maximum-entropy language model.

A token's probability is a product of choices, each a softmax over summed weights
of the features of its history: the last token, the one before it (a skip), and
both together, hashed into tables of weights.

The first choice is among the most frequent tokens and sections of all others; its
leaves and weights grow with a root of the corpus, so every task can hold them.
Every task makes gradient updates on its own texts, and the tasks' weights are
averaged row by row, by how often each row was updated.

The second choice is among the tokens of one section. The tokens of a section are
gathered from all texts with their histories, and one task learns its weights and
applies them, so these tables grow with the corpus and are never in one place.
Tokens seen fewer than ``LEAST`` times in a section share one leaf by their
smoothed counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import read_corpus_table, settle, text_or_empty

#: Fewest training occurrences with which a token is predicted by itself.
LEAST = 3
#: Added to every count, with one more type for tokens never seen.
SMOOTHING = 0.1
RATE, BATCH, SECTION_BATCH = 0.5, 8192, 1024
#: Largest step over tokens of the first choice. Large corpora take larger steps, which cost less and predict no worse.
LARGEST_BATCH = 65536
#: Bound of summed weights, far above those that texts lead to and low enough for exp.
LARGEST = 80
#: Tokens a task gathers before it sends them to their sections, and scores it gathers before it adds them up.
GATHERED = 1 << 20
#: Rows of weights that are sent and averaged together.
ROWS_SENT = 256
#: A task learns the first choice from this many times the square root of the number of tokens.
LEARNT = 400
#: Texts whose scores are added up together.
TEXTS = 1024
#: Bytes of texts that are cut into tokens together, and of long ones at a time.
TOGETHER, PIECE = 40_000, 1 << 20
#: Stands for the end of a text; no word has its hash but by chance.
END = 0x2D06800538D394C2 - (1 << 63)
_SPACE = re.compile(rb"[\x20\x09-\x0D]")

#: A random number for each byte, the same for A-Z as for a-z, and 0 for white space.
_bytes = np.random.default_rng(13).integers(1, 2**63, size=256, dtype=np.uint64)
_bytes[65:91] = _bytes[97:123]
_bytes[[32, *range(9, 14)]] = 0
_FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor modulo 2^64, and those of its inverse."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size - 1, f, np.uint64)), dtype=np.uint64) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(starts, hashes) of the words in ``data``, which ends with white space."""
    values = _bytes[np.frombuffer(data, np.uint8)]
    word = values != 0
    starts = np.flatnonzero(word & ~np.append(False, word[:-1]))
    if not len(starts):
        return starts, np.empty(0, np.int64)
    # A word's bytes weigh by their place in the word: by that in the data, less the word's own.
    weights, inverse = powers(1 << (len(data) - 1).bit_length())
    values *= weights[: len(data)]
    hashes = np.add.reduceat(values, starts) * inverse[starts]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return starts, (hashes ^ (hashes >> np.uint64(32))).view(np.int64)


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and of its end, one text after the other, and their number in each."""
    encoded = [(text or "").encode() for text in texts]
    data, parts, at = b"\n".join([*encoded, b""]), [], 0
    while at < len(data):
        gap = _SPACE.search(data, at + PIECE)
        end = gap.end() if gap else len(data)
        starts, hashes = word_hashes(data[at:end])
        parts.append((starts + at, hashes))
        at = end
    starts, hashes = map(np.concatenate, zip(*parts))
    words = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in encoded]))
    return np.insert(hashes, words, END), np.diff(np.append(0, words)) + 1


def row_sums(odds: np.ndarray) -> np.ndarray:
    """Sum of each row, as a product with ones: much faster than a sum over so few columns."""
    return odds @ np.ones(odds.shape[1], np.float32)


def summed(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct rows, how often each occurs, sum of its ``values``), the most frequent first.

    ``rows`` may name a row for each value several times over, one round after the other.
    """
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    order %= len(values)
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    n = np.diff(np.append(starts, len(rows)))
    by_size = np.argsort(-n, kind="stable")
    starts, n = starts[by_size], n[by_size]
    sums = values.take(order[starts], axis=0)
    # Rows with more than k values come first, for every k: few frequent rows are summed one by one, all others together.
    longer = np.searchsorted(-n, -np.arange(1, 2 + int(np.sqrt(len(rows)) / 4)))
    frequent = longer[-1]
    for i in range(frequent):
        sums[i] = values.take(order[starts[i] : starts[i] + n[i]], axis=0).sum(axis=0)
    for k, end in enumerate(longer[:-1], 1):
        sums[frequent:end] += values.take(order[starts[frequent:end] + k], axis=0)
    return ordered[starts], n, sums


def update(table: np.ndarray, used: np.ndarray, rows: np.ndarray, gradient: np.ndarray) -> None:
    """Move the weights of each row against its mean gradient, the slower the more often the row was used."""
    distinct, n, sums = summed(gradient, rows.astype(np.min_scalar_type(len(table))))
    used[distinct] += n
    sums *= (RATE * 4 / (3 + np.sqrt(used[distinct]) + n))[:, None].astype(np.float32)
    table[distinct] = np.subtract(table.take(distinct, axis=0), sums, out=sums)


class Choice:
    """A choice among leaves: first of a class, then of a member of the class, each given the history.

    Leaf m is member m // width of class m % width. Both tables have ``rows`` hashed rows of weights;
    the rows after them hold the logarithms of the leaves' shares.
    """

    def __init__(self, mass: np.ndarray, rows: int):
        self.width = width = int(np.ceil(np.sqrt(len(mass))))
        self.rows = max(64, rows)
        table = np.append(mass, np.zeros(width * width - len(mass))).reshape(width, width).T
        self.classes = np.zeros((self.rows + 1, width), np.float32)
        self.within = np.zeros((self.rows + width, width), np.float32)
        self.classes[-1] = np.log((table.sum(axis=1) + 1e-9) / (table.sum() + 1e-9 * width))
        self.within[self.rows :] = np.log((table + 1e-9) / (table + 1e-9).sum(axis=1, keepdims=True))

    def features(self, last: np.ndarray, before: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rows of the class table, row of the member table) for each token."""
        quarter, half = self.rows // 4, self.rows // 2
        mixed = last * np.uint64(0x9E3779B97F4A7C15)
        pair = (mixed + before * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(33)
        inner = (mixed + (leaves % self.width + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(33)
        rows = np.stack([last % np.uint64(quarter), before % np.uint64(quarter) + np.uint64(quarter), pair % np.uint64(half) + np.uint64(half)])
        return rows.astype(np.int64), (inner % np.uint64(self.rows)).astype(np.int64)

    def odds(self, rows: np.ndarray, inner: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Odds of all classes, and of all members of the classes ``kinds``."""
        first = self.classes.take(rows[0], axis=0)
        first += self.classes.take(rows[1], axis=0)
        first += self.classes.take(rows[2], axis=0)
        first += self.classes[-1]
        second = self.within.take(inner, axis=0)
        second += self.within.take(self.rows + kinds, axis=0)
        return tuple(np.exp(np.minimum(weights, LARGEST, out=weights), out=weights) for weights in (first, second))

    def gradients(self, rows: np.ndarray, inner: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the summed weights of the classes and of the members, for each token."""
        out = np.empty((2, len(leaves), self.width), np.float32)
        for at in range(0, len(leaves), SECTION_BATCH):  # few enough for the processor's cache
            part = slice(at, at + SECTION_BATCH)
            chosen = leaves[part] % self.width, leaves[part] // self.width
            for gradient, odds, right in zip(out, self.odds(rows[:, part], inner[part], chosen[0]), chosen):
                np.multiply(odds, (1 / row_sums(odds))[:, None], out=gradient[part])
                gradient[part][np.arange(len(right)), right] -= 1
        return out[0], out[1]

    def learn(self, used: tuple[np.ndarray, np.ndarray], last: np.ndarray, before: np.ndarray, leaves: np.ndarray, step: int) -> None:
        """Gradient steps on the log-likelihood, each over ``step`` tokens."""
        for at in range(0, len(leaves), step):
            part = slice(at, at + step)
            rows, inner = self.features(last[part], before[part], leaves[part])
            first, second = self.gradients(rows, inner, leaves[part])
            update(self.classes, used[0], rows.ravel(), first)
            update(self.within, used[1], inner, second)

    def logs(self, last: np.ndarray, before: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Log10 probability of each leaf."""
        out = np.empty(len(leaves))
        for at in range(0, len(leaves), SECTION_BATCH):
            part = slice(at, at + SECTION_BATCH)
            rows, inner = self.features(last[part], before[part], leaves[part])
            each, kinds = np.arange(len(inner)), leaves[part] % self.width
            first, second = self.odds(rows, inner, kinds)
            p = first[each, kinds].astype(np.float64) / row_sums(first) * second[each, leaves[part] // self.width] / row_sums(second)
            out[part] = np.log10(np.maximum(p, 1e-30))
        return out


@dataclass
class Model:
    """The frequent tokens in order of hash with their counts and leaves, and the first choice."""

    hashes: np.ndarray
    counts: np.ndarray
    leaves: np.ndarray
    known: int
    sections: int
    total: int
    types: int
    choice: Choice

    def look_up(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, leaf) of each token; the count is -1 and the leaf a section where the token is not frequent."""
        section = self.known + found % self.sections
        if not len(self.hashes):
            return np.full(len(found), -1), section
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        hit = self.hashes[at] == found
        return np.where(hit, self.counts[at], -1), np.where(hit, self.leaves[at], section)


def first_leaves(total: int) -> tuple[int, int]:
    """(frequent tokens, sections) for a corpus of ``total`` tokens: both grow with its square root."""
    width = max(32, int(total**0.25 / 2))
    return width * width * 3 // 4, width * width - width * width * 3 // 4


def new_model(counts: DataFrame) -> Model:
    """A model that knows only the counts (token, n)."""
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known, sections = first_leaves(total)
    frequent = counts.orderBy(F.desc("n"), "token").limit(known).collect()
    mass = np.zeros(known + sections)
    for section, n in counts.groupBy(F.pmod("token", F.lit(sections))).agg(F.sum("n")).collect():
        mass[known + section] = n
    hashes, n = np.array([r[0] for r in frequent], np.int64), np.array([r[1] for r in frequent], np.int64)
    np.subtract.at(mass, known + hashes % sections, n)
    mass[known:] += SMOOTHING
    mass[: len(n)] = n
    order = np.argsort(hashes)
    choice = Choice(mass, 1024 * int(np.sqrt(known + sections)))
    return Model(hashes[order], n[order], order, known, sections, total, types, choice)


def in_batches(texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(tokens, last, before, starts) of texts, some thousands of tokens at a time; texts stay whole."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size >= TOGETHER:
            yield _with_histories(*tokens(held))
            held, size = [], 0
    if held:
        yield _with_histories(*tokens(held))


def _with_histories(found: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts = np.cumsum(lengths) - lengths
    places = found.view(np.uint64) >> np.uint64(32)
    last, before = np.zeros_like(places), np.zeros_like(places)
    last[1:], before[2:] = places[:-1], places[:-2]
    last[starts] = before[starts] = 0
    before[starts[lengths > 1] + 1] = 0
    return found, last, before, starts


def count_tokens(documents: DataFrame) -> DataFrame:
    """(token, n) over all texts, counted within each batch first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [batch_tokens for batch_tokens, *_ in in_batches(batch["text"].to_pylist())]
            if found:
                keys, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["token", "n"])

    return documents.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def train(documents: DataFrame) -> Model:
    """Fit the first choice to all texts of ``documents``."""
    model = new_model(settle(count_tokens(documents)))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    width, rows = model.choice.width, model.choice.rows
    step = min(max(BATCH, model.total // 1000), LARGEST_BATCH)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        mine = Choice.__new__(Choice)
        mine.width, mine.rows, mine.classes, mine.within = start.choice.width, start.choice.rows, start.choice.classes.copy(), start.choice.within.copy()
        used = np.zeros(len(mine.classes)), np.zeros(len(mine.within))
        held, size = [], 0
        for found, last, before, _ in in_batches(t for b in batches for t in b["text"].to_pylist()):
            held.append((last, before, start.look_up(found)[1]))
            size += len(found)
            if size > step - BATCH:
                mine.learn(used, *map(np.concatenate, zip(*held)), step)
                held, size = [], 0
        if held:
            mine.learn(used, *map(np.concatenate, zip(*held)), step)
        for part, (table, times) in enumerate(zip((mine.classes, mine.within), used)):
            for at in range(0, rows, ROWS_SENT):
                end = min(at + ROWS_SENT, rows)
                if times[at:end].any():
                    yield pa.RecordBatch.from_pydict({"part": [part], "first_row": [at], "times": [times[at:end].tobytes()], "weights": [table[at:end].tobytes()]})

    def average(sent: pa.Table) -> pa.Table:
        """Mean weights of some rows, by how often each task has updated them."""
        times, weights = 0.0, 0.0
        for n, table in zip(sent["times"].to_pylist(), sent["weights"].to_pylist()):
            n = np.frombuffer(n)
            times, weights = times + n, weights + n[:, None] * np.frombuffer(table, np.float32).reshape(-1, width)
        means = (weights / np.maximum(times, 1)[:, None]).astype(np.float32)
        return sent.slice(0, 1).select(["part", "first_row"]).append_column("weights", pa.array([means.tobytes()]))

    # Each task sends tables that grow with a root of the corpus, so the number of tasks does too: together they send a fixed share of the input.
    tasks = int(np.ceil(np.sqrt(model.total) / LEARNT))
    updates = documents.select("text").coalesce(max(1, tasks)).mapInArrow(fit, "part long, first_row long, times binary, weights binary")
    averaged = settle(updates.groupBy("part", "first_row").applyInArrow(average, "part long, first_row long, weights binary"))
    for part, at, weights in averaged.toLocalIterator():
        means = np.frombuffer(weights, np.float32).reshape(-1, width)
        (model.choice.classes, model.choice.within)[part][at : at + len(means)] = means
    return model


#: Arrays of a section's tokens: their hashes, twice their text's number plus 1 in training texts, and their histories.
GATHERED_TYPES = {"tokens": np.int64, "marks": np.int64, "last": np.uint32, "before": np.uint32}
#: Lists of the scores that a block's texts got in some sections: their places in the block, and the sums.
SUMMED_TYPES = {"places": np.int16, "knowns": np.int32, "bases": np.float64, "models": np.float32}


def section_scores(found: np.ndarray, marks: np.ndarray, last: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(training count, log10 of the smoothed count, log10 probability within the section) of all its tokens."""
    trained = marks % 2 == 1
    kinds, at = np.unique(found, return_inverse=True)
    counts = np.bincount(at[trained], minlength=len(kinds))
    own = np.argsort(-counts, kind="stable")[: (counts >= LEAST).sum()]
    leaf = np.zeros(len(kinds), np.int64)
    leaf[own] = np.arange(len(own)) + 1
    shared = counts[(leaf == 0) & (counts > 0)]
    choice = Choice(np.append(shared.sum() + SMOOTHING, counts[own]), int(trained.sum()))
    last, before, leaves = last.astype(np.uint64), before.astype(np.uint64), leaf[at]
    used = np.zeros(len(choice.classes)), np.zeros(len(choice.within))
    choice.learn(used, last[trained], before[trained], leaves[trained], SECTION_BATCH)
    smooth = np.log10(counts[at] + SMOOTHING)
    share = smooth - np.log10(shared.sum() + SMOOTHING * (len(shared) + 1))
    return counts[at], smooth, choice.logs(last, before, leaves) + np.where(leaves == 0, share, 0.0)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for all rows of (at, doc_id, trained, text), scores in log10.

    ``at`` numbers the rows. Each section learns from its tokens in the rows marked as ``trained``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    sums = f"at long, doc_id {doc_id}, n_tokens long, known long, base double, model double"
    names = ["at", "doc_id", "n_tokens", "known", "base", "model"]

    def sent(waiting: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        """One row for each section, with all its waiting tokens."""
        sections, *columns = map(np.concatenate, zip(*waiting))
        order = np.argsort(sections.astype(np.min_scalar_type(sections.max())), kind="stable")
        present, starts = np.unique(sections[order], return_index=True)
        packed = [[part.tobytes() for part in np.split(c[order].astype(t), starts[1:])] for c, t in zip(columns, GATHERED_TYPES.values())]
        empty = [pa.nulls(len(present), t) for t in (pa.int64(), kind, pa.int64(), pa.int64(), pa.float64(), pa.float64())]
        return pa.RecordBatch.from_arrays([pa.array(present, pa.int64()), *empty, *[pa.array(p, pa.binary()) for p in packed]], names=["section", *names, *GATHERED_TYPES])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, size, kind = shared.value, [], 0, None
        for batch in batches:
            kind, rows, done = batch["doc_id"].type, batch["at"].to_numpy(), 0
            marks = 2 * rows + batch["trained"].to_numpy(zero_copy_only=False)
            parts = []
            for found, last, before, starts in in_batches(batch["text"].to_pylist()):
                counts, leaves = held.look_up(found)
                lengths, rest = np.diff(np.append(starts, len(found))), counts < 0
                smooth = np.where(rest, 0.0, np.log10(np.maximum(counts, 0) + SMOOTHING))
                logs = held.choice.logs(last, before, leaves)
                parts.append((lengths, *(np.add.reduceat(x, starts) for x in ((~rest).astype(np.int64), smooth, logs))))
                mark = np.repeat(marks[done : done + len(starts)], lengths)
                done += len(starts)
                if rest.any():
                    waiting.append(tuple(x[rest] for x in (leaves, found, mark, last, before)))
                    size += rest.sum()
                if size >= GATHERED:
                    yield sent(waiting, kind)
                    waiting, size = [], 0
            if parts:
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
                empty = [pa.nulls(len(batch), pa.binary())] * len(GATHERED_TYPES)
                section = pa.array(held.known + rows % held.sections, pa.int64())
                yield pa.RecordBatch.from_arrays([section, batch["at"], batch["doc_id"], *columns, *empty], names=["section", *names, *GATHERED_TYPES])
        if waiting:
            yield sent(waiting, kind)

    def added(scores: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        """The sums of scores by text, in one row for each block of texts."""
        rows, *columns = map(np.concatenate, zip(*scores))
        distinct, at = np.unique(rows, return_inverse=True)
        blocks, starts = np.unique(distinct // TEXTS, return_index=True)
        ends = pa.array(np.append(starts, len(distinct)), pa.int32())
        sums = [distinct % TEXTS, *(np.bincount(at, x) for x in columns)]
        empty = [pa.nulls(len(blocks), t) for t in (pa.int64(), kind, pa.int64(), pa.int64(), pa.float64(), pa.float64())]
        lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(t))) for x, t in zip(sums, SUMMED_TYPES.values())]
        return pa.RecordBatch.from_arrays([pa.array(blocks), *empty, *lists], names=["block", *names, *SUMMED_TYPES])

    def scored(pieces: list[tuple]) -> tuple:
        """Scores of the tokens of one section, in order of their texts whatever order the pieces came in."""
        found, marks, last, before = (np.concatenate([np.frombuffer(p, t) for p in c]) for c, t in zip(zip(*pieces), GATHERED_TYPES.values()))
        order = np.argsort(marks, kind="stable")
        counts, smooth, logs = section_scores(found[order], marks[order], last[order], before[order])
        return marks[order] // 2, counts > 0, smooth, logs

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, pieces, scores, size, kind = None, [], [], 0, None
        for batch in batches:
            kind = batch["doc_id"].type
            whole = batch["tokens"].is_null()
            texts = batch.filter(whole).select(names)
            lists = [pa.nulls(len(texts), pa.list_(pa.from_numpy_dtype(t))) for t in SUMMED_TYPES.values()]
            yield pa.RecordBatch.from_arrays([pa.array(texts["at"].to_numpy() // TEXTS), *texts.columns, *lists], names=["block", *names, *SUMMED_TYPES])
            gathered = batch.filter(batch["tokens"].is_valid())
            for section, *piece in zip(*(gathered[c].to_pylist() for c in ("section", *GATHERED_TYPES))):
                if section != current and pieces:
                    scores.append(scored(pieces))
                    size, pieces = size + len(scores[-1][0]), []
                    if size >= GATHERED:
                        yield added(scores, kind)
                        scores, size = [], 0
                current = section
                pieces.append(piece)
        if pieces:
            scores.append(scored(pieces))
        if scores:
            yield added(scores, kind)

    def finished(block: pa.Table) -> pa.Table:
        """The texts of a block with the sums of all their scores."""
        texts = block.filter(pc.is_valid(block["at"])).select(names)
        own = texts["at"].to_numpy() % TEXTS
        places = np.append(own, pc.list_flatten(block["places"]).to_numpy())
        for name, column in zip(("known", "base", "model"), list(SUMMED_TYPES)[1:]):
            scores = np.append(texts[name].to_numpy(), pc.list_flatten(block[column]).to_numpy())
            sums = np.bincount(places, scores, minlength=TEXTS)[own]
            texts = texts.set_column(names.index(name), name, pa.array(sums).cast(texts.schema.field(name).type))
        return texts.select(names[1:])

    binary = "".join(f", {c} binary" for c in GATHERED_TYPES)
    parts = documents.select("at", "doc_id", "trained", "text").mapInArrow(first, f"section long, {sums}{binary}")
    lists = ", places array<short>, knowns array<int>, bases array<double>, models array<float>"
    parts = parts.repartition("section").sortWithinPartitions("section").mapInArrow(second, f"block long, {sums}{lists}")
    norm = float(np.log10(model.total + SMOOTHING * (model.types + 1)))
    return (
        parts.groupBy("block")
        .applyInArrow(finished, sums.removeprefix("at long, "))
        .select("doc_id", "n_tokens", F.col("known").alias("n_known"), (F.col("base") - F.col("n_tokens") * norm).alias("base_score"), F.col("model").alias("score"))
    )


def held_out(doc_id: Column) -> Column:
    """Every tenth document by a checksum of its id; a NULL id counts as an empty one."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 10 == 0


def scored_documents(spark: SparkSession, data: str) -> DataFrame:
    """Log10 probability of every document, from single-token counts and from the model.

    Both learn from the documents that are not held out. A NULL text is empty and consists of its end alone.
    """
    documents = read_corpus_table(spark, data, "documents").select("doc_id", text_or_empty().alias("text"))
    model = train(documents.filter(~held_out(F.col("doc_id"))))
    rows = documents.select(F.monotonically_increasing_id().alias("at"), "doc_id", (~held_out(F.col("doc_id"))).alias("trained"), "text")
    return score(rows, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
