"""Removing passages that already occur in an earlier document.

A byte goes if any window of 50 bytes around it also starts in a document with a
smaller id. Windows are compared by content without moving every window:

1. Every window is owned by an anchor, the 32-byte gram in it with the smallest
   hash. Equal windows have equal anchors, and about one gram in 10 is an anchor.
2. Of each anchor's stretch of text, which holds its windows, a hash is compared.
   A stretch that an earlier document holds as well goes as a whole.
3. Single windows are compared only where an anchor has different stretches, as at
   the ends of a passage, and only in the first document with each stretch. For these,
   the texts meet the places in question once, and only the pieces there are hashed.

Each task first compares what it has read itself and sends on only the first holders,
so a passage that very many documents share costs its receivers one entry a task.
The rest meets by sections of the hashes, a share of them in each of some rounds:
the texts are read again in every round, but the disk holds the hashes of one alone.
Single windows are few and go at once, over more sections.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import read_corpus_table, settle

#: Bytes that must match.
LENGTH = 50
GRAM = 32
#: Windows that hold one gram.
SPAN = LENGTH - GRAM + 1
#: Bytes hashed at a time, which bounds the memory that a very long text takes.
CHUNK = 1 << 17
#: Stretches a task gathers before it compares them and sends the first ones on.
GATHERED = 1 << 20
ROUNDS, SECTIONS, WINDOW_SECTIONS = 4, 512, 1024
#: A stretch of text: its hash, what its windows have in common, its document, and its place in the text.
STRETCH = np.dtype([("same", "u8"), ("anchor", "u4"), ("doc_id", "i8"), ("text_key", "i4"), ("start", "i4"), ("size", "u1")])

_bytes = np.random.default_rng(11).integers(0, 2**63, size=256, dtype=np.uint64)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """64-bit hashes of all grams, put together from those of half their length."""
    out, width = _bytes[data], 1
    while width < GRAM:
        out = (out[:-width] * np.uint64(0x9E3779B97F4A7C15)) ^ (out[width:] + np.uint64(0x632BE59BD9B4E019))
        out ^= out >> np.uint64(31)
        out *= np.uint64(0xBF58476D1CE4E5B9)
        width *= 2
    return out


def stretch_hashes(grams: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of stretches of at most three grams' length, from the grams at their start, middle and end."""
    out = sizes.astype(np.uint64)
    for at in (starts, starts + (sizes - GRAM) // 2, starts + sizes - GRAM):
        out = (out ^ grams[at]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def anchored(grams: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, number of windows, anchor) of runs that own each window once; none goes across ``breaks``."""
    # Smallest hash of each window by doubling.
    least, width = grams, 1
    while 2 * width <= SPAN:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: len(grams) - SPAN + 1], least[SPAN - width :][: len(grams) - SPAN + 1])
    new = np.append(True, least[1:] != least[:-1])
    new[breaks[breaks < len(new)]] = True
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(least)))
    # Equal grams side by side can make one anchor own very many windows; they are cut into even parts.
    parts = -(-count // SPAN)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, end = np.repeat(first, parts) + SPAN * part, np.repeat(first + count, parts)
    return first, np.minimum(end - first, SPAN), least[first]


def text_stretches(data: np.ndarray, ends: np.ndarray, wanted: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(start, size, anchor, hash) of the stretches of texts that stand side by side in ``data`` up to ``ends``.

    With ``wanted``, sorted places of single windows, each of these is a stretch and its own anchor.
    """
    # No window goes beyond its text: runs end where a text has no further window, and where the next text starts.
    last = np.maximum(ends - LENGTH + 1, np.append(0, ends[:-1]))
    breaks = np.sort(np.concatenate([last, ends]))
    for at in range(0, len(data) - LENGTH + 1, CHUNK):
        if wanted is None:
            grams = gram_hashes(data[at : at + CHUNK + LENGTH - 1])
            here = breaks[np.searchsorted(breaks, at) : np.searchsorted(breaks, at + CHUNK)] - at
            first, count, anchor = anchored(grams, here)
            whole = first + at < last[np.searchsorted(ends, first + at, "right")]
            first, size, anchor = first[whole], count[whole] + LENGTH - 1, anchor[whole]
            yield first + at, size, anchor, stretch_hashes(grams, first, size)
        else:
            first = wanted[np.searchsorted(wanted, at) : np.searchsorted(wanted, at + CHUNK)] - at
            if len(first):
                size = np.full(len(first), LENGTH)
                same = stretch_hashes(gram_hashes(data[at : at + CHUNK + LENGTH - 1]), first, size)
                yield first + at, size, same, same


def held_earlier(found: np.ndarray) -> np.ndarray:
    """Which stretches a smaller doc_id among ``found`` holds as well."""
    order = np.argsort(found["same"])
    same, doc_id = found["same"][order], found["doc_id"][order]
    starts = np.flatnonzero(np.append(True, same[1:] != same[:-1]))
    out = np.empty(len(found), bool)
    out[order] = doc_id > np.repeat(np.minimum.reduceat(doc_id, starts), np.diff(np.append(starts, len(found))))
    return out


def differing(found: np.ndarray) -> np.ndarray:
    """Which stretches have an anchor that holds other stretches in other documents."""
    order = np.argsort(found["anchor"])
    anchor = found["anchor"][order]
    starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    several = np.ones(len(starts), bool)
    for column in ("same", "doc_id"):
        values = found[column][order]
        several &= np.minimum.reduceat(values, starts) < np.maximum.reduceat(values, starts)
    out = np.empty(len(found), bool)
    out[order] = np.repeat(several, np.diff(np.append(starts, len(found))))
    return out


def pieces(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc_id, text_key, piece) with stretches that follow each other in one text joined; a piece is start * 2^32 + end."""
    start = found["start"].astype(np.int64)
    end = start + found["size"]
    apart = start[1:] > end[:-1]
    apart |= start[1:] < start[:-1]
    for column in ("doc_id", "text_key"):
        apart |= found[column][1:] != found[column][:-1]
    new = np.flatnonzero(np.append(True, apart)) if len(found) else np.empty(0, np.int64)
    until = np.append(new[1:], len(found))[: len(new)] - 1
    return found["doc_id"][new], found["text_key"][new], (start[new] << 32) + end[until]


def bounds(piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of pieces."""
    return piece >> 32, piece & 0xFFFFFFFF


PIECE = "doc_id long, text_key int, piece long, single boolean"
PIECE_NAMES = ["doc_id", "text_key", "piece", "single"]


def _piece_columns(found: np.ndarray, single: bool) -> list[pa.Array]:
    columns = [pa.array(c) for c in pieces(found)]
    return [*columns, pa.array(np.full(len(columns[0]), single))]


def repeated_stretches(texts: DataFrame, number: int = 0, rounds: int = 1) -> DataFrame:
    """(doc_id, text_key, parts, open) for one of the rounds over (doc_id, text_key, data).

    ``parts`` are pieces that a smaller doc_id holds as well, ``open`` those whose windows must be compared
    one by one. Where ``texts`` has a column ``at``, its rows are such pieces, each with its place in the text.
    """
    names = ["section", *PIECE_NAMES, "stretches"]
    single = "at" in texts.columns
    sections = WINDOW_SECTIONS if single else SECTIONS

    def sent(waiting: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """What this task can tell by itself, and one row for each section with the first holders."""
        found = np.concatenate([w[0] for w in waiting])
        section = np.concatenate([w[1] for w in waiting])
        later = held_earlier(found)
        known = _piece_columns(found[later], False)
        spread = pa.array(np.arange(len(known[0]), dtype=np.int32) % sections)
        yield pa.RecordBatch.from_arrays([spread, *known, pa.nulls(len(spread), pa.binary())], names=names)
        found, section = found[~later], section[~later]
        order = np.argsort(section, kind="stable")
        present, starts = np.unique(section[order], return_index=True)
        # Bytes of equal weight stand side by side, which compresses well.
        packed = [part.view(np.uint8).reshape(len(part), -1).T.tobytes() for part in np.split(found[order], starts[1:])]
        empty = [pa.nulls(len(present), t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.bool_())]
        yield pa.RecordBatch.from_arrays([pa.array(present.astype(np.int32)), *empty, pa.array(packed, pa.binary())], names=names)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            data = np.frombuffer(b"".join(batch["data"].to_pylist()), dtype=np.uint8)
            ends = np.cumsum(pc.binary_length(batch["data"]).to_numpy().astype(np.int64))
            begins = np.append(0, ends[:-1])
            wanted = _windows(begins, ends) if single else None
            places = batch["at"].to_numpy() if single else np.zeros(len(ends), np.int32)
            ids, keys = batch["doc_id"].to_numpy(), batch["text_key"].to_numpy()
            for start, length, anchor, same in text_stretches(data, ends, wanted):
                mixed = (anchor ^ (anchor >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
                mixed ^= mixed >> np.uint64(32)
                mine = np.flatnonzero((mixed >> np.uint64(9)) % np.uint64(rounds) == number)
                row = np.searchsorted(ends, start[mine], "right")
                found = np.empty(len(mine), STRETCH)
                found["same"], found["size"] = same[mine], length[mine]
                # Nobody asks for the anchor of a single window, and zeros compress to nothing.
                found["anchor"] = 0 if single else mixed[mine] >> np.uint64(32)
                found["doc_id"], found["text_key"], found["start"] = ids[row], keys[row], start[mine] - begins[row] + places[row]
                waiting.append((found, (mixed[mine] % np.uint64(sections)).astype(np.int16)))
                size += len(mine)
                if size >= GATHERED:
                    yield from sent(waiting)
                    waiting, size = [], 0
        if size:
            yield from sent(waiting)

    def meet(section: pa.Table) -> pa.Table:
        known = section.filter(pc.is_valid(section["piece"])).select(PIECE_NAMES)
        packed = [np.frombuffer(p, np.uint8).reshape(STRETCH.itemsize, -1).T for p in section["stretches"].drop_null().to_pylist()]
        if not packed:
            return known
        found = np.ascontiguousarray(np.concatenate(packed)).view(STRETCH).ravel()
        later = held_earlier(found)
        met = [pa.Table.from_arrays(_piece_columns(found[later], False), names=PIECE_NAMES)]
        if not single:
            first = found[~later]
            met.append(pa.Table.from_arrays(_piece_columns(first[differing(first)], True), names=PIECE_NAMES))
        return pa.concat_tables([known, *met])

    dealt = texts.mapInArrow(look, f"section int, {PIECE}, stretches binary")
    met = dealt.groupBy("section").applyInArrow(meet, PIECE)
    gathered = lambda kind: F.collect_list(F.when(kind, F.col("piece")))
    return met.groupBy("doc_id", "text_key").agg(gathered(~F.col("single")).alias("parts"), gathered(F.col("single")).alias("open"))


def _windows(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places of all windows of the pieces that stand side by side from ``begins`` to ``ends``."""
    count = ends - begins - LENGTH + 1
    return np.repeat(begins - np.cumsum(count) + count, count) + np.arange(count.sum())


def open_pieces(texts: DataFrame, places: DataFrame) -> DataFrame:
    """(doc_id, text_key, at, data): the bytes of each text at its places ``open``, one row for each."""
    start, end = F.shiftright("piece", 32).cast("int"), F.col("piece").bitwiseAND(0xFFFFFFFF).cast("int")
    asked = texts.join(places, ["doc_id", "text_key"]).select("doc_id", "text_key", "data", F.explode("open").alias("piece"))
    return asked.select("doc_id", "text_key", start.alias("at"), F.substring("data", start + 1, end - start).alias("data"))


def repeated_parts(texts: DataFrame) -> DataFrame:
    """(doc_id, text_key, parts): pieces of each text that a smaller doc_id holds as well; they may overlap."""
    joined = lambda tables, column: reduce(DataFrame.unionByName, tables).filter(F.size(column) > 0).groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list(column)).alias(column))
    stretches = [settle(repeated_stretches(texts, number, ROUNDS)) for number in range(ROUNDS)]
    windows = settle(repeated_stretches(open_pieces(texts, joined(stretches, "open"))))
    return joined([*stretches, windows], "parts")


def joined_runs(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs (start, end) of bytes that the given pieces cover."""
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] > reach[:-1])
    return list(zip(starts[np.append(0, gaps + 1)].tolist(), reach[np.append(gaps, len(starts) - 1)].tolist()))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, runs, kept) for every row: the removed runs (start, end) and the bytes left.

    NULL texts are empty. A NULL doc_id is neither smaller nor greater than another: such a row keeps its
    text and takes nothing from others. Rows that repeat a doc_id don't take from each other.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), data.alias("data")).withColumn("text_key", F.hash("data"))
    parts = repeated_parts(rows.filter((F.octet_length("data") >= LENGTH) & F.col("doc_id").isNotNull()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, kept = [], []
            for text, at in zip(batch["data"].to_pylist(), batch["parts"]):
                gone = joined_runs(*bounds(at.values.to_numpy())) if at.is_valid else []
                ends = [0, *[end for _, end in gone]]
                kept.append(b"".join(text[a:b] for a, b in zip(ends, [*[start for start, _ in gone], len(text)])))
                runs.append([{"start": a, "end": b} for a, b in gone])
            sizes = pc.binary_length(batch["data"]).cast(pa.int64())
            spans = pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, spans, pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "runs", "kept"])

    every = rows.join(parts, ["doc_id", "text_key"], "left").select("doc_id", "data", "parts")
    return every.mapInArrow(cut, "doc_id long, n_bytes long, runs array<struct<start long, end long>>, kept binary")


def deduplicated_passages(spark: SparkSession, data: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a checksum of what is left.

    ``n_removed`` counts bytes in passages of 50 bytes or more that a document with a smaller id holds,
    ``n_spans`` the separate runs of such bytes.
    """
    left = remove_repeated_passages(read_corpus_table(spark, data, "documents"))
    removed = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("runs").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
