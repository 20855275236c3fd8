"""Rearranging documents so that a model learns to fill in a missing middle.

Two cuts at random units (words or single other characters) split a text into
prefix, middle and suffix, which are written with the middle last. Texts are held
as UTF-8 in blocks of fixed size. A Fenwick tree over the blocks stores how many
units and code points each range of blocks holds; descending it finds the block of
a cut, and only that block is searched for the exact boundary.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import read_corpus_table, seeded_id

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of texts that are rearranged, and of these, those with the suffix first.
REARRANGED = 90
SUFFIX_FIRST = 20
#: Bytes in a block.
BLOCK = 4096

FILLED = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


class TextBlocks:
    """A UTF-8 text in fixed blocks that finds the start of any unit.

    A unit is a run of ASCII letters or any other single code point.
    """

    def __init__(self, text: bytes, block: int = BLOCK):
        data = np.frombuffer(text, np.uint8)
        letters = (data | 0x20) - np.uint8(97) < 26
        self.block, self.size = block, len(data)
        self.chars = (data & 0xC0) != 0x80
        self.units = self.chars.copy()
        self.units[1:] &= ~(letters[1:] & letters[:-1])
        starts = np.arange(0, len(data), block)
        before = np.zeros((len(starts) + 1, 2), np.int64)
        for column, marks in enumerate((self.units, self.chars)):
            if len(starts):
                before[1:, column] = np.cumsum(np.add.reduceat(marks, starts, dtype=np.int64))
        ends = np.arange(1, len(starts) + 1)
        self.tree = np.vstack([before[:1], before[1:] - before[ends - (ends & -ends)]])
        self.n_units, self.n_chars = (int(v) for v in before[-1])

    def start_of(self, unit: int) -> tuple[int, int]:
        """Bytes and code points before unit number ``unit`` (from 0); all of them for the number after the last."""
        if unit >= self.n_units:
            return self.size, self.n_chars
        at, chars, blocks = 0, 0, len(self.tree) - 1
        step = 1 << blocks.bit_length()
        while step:
            if at + step <= blocks and self.tree[at + step, 0] <= unit:
                at += step
                unit -= int(self.tree[at, 0])
                chars += int(self.tree[at, 1])
            step >>= 1
        first = at * self.block
        offset = int(np.flatnonzero(self.units[first : first + self.block])[unit])
        return first + offset, chars + int(np.count_nonzero(self.chars[first : first + offset]))


def fill_in_middle(text: str, key: str) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, prefix_chars, middle_chars, output) of a text; ``key`` decides the cuts and the form.

    ``psm`` puts the prefix first, ``spm`` the suffix. Empty texts, and texts that hold a marker already,
    stay ``plain``.
    """
    digest = hashlib.sha256(key.encode()).hexdigest()
    cut1, cut2, form, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    data = text.encode()
    blocks = TextBlocks(data)
    if not text or form % 100 >= REARRANGED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return blocks.n_units, "plain", None, None, text
    (low, before), (high, until) = (blocks.start_of(unit) for unit in sorted((cut1 % (blocks.n_units + 1), cut2 % (blocks.n_units + 1))))
    prefix, middle, suffix = (part.decode() for part in (data[:low], data[low:high], data[high:]))
    first = order % 100 < SUFFIX_FIRST
    output = f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}" if first else f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return blocks.n_units, "spm" if first else "psm", before, until - before, output


def infilled(text: Column, key: Column) -> Column:
    """(n, form, prefix_chars, middle_chars, output) of every text, as a struct; NULL texts and keys count as empty."""

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def rearrange(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = (fill_in_middle(t.as_py() or "", k.as_py() or "") for t, k in zip(texts, keys))
        return pa.array([dict(zip(FILLED.names, row)) for row in rows], FILLED)

    return rearrange(text, key)


def restored(output: Column, form: Column) -> Column:
    """The original text of an output. Texts with markers stay plain, so each marker in the other forms is a seam."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)
    )


def rearrange_documents(documents: DataFrame, seed: int = 1) -> DataFrame:
    """``documents`` with texts rearranged for filling in the middle, and their ``form``; a column of that name is replaced.

    The cuts depend on ``seed`` and doc_id alone. A NULL text becomes an empty one.
    """
    filled = infilled(F.col("text"), seeded_id(seed))
    kept = [F.col("_filled.output").alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns if c != "form"]
    return documents.withColumn("_filled", filled).select(*kept, "_filled.form")


def infilled_documents(spark: SparkSession, data: str) -> DataFrame:
    """How every document is rearranged: its units, form, cuts, and checksums of the output and of the text rebuilt from it.

    A NULL text counts as empty and stays plain. Rows that share a doc_id are cut by the same random numbers.
    """
    rows = read_corpus_table(spark, data, "documents").select("doc_id", infilled(F.col("text"), seeded_id(1)).alias("f")).select("doc_id", "f.*")
    return rows.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
