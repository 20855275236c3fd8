"""Packing tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared lengths). Pieces come in order of falling length; each goes to the
open sequence that can take it under every constraint and is left with the
smallest weighted residual norm, or to a new one. Pieces are dealt at random
into groups of a bounded number that are packed side by side, which costs at
most one badly filled sequence for each group.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import read_corpus_table, settle

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
#: Token that ends every document.
END = bytes(4)
#: Pieces that are packed together in one task.
GROUP_PIECES = 8192
#: Word encodings that a worker keeps before it starts afresh.
CACHED_WORDS = 600_000
PIECE_COLUMNS = "piece int, start long, length long, ids_crc32 long"

_encoders: dict[int, Encoder] = {}


class Encoder:
    """Token ids of texts, as little-endian 32-bit bytes.

    The tokenizer drops white space and never joins what it separates, so a text
    is encoded word by word, and each distinct word only once while it is cached.
    Nor does it join letters with the punctuation behind them. New words are
    therefore put together from their letters and their tail, and all new runs of
    letters are encoded in one call: each gives one token that ends a word.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        words = text.split()
        new = {word for word in words if word not in self.known}
        if new:
            if len(self.known) > CACHED_WORDS:
                self.known = {}
                new = set(words)
            self.learn(new)
        return b"".join(map(self.known.__getitem__, words))

    def plain(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def learn(self, words: set[bytes]) -> None:
        """Add ``words`` to the known ones."""
        letters: dict[str, None] = {}
        composed = []
        for word in words:
            text = word.decode()
            stem = text.rstrip(".,;:!?#$%&*")
            if stem.isalpha():
                tail = text[len(stem) :]
                stem = stem.lower() if stem.isascii() else stem
                letters[stem] = None
                composed.append((word, stem.encode(), tail.encode()))
            else:
                self.known[word] = self.plain(text).tobytes()
        for tail in {tail for _, _, tail in composed if tail not in self.known}:
            self.known[tail] = self.plain(tail.decode()).tobytes()
        stems = [s for s in letters if s.encode() not in self.known]
        ids = self.plain(" ".join(stems))
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(stems):
            data, start = ids.tobytes(), 0
            for stem, end in zip(stems, (4 * ends).tolist()):
                self.known[stem.encode()] = data[start:end]
                start = end
        else:  # some letter turns into a letter and a mark, which end a word each
            self.known.update((stem.encode(), self.plain(stem).tobytes()) for stem in stems)
        for word, stem, tail in composed:
            self.known[word] = self.known[stem] + self.known[tail] if tail else self.known[stem]


def encoder(tokenizer_json: str) -> Encoder:
    """This worker's encoder for a tokenizer, made on first use."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = Encoder(tokenizer_json)
    return _encoders[key]


def cut(ids: bytes, most: int) -> Iterator[tuple[int, int, int, int]]:
    """(piece, start, length, checksum) of a document's ids, cut only where it is longer than ``most``."""
    total = len(ids) // 4
    for piece, start in enumerate(range(0, total, most)):
        part = ids[4 * start : 4 * (start + most)]
        yield piece, start, len(part) // 4, zlib.crc32(part)


def tokenised_pieces(documents: DataFrame, tokenizer_path: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document's ids in pieces of at most ``most`` tokens.

    A NULL or empty text is a document of the end token alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                rows += [(doc_id, *piece) for piece in cut(encode(data) + END, most)]
            columns = zip(*rows) if rows else [[]] * 5
            types = (batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
            arrays = [pa.array(c, type=t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(pieces, f"doc_id {kind}, {PIECE_COLUMNS}")


def best_fit(lengths: np.ndarray, tokens: int, documents: int, cost: float, weights=(1.0, 0.05, 0.2)) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) for each of ``lengths``, which come in falling order.

    The residuals are measured as shares of their capacities. A piece that
    exceeds a capacity by itself gets a sequence of its own.
    """
    capacity = np.array([tokens, documents, cost], dtype=np.float64)
    scale = np.sqrt(np.array(weights)) / capacity
    room = np.empty((len(lengths), 3))
    number = np.empty(len(lengths), dtype=np.int64)
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    opened = made = 0
    least = lengths.min() if len(lengths) else 0
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1.0, float(length) * length])
        left = room[:opened] - need
        fits = (left >= 0).all(axis=1)
        if fits.any():
            at = int(np.where(fits, ((left * scale) ** 2).sum(axis=1), np.inf).argmin())
            offset[i] = tokens - room[at, 0]
        else:
            at, made, opened = opened, made + 1, opened + 1
            room[at], number[at] = capacity, made - 1
        sequence[i] = number[at]
        room[at] -= need
        if room[at, 0] < least or room[at, 1] < 1:
            opened -= 1
            room[at], number[at] = room[opened], number[opened]
    return sequence, offset


def pack(
    pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, documents: int = SEQUENCE_TOKENS, cost: float = float(SEQUENCE_TOKENS) ** 2
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; with the default capacities only the tokens can bind."""
    numbered = settle(pieces.withColumn("row_id", F.monotonically_increasing_id()))
    groups = max(1, -(-numbered.count() // GROUP_PIECES))

    def packed_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "row_id"], ascending=[False, True])
        sequence, offset = best_fit(group["length"].to_numpy(), tokens, documents, cost)
        return group.assign(sequence_id=(group["group_id"].to_numpy() << 32) + sequence, offset=offset).drop(columns=["group_id", "row_id"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return (
        numbered.withColumn("group_id", F.pmod(F.xxhash64("row_id"), F.lit(groups)))
        .groupBy("group_id")
        .applyInPandas(packed_group, f"{schema}, sequence_id long, offset long")
    )


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every document goes. The tokenizer defaults to the one in ``$TOKENIZER_DIR``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(tokenised_pieces(documents, path))


def packed_documents(spark: SparkSession, data: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens; only longer documents are cut.

    One row for each piece: its place in the document (``start``, ``length``), a
    checksum of its ids, and its sequence and offset there. Repeated rows are
    packed as often as they occur.
    """
    return pack_documents(read_corpus_table(spark, data, "documents"))
