"""Pieces against the plain tokenizer, and sequences against their capacities."""

import math
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter.llm.packing import TOKENIZER_FILE, best_fit, packed_documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def test_pieces_and_places(spark, stored, tokenizer):
    odd = [None, "", "  ", "Ünï é <|endoftext|> <|ENDOFTEXT|>", "a\x1cb c d don't", "long words " * 3000]
    texts = odd + [f"Some text {i} " * (i % 50) for i in range(200)]
    out = packed_documents(spark, stored(texts)).collect()
    found = defaultdict(list)
    for r in out:
        found[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        parts = [(k, s, len(ids[s : s + 2048]), zlib.crc32(ids[s : s + 2048].tobytes())) for k, s in enumerate(range(0, len(ids), 2048))]
        assert sorted(found[i]) == parts
    sequences = defaultdict(list)
    for r in out:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)])]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048
    assert len(sequences) <= math.ceil(sum(r.length for r in out) / 2048) + 1


def test_every_capacity_holds():
    lengths = np.sort(np.random.default_rng(0).integers(1, 100, 500))[::-1]
    sequence, _ = best_fit(lengths, tokens=200, documents=5, cost=9000.0)
    for s in set(sequence):
        own = lengths[sequence == s]
        assert own.sum() <= 200 and len(own) <= 5 and ((own**2).sum() <= 9000 or len(own) == 1)


def test_empty_table(spark, stored):
    assert packed_documents(spark, stored([])).collect() == []
