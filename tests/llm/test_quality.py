"""Measures against a plain version, and the fit on texts with known faults."""

import random
import re
from collections import Counter

from blotter.llm.quality import judged_documents, keep_good_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def prose(seed, n=120):
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 8))) for _ in range(n)]
    return " ".join(w + ("." if i % 11 == 10 else "") for i, w in enumerate(words)) + "."


def test_measures_and_verdicts(spark, stored):
    odd = [None, "", "\x0b\x1c \x85", "a b c d e f g h " * 9, "a " * 17, "é𝄞 x\n" * 30, "x\n\n x\nx\n", "one two " * 12 + prose(1)]
    junk = [" ".join(f"{w}$$$" for w in prose(i).split()) for i in range(1000, 1030)]  # symbols after every word
    texts = odd + junk + [prose(i) for i in range(300)]
    out = {r.doc_id: r for r in judged_documents(spark, stored(texts)).collect()}
    for i, text in enumerate(texts):
        r = out[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(text), text
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert not any(out[i].kept for i in range(len(odd), len(odd) + len(junk)))
    assert all(out[i].kept for i in range(len(odd) + len(junk), len(texts)))


def test_filter_keeps_rows_as_they_are(spark, documents):
    rows = documents([(None, prose(1)), (1, None), (1, prose(1)), (1, prose(1))]).selectExpr("*", "1 AS n_words", "2 AS row")
    kept = keep_good_documents(rows)
    assert kept.columns == rows.columns
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, rows.where("text IS NOT NULL").collect()))
    assert keep_good_documents(rows.limit(0)).count() == 0
