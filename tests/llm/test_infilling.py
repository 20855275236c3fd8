"""Cuts, forms and exact restoration of texts with a missing middle."""

import hashlib
import random
import re

import pytest

from blotter.llm.infilling import TextBlocks, fill_in_middle, infilled_documents, rearrange_documents


def plain_version(doc_id, text):
    """Cuts by listing all units."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        form, chars, output = "plain", (None, None), text
    elif h[3] % 100 < 20:
        form, chars, output = "spm", (len(prefix), len(middle)), f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        form, chars, output = "psm", (len(prefix), len(middle)), f"<P>{prefix}<S>{suffix}<M>{middle}"
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    return (doc_id, len(units), form, *chars, sha(output), sha(text))


def made_up_text(draw, length):
    return "".join(draw.choice("ab Z\n<>PSMé€😀1") for _ in range(length))


@pytest.mark.parametrize("block", [1, 3, 64])
def test_every_unit_is_found_in_its_block(block):
    draw = random.Random(block)
    for text in ["", "a", "é", "word" * 100, *(made_up_text(draw, n) for n in range(1, 60))]:
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        blocks = TextBlocks(text.encode(), block)
        assert blocks.n_units == len(units)
        for k in range(len(units) + 1):
            before = "".join(units[:k])
            assert blocks.start_of(k) == (len(before.encode()), len(before))


def test_documents_equal_the_plain_version(spark, stored):
    draw = random.Random(5)
    texts = [None, "", " ", "a<P>b", "<<S", "x" * 300_000, "ü, " * 100_000, "same", "same", *(made_up_text(draw, n) for n in range(200))]
    rows = [*enumerate(texts), (3, "repeated id"), (None, "no id"), (None, None)]
    got = infilled_documents(spark, stored(rows)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted((plain_version(*row) for row in rows), key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_texts_are_rearranged_in_place(spark, documents):
    docs = documents(["one two three", None]).selectExpr("*", "'old' AS form", "1 AS _filled_too")
    out = rearrange_documents(docs).orderBy("doc_id").collect()
    assert out[0].text == fill_in_middle("one two three", "1:0")[4] and out[0].source == "web"
    assert (out[1].text, out[1].form) == ("", "plain")
    assert sorted(rearrange_documents(docs).columns) == sorted(docs.columns)


def test_empty_table(spark, stored):
    assert infilled_documents(spark, stored([])).collect() == []
