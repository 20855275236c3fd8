"""Places of secrets, and what ownership decides. All credentials here are made up for the test."""

import hashlib

from blotter.llm.secrets import redact_secrets, scanned_documents

HEX = "0123456789abcdef" * 2
BARE = "Zk3vQ9xLm2Tr8Wb5Nc7Yd"


def test_spans_and_checksums(spark, stored):
    texts = [None, "", 'é API_KEY = "abcd1234" x', "password: short", f"token={HEX}", "AKIAABCDEFGHIJKL12"]
    out = {r.doc_id: r for r in scanned_documents(spark, stored(texts)).collect()}
    spans = ["", "", "assign:2:21", "", "assign:0:38,hex:6:38", "access:0:18"]
    assert [out[i].spans for i in range(6)] == spans
    assert [out[i].base_sha256 for i in range(6)] == [hashlib.sha256(s.encode()).hexdigest() for s in spans]


def test_copied_examples_differ_from_owned_secrets(spark, documents):
    rows = [(i, f"see password=example12 and {BARE}", f"owner{i}") for i in range(6)] + [(9, "password=mine12345 Qk3vQ9xLm2Tr8Wb5Nc7Ye", "owner1"), (10, None)]
    out = {r.doc_id: r.text for r in redact_secrets(documents(rows)).collect()}
    assert out[0] == f"see <example> and {BARE}"
    assert out[9] == "<secret> <secret>"
    assert out[10] is None
    assert redact_secrets(documents([(1, "x")]).limit(0)).count() == 0


def test_examples_in_very_many_documents_of_one_owner(spark, documents):
    live = "Qk3vQ9xLm2Tr8Wb5Nc7Ye"
    rows = [(i, f"page {i}: password=example12 and {BARE}", "manual") for i in range(120)]
    rows += [(i, f"password=mine12345 {live}", "mirror") for i in range(200, 320)]  # one document, copied
    out = {r.doc_id: r.text for r in redact_secrets(documents(rows)).collect()}
    assert out[7] == f"page 7: <example> and {BARE}"
    assert out[207] == "<secret> <secret>"
