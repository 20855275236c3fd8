"""Finding credentials, and telling live-looking ones from copied examples by who owns them.

Patterns find candidates in every text. Their hashes are counted over the whole
corpus by distinct repositories and owners: an example from a manual is copied
by many owners or through very many repositories of one, a live credential stays
in few. Exact copies of a document count as one repository, so that copying a
document does not turn its credentials into examples of that kind. The counts
then decide about bare tokens, which look random but carry no keyword: one that
also occurs as a credential somewhere, or that is not copied, is a secret as well.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import packed, read_corpus_table, settle

#: Kind, pattern, group that holds the secret, and its least length; kinds in the order that breaks ties.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
]
BASE_KINDS = [kind for kind, *_ in PATTERNS]
#: Random-looking words without a keyword: long, with a digit, a capital and a small letter.
BARE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}(?![A-Za-z0-9+/_=-])")
#: A credential held by this many owners or more is a widely copied example.
COPIED_OWNERS = 4
#: So is one in this many repositories or more, whoever owns them; one owner may well use a live one in several.
COPIED_REPOSITORIES = 100

FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("hash", pa.int64())]))


def find_candidates(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, secret) in order of start, then kind; bare tokens only outside the other spans."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        found += [(m.start(), rank, m.end(), kind, m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    taken = sorted((start, end) for start, _, end, *_ in found)
    at = reach = 0
    for m in BARE.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            reach, at = max(reach, taken[at][1]), at + 1
        random = re.search(r"[0-9]", m[0]) and re.search(r"[A-Z]", m[0]) and re.search(r"[a-z]", m[0])
        if reach <= m.start() and random:
            found.append((m.start(), len(PATTERNS), m.end(), "bare", m[0]))
    return [(kind, start, end, secret) for start, _, end, kind, secret in sorted(found)]


def digest(secret: str) -> int:
    """A 64-bit hash: secrets themselves never leave their text."""
    return int.from_bytes(hashlib.sha256(secret.encode()).digest()[:8], "little", signed=True)


def with_candidates(documents: DataFrame) -> DataFrame:
    """(row_id, doc_id, source, text_key, found): the candidates of every text; NULL counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": k, "start": a, "end": b, "hash": digest(s)} for k, a, b, s in find_candidates(text or "")]
                for text in batch["text"].to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, FOUND)], names=["row_id", "doc_id", "source", "text_key", "found"])

    rows = documents.select(
        "row_id", F.col("doc_id").cast("long"), F.col("source").cast("string"), F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text")
    )
    return rows.mapInArrow(scan, "row_id long, doc_id long, source string, text_key long, found array<struct<kind string, start long, end long, hash long>>")


def ownership(candidates: DataFrame) -> DataFrame:
    """(hash, repositories, owners, credential) over rows of (hash, kind, repository, owner, text_key).

    ``credential`` says whether the secret ever stood behind a keyword or in a known format. A NULL owner
    counts as one owner. Repositories with the same text count once.
    """
    owners = candidates.groupBy("hash", F.coalesce("owner", F.lit("")).alias("owner")).agg(F.max(F.col("kind") != "bare").alias("credential"))
    originals = candidates.groupBy("hash", "text_key").agg(F.min("repository").alias("repository")).select("hash", "repository").distinct()
    counted = owners.select("hash", F.lit(0).alias("repositories"), F.lit(1).alias("owners"), "credential").unionByName(
        originals.select("hash", F.lit(1).alias("repositories"), F.lit(0).alias("owners"), F.lit(False).alias("credential"))
    )
    return counted.groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.sum("owners").alias("owners"), F.max("credential").alias("credential"))


def judged_spans(documents: DataFrame) -> DataFrame:
    """(row_id, doc_id, spans): per row its secrets as (start, rank, kind, end, copied), in order.

    ``documents`` has row_id, doc_id (the repository), source (its owner) and text. ``copied`` marks
    examples that many owners or very many repositories hold. Bare tokens stay only where they are credentials elsewhere or not copied.
    """
    table = settle(with_candidates(documents))
    each = table.select("row_id", F.col("doc_id").alias("repository"), F.col("source").alias("owner"), "text_key", F.explode("found").alias("f")).select(
        "row_id", "repository", "owner", "text_key", "f.*"
    )
    judged = each.join(ownership(each), "hash").withColumn(
        "copied", (F.col("owners") >= COPIED_OWNERS) | (F.col("repositories") >= COPIED_REPOSITORIES)
    )
    rank = F.array_position(F.array(*map(F.lit, BASE_KINDS)), F.col("kind"))
    spans = (
        judged.filter("kind <> 'bare' OR credential OR NOT copied")
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", F.when(rank > 0, rank).otherwise(9).alias("rank"), "kind", "end", "copied"))).alias("spans"))
    )
    return table.select("row_id", "doc_id").join(spans, "row_id", "left").withColumn("spans", F.coalesce("spans", F.array()))


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret replaced: ``<example>`` for widely copied ones, ``<secret>`` for the others.

    Overlapping spans are replaced together. Other columns and texts without secrets stay as they are.
    """
    rows = settle(documents.select(packed(documents).alias("row")).withColumn("row_id", F.monotonically_increasing_id()))
    columns = [F.col(f"row.{c}").alias(c) for c in ("doc_id", "source", "text")]
    spans = judged_spans(rows.select("row_id", *columns)).filter(F.size("spans") > 0).select("row_id", "spans")

    @F.udf("string")
    def replaced(text, spans):
        if not spans:
            return text
        out, end, live = [], 0, False
        for s in spans:
            if s["start"] >= end:
                out += [text[end : s["start"]], "<example>"]
            live = not s["copied"] or (live and s["start"] < end)
            out[-1] = "<secret>" if live else "<example>"
            end = max(end, s["end"])
        return "".join([*out, text[end:]])

    text = replaced("row.text", "spans")
    return rows.join(spans, "row_id", "left").select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns])


def scanned_documents(spark: SparkSession, data: str) -> DataFrame:
    """The secrets of every document: counts by kind, a checksum of their places, and all spans.

    ``spans`` lists ``kind:start:end`` in code points, with the ``bare`` tokens that ownership counts add.
    ``n_copied`` counts spans that are widely copied examples. A NULL text has no secrets.
    """
    rows = read_corpus_table(spark, data, "documents").withColumn("row_id", F.monotonically_increasing_id())
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "bare")
    return judged_spans(rows).select(
        "doc_id",
        *map(of_kind, BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["copied"])).cast("long").alias("n_copied"),
    )
