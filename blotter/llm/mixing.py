"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to be taken ``target / source size``
times. Within the source the expected copies are summed in order, one random
offset is added, and a document is emitted once per whole number that its step
of the running sum crosses. Documents stand in order of size, so that the
taken words, and not only the taken documents, come near the target.

The running sum needs no pass over a whole source in one task: a source is cut
into slices of like size, the slices' counts give each slice its start, and rows
are numbered within their slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.tables import WORD, packed, read_corpus_table, settle, text_or_empty

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: A source gives at most this many times its own words.
MOST_COPIES = 2
#: Slices by hash within each size class, which split large groups of documents of one size.
HASHES = 64


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size) with ``target``: words to take from each source, none above its cap.

    Sources whose cap is small for their weight fill up first; what they cannot
    take is shared by the weights of the others. With the sources in order of
    cap over weight, those that fill up are a prefix, found by running sums.
    ``sizes`` has one row per source.
    """
    everything = Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.partitionBy(F.lit(0)).orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    weighted = (
        sizes.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS)))
        .withColumn("cap", F.col("source_size") * float(MOST_COPIES))
        .withColumn("wanted", F.sum("source_size").over(everything) * SHARE)
        .withColumn("left", F.col("wanted") - F.sum("cap").over(by_ratio) + F.col("cap"))
        .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(by_ratio) + F.col("weight"))
        .withColumn("full", F.col("cap") * F.col("open") <= F.col("left") * F.col("weight"))
    )
    unfilled = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    rest = F.col("wanted") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", rest * F.col("weight") / unfilled))
    return weighted.select("source", "source_size", target.alias("target"))


def draw_copies(documents: DataFrame, size: Column, key: Column) -> DataFrame:
    """(row, size, source_size, target, copies) for every row of ``documents``.

    ``row`` holds the input columns, ``copies`` says how often the mix takes the
    document. ``key`` is a hash that fixes the order among documents of one
    size, and with it the draw: reruns agree. A NULL source is a source of its own.
    """
    sized = documents.select(packed(documents).alias("row"), F.col("source"), size.alias("size"), key.alias("key"))
    classed = sized.withColumn("class", F.floor(F.log2(F.col("size") + 1) * 16)).withColumn("hash", F.pmod("key", F.lit(HASHES)))
    slice_key = ["source", "class", "hash"]
    slices = settle(classed.groupBy(*slice_key).agg(F.count("*").alias("n"), F.sum("size").alias("words")))
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")))
    in_order = Window.partitionBy("source").orderBy("class", "hash")
    starts = slices.withColumn("start", F.sum("n").over(in_order) - F.col("n")).select(*slice_key, "start").alias("s")
    same_slice = [F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}")) for c in slice_key]
    within = F.row_number().over(Window.partitionBy(*slice_key).orderBy("size", "key"))
    numbered = (
        classed.withColumn("within", within)
        .alias("d")
        .join(starts, same_slice)
        .select("d.row", "d.source", "d.size", (F.col("start") + F.col("within")).alias("number"))
        .alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("d.row", "d.size", "d.number", "t.source", "t.source_size", "t.target")
    )
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A multiple of 2^-20, so that adding it to a whole number is exact.
    offset = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / float(1 << 20)
    crossed = F.floor(offset + expected * F.col("number")) - F.floor(offset + expected * (F.col("number") - 1))
    return numbered.select("row", "size", "source_size", "target", F.least(crossed, F.lit(MOST_COPIES)).alias("copies"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: rows of ``documents``, each as often as it was drawn, with unchanged columns."""
    text = text_or_empty()
    drawn = draw_copies(documents, word_count(text), F.xxhash64("doc_id", text))
    return drawn.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def mixed_sources(spark: SparkSession, data: str) -> DataFrame:
    """How many words the mix takes from every document: 150 % of all words, sources weighted 3, 1, 2 in turn.

    ``size`` is the document's number of words (0 for a NULL text), ``target``
    what its source is to give, ``taken`` what the document gives, repeats counted.
    """
    text = text_or_empty()
    sized = settle(
        read_corpus_table(spark, data, "documents").select(
            "doc_id", "source", word_count(text).alias("size"), F.xxhash64("doc_id", text).alias("key")
        )
    )
    return draw_copies(sized, F.col("size"), F.col("key")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
