"""Quality filtering by weak supervision: simple rules vote, and their accuracies are learnt from their agreement.

Each rule looks at one property of a text and votes good, bad or abstains. No
rule is trusted by itself: expectation-maximisation over the counts of all vote
patterns estimates how often each rule votes which way on good and on bad
documents, and a document stays when its posterior probability of being good is
at least one half. Everything that touches documents is a native Spark
expression; the fit sees only the table of vote patterns, whose size is bounded
by the number of rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import WORD, packed, read_corpus_table, settle, text_or_empty

#: Words per window when looking for repeated passages within a text.
WINDOW = 8
BAD, ABSTAIN, GOOD = 0, 1, 2
#: (measure, bad from, good up to): bad votes at or above the first bound, good votes at or below the second.
RULES = {
    "few_words": ("few_words", 1.0, 0.0),
    "symbols": ("symbols_per_word", 0.1, 0.02),
    "symbol_ends": ("symbol_ends_per_word", 0.05, 0.01),
    "other_characters": ("other_characters_per_letter", 0.16, 0.11),
    "repeated_lines": ("repeated_lines_per_line", 0.3, 0.05),
    "repeated_words": ("repeated_words_per_word", 0.3, 0.05),
    "shouting": ("capital_pairs_per_word", 0.5, 0.1),
    "word_length": ("word_length_off", 1.0, 0.0),
    "unfinished": ("words_per_stop", 80.0, 40.0),
}


def text_measures(text: Column) -> list[tuple[str, Column]]:
    """Named steps that measure a text; each may use the ones before it, so they are added one after another."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    window = lambda first, i: F.xxhash64(first, *[F.get(F.col("_hashes"), i + k) for k in range(1, WINDOW)])
    pairs = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.filter(
        "_pairs",
        lambda p, k: p["h"].eqNullSafe(F.get(F.col("_pairs"), k - 1)["h"]) | p["h"].eqNullSafe(F.get(F.col("_pairs"), k + 1)["h"]),
    )
    fresh = F.transform("_starts", lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("_starts"), k + 1) - at, F.lit(WINDOW))))
    return [
        ("_text", text),
        ("_hashes", F.transform(words, lambda w: F.xxhash64(w))),
        ("_lines", lines),
        ("n_words", F.size("_hashes").cast("long")),
        ("word_chars", F.length(F.regexp_replace("_text", r"[\x20\x09-\x0D]+", "")).cast("long")),
        ("n_symbols", F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long")),
        ("n_lines", F.size("_lines").cast("long")),
        ("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")),
        ("n_capital_pairs", F.regexp_count("_text", F.lit(r"\p{Lu}\p{Lu}")).cast("long")),
        ("n_symbol_ends", F.regexp_count("_text", F.lit(r"[#*$%&|<>](?=[\x20\x09-\x0D]|$)")).cast("long")),
        ("n_letters", F.regexp_count("_text", F.lit(r"\p{L}")).cast("long")),
        ("n_stops", F.regexp_count("_text", F.lit(r"[.!?](?=[\x20\x09-\x0D]|$)")).cast("long")),
        ("_windows", F.transform(F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0))), window)),
        ("_repeats", F.size(F.array_distinct("_windows")) < F.size("_windows")),
        ("_pairs", F.when(F.col("_repeats"), pairs)),
        ("_starts", F.when(F.col("_repeats"), F.sort_array(F.transform(twice, lambda p: p["i"])))),
        (
            "n_repeat_words",
            F.when(F.col("_repeats"), F.aggregate(fresh, F.lit(0), lambda a, b: a + b)).otherwise(0).cast("long"),
        ),
    ]


MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_capital_pairs", "n_symbol_ends", "n_letters", "n_stops", "n_repeat_words"]


def measured(documents: DataFrame) -> DataFrame:
    """(row, measures): the input columns as one struct beside the measures of their text; NULL counts as empty."""
    out = documents.select(packed(documents).alias("row"), text_or_empty().alias("_source"))
    for name, value in text_measures(F.col("_source")):
        out = out.withColumn(name, value)
    return out.select("row", *MEASURES)


def base_failed() -> Column:
    """Too short, or mostly repeated passages, whatever the rules say."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def votes() -> Column:
    """All rules' votes as one number with a base-3 digit for each rule."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    length = F.col("word_chars") / words
    measures = {
        "few_words": (F.col("n_words") < 20).cast("double"),
        "symbols_per_word": F.col("n_symbols") / words,
        "symbol_ends_per_word": F.col("n_symbol_ends") / words,
        "other_characters_per_letter": (F.col("word_chars") - F.col("n_letters")) / F.greatest(F.col("n_letters"), F.lit(1)),
        "repeated_lines_per_line": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_words_per_word": F.col("n_repeat_words") / words,
        "capital_pairs_per_word": F.col("n_capital_pairs") / words,
        "word_length_off": F.when(length.between(3, 10), 0.0).when(length.between(2, 14), 0.5).otherwise(1.0),
        "words_per_stop": F.col("n_words") / F.greatest(F.col("n_stops"), F.lit(1)),
    }
    number = F.lit(0)
    for measure, bad, good in RULES.values():
        x = measures[measure]
        number = number * 3 + F.when(x >= bad, BAD).when(x <= good, GOOD).otherwise(ABSTAIN)
    return number


def digits(pattern: int) -> list[int]:
    """The votes in a pattern, in the order of the rules."""
    return [pattern // 3**k % 3 for k in reversed(range(len(RULES)))]


def fit_rules(patterns: dict[int, int], steps: int = 50) -> tuple[float, list[list[float]]]:
    """(bias, weights): log-odds of a good document without votes, and what each rule's vote adds.

    ``patterns`` counts documents by vote pattern. Expectation-maximisation
    starts from rules that are right four times out of five and from mostly good
    documents. Pseudo-counts of that start keep rare votes from taking over.
    """
    total = max(1, sum(patterns.values()))
    start = {True: [0.02, 0.08, 0.9], False: [0.4, 0.1, 0.5]}
    good, tables = 0.85, {y: [start[y][:] for _ in RULES] for y in (True, False)}
    split = [(digits(p), n) for p, n in patterns.items()]
    strength = 0.01 * total + 1
    for _ in range(steps):
        sums = {y: [[strength * q for q in start[y]] for _ in RULES] for y in (True, False)}
        mass = strength * 0.85
        for given, n in split:
            odds = math.log(good / (1 - good)) + sum(math.log(tables[True][j][v] / tables[False][j][v]) for j, v in enumerate(given))
            p = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
            mass += n * p
            for j, v in enumerate(given):
                sums[True][j][v] += n * p
                sums[False][j][v] += n * (1 - p)
        good = mass / (total + strength)
        tables = {y: [[x / sum(row) for x in row] for row in sums[y]] for y in sums}
    weights = [[math.log(a / b) for a, b in zip(*rows)] for rows in zip(tables[True], tables[False])]
    return math.log(good / (1 - good)), weights


def good_probability(measures: DataFrame) -> Column:
    """Posterior probability that a document is good, as an expression over its measures.

    Counts the vote patterns of ``measures`` (at most 3 to the number of rules).
    """
    counted = measures.groupBy(votes().alias("votes")).count().collect()
    bias, weights = fit_rules({r["votes"]: r["count"] for r in counted})
    odds = F.lit(bias)
    for k, row in enumerate(weights):
        vote = F.floor(votes() / 3 ** (len(RULES) - 1 - k)) % 3
        odds = odds + F.get(F.array(*[F.lit(w) for w in row]), vote.cast("int"))
    return 1 / (1 + F.exp(-odds))


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass, with unchanged columns; empty and NULL texts are rejected."""
    table = settle(measured(documents))
    good = good_probability(table)
    return table.filter(~base_failed() & (good >= 0.5)).select("row.*")


def judged_documents(spark: SparkSession, data: str) -> DataFrame:
    """Measures and verdict for every document.

    ``base_failed`` marks texts under 20 words or with over 30 % of their words
    in repeated passages; ``kept`` also needs a posterior quality of one half or
    more. A NULL text has no words and fails.
    """
    table = settle(measured(read_corpus_table(spark, data, "documents").select("doc_id", "text")).select("row.doc_id", *MEASURES))
    good = good_probability(table)
    return table.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed().alias("base_failed"),
        (~base_failed() & (good >= 0.5)).alias("kept"),
        good.alias("good_probability"),
    )
