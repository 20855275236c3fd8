"""Groups against all pairs of shingle sets."""

import random
import re

from blotter.llm import near_duplicates
from blotter.llm.near_duplicates import grouped_documents, keep_first_of_groups, marked


def plain_groups(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for b, second in enumerate(sets):
        for a, first in enumerate(sets[:b]):
            if first and second and 100 * len(first & second) >= 75 * len(first | second):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return sets, group


def test_groups_equal_all_pairs(spark, stored, documents):
    pick = random.Random(1)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    texts = [None, "", " \n", "a b", "A  b", "a b c", "a b c"]
    for _ in range(6):
        base = [word() for _ in range(120)]
        for _ in range(12):  # edits at up to three places, so that some pairs lie below the threshold
            texts.append(" ".join(word() if i in pick.sample(range(120), 3) and pick.random() < 0.8 else w for i, w in enumerate(base)))
    sets, group = plain_groups(texts)
    out = {r.doc_id: r for r in grouped_documents(spark, stored(texts)).collect()}
    assert [(out[i].n_shingles, out[i].component_id) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]
    kept = keep_first_of_groups(documents(texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group))


def test_odd_rows(spark, documents):
    rows = documents([(1, "x y z"), (1, "x y z"), (None, "x y z"), (2, "x y z")]).selectExpr("*", "1 AS id", "2 AS row")
    kept = keep_first_of_groups(rows)
    assert kept.columns == rows.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "None"]
    assert keep_first_of_groups(rows.limit(0)).count() == 0


def test_rows_that_share_a_doc_id_go_by_their_own_texts(spark, documents):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "g h i j k l"), (3, "m n o p q r"), (3, "s t u v w x"), (2, ""), (2, None)]
    kept = keep_first_of_groups(documents(rows)).collect()
    assert sorted((r.doc_id, str(r.text)) for r in kept) == sorted((i, str(t)) for i, t in rows if (i, t) != rows[1])


def test_large_group_of_near_copies_equals_all_pairs(spark, stored):
    """Copies with changes of their own are mostly too different from each other, but not from the original."""
    pick = random.Random(8)
    original = [f"w{i}" for i in range(200)]
    texts = [" ".join(f"x{pick.random()}" if i in changed else w for i, w in enumerate(original)) for changed in (pick.sample(range(200), pick.randint(1, 9)) for _ in range(700))]
    texts += [" ".join(original), *(" ".join(f"y{i}-{j}" for j in range(60)) for i in range(50))]
    sets, group = plain_groups(texts)
    out = {r.doc_id: r for r in grouped_documents(spark, stored(texts)).collect()}
    assert [(out[i].n_shingles, out[i].component_id) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]
    assert 700 > group.count(0) > 400


def test_groups_are_whole_when_classes_send_few_partners_at_a_time(spark, stored, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MORE", 3)
    pick = random.Random(9)
    original = [f"w{i}" for i in range(200)]
    texts = [" ".join(f"x{pick.random()}" if i in changed else w for i, w in enumerate(original)) for changed in (pick.sample(range(200), pick.randint(3, 6)) for _ in range(150))]
    _, group = plain_groups(texts)
    out = {r.doc_id: r.component_id for r in grouped_documents(spark, stored(texts)).collect()}
    assert [out[i] for i in range(len(texts))] == group


def test_only_rows_with_a_key_and_few_others_are_marked(spark):
    rows = spark.range(100_000).selectExpr("id AS doc_id", "id * 7 AS text_key", "'x' AS text")
    out = marked(rows, rows.filter("doc_id % 50 = 0"), ["doc_id", "text_key"])
    assert out.columns == [*rows.columns, "perhaps"] and out.count() == 100_000
    assert out.filter("perhaps AND doc_id % 50 = 0").count() == 2000
    assert out.filter("perhaps").count() < 12_000
    assert marked(rows, rows.limit(0), ["doc_id", "text_key"]).filter("perhaps").count() == 0
