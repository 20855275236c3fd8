"""Rules for addresses, and what hosts are known for; all addresses are made up for the test."""

import uuid

import pytest
from pyspark.sql import functions as F

from blotter.llm.host_reputation import domain_of, host_reputations, judge_hosts, judged_pages, keep_reputable, suffix_of

PROSE = "<p>" + " ".join(f"word{i}" for i in range(50)) + "</p>"


@pytest.fixture
def pages(spark, scratch):
    def store(rows):
        data = f"{scratch}/{uuid.uuid4().hex}"
        spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{data}/pages.parquet")
        return data

    return store


def test_parts_and_rules(spark, pages):
    cases = {
        "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "https://example.com/De/1": ("example.com", "/De/1", None, "allow"),
        "x://a.org/fr/#://b.net/": ("a.org", "/fr/", "org/fr/", "allow"),
        "http://net": ("net", "", None, "allow"),
        "http://x.net?a/b": ("x.net", "", None, "allow"),
        "http://x.net#a": ("x.net", "", None, "allow"),
        "a\n://ÄB.net\n/p": ("Äb.net\n", "/p", None, "allow"),
        "no address": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, PROSE) for i, url in enumerate(cases)]
    got = {r.page_id: tuple(r)[1:] for r in judged_pages(spark, pages(rows)).collect()}
    assert got == dict(enumerate(cases.values()))


def test_suffixes_and_domains(spark):
    hosts = {"a.b.example.com": ("com", "example.com"), "x.co.uk": ("co.uk", "x.co.uk"), "m.x.co.uk": ("co.uk", "x.co.uk"), "disco.uk": ("uk", "disco.uk"),
             "com": ("com", "com"), "": ("", ""), "example.com": ("com", "example.com")}
    rows = spark.createDataFrame([(h,) for h in hosts], "host string").select("host", suffix_of(F.col("host")), domain_of(F.col("host"))).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == hosts


def plain_reputations(counts):
    """The same shrinkage over dictionaries."""
    suffix = lambda host: host.split(".")[-1]
    domain = lambda host: ".".join(host.split(".")[-2:])
    prior = {None: sum(b for _, b in counts.values()) / sum(n for n, _ in counts.values())}
    for above, name in (lambda h: None, suffix), (suffix, domain), (domain, lambda h: h):
        groups = {}
        for host, (n, bad) in counts.items():
            old = groups.get(name(host), (0, 0, 0))
            groups[name(host)] = (old[0] + n, old[1] + bad, prior[above(host)])
        apart = sum(n * (b / n - p) ** 2 for n, b, p in groups.values())
        least, most = (sum(p * (1 - p) * w(n) for n, _, p in groups.values()) for w in (lambda n: 1, lambda n: n))
        strength = 1 / min(max((apart - least) / (most - least), 0.001), 0.999) - 1
        prior = {key: (p * strength + b) / (strength + n) for key, (n, b, p) in groups.items()}
    return prior


def test_reputations_equal_the_plain_version(spark):
    counts = {f"h{i}.d{i % 7}.{'com' if i % 7 < 4 else 'org'}": (1 + i * i % 40, (1 + i * i % 40) * (i % 7) // 8) for i in range(60)}
    rows = spark.createDataFrame([(h, n, b) for h, (n, b) in counts.items()], "host string, n long, bad long")
    got = {r.host: r.mean for r in host_reputations(rows).collect()}
    assert got == pytest.approx(plain_reputations(counts))


def test_bad_hosts_are_blocked_and_unsure_ones_are_not(spark, pages):
    rows = [(f"http://good{i % 50}.example.com/{i}", PROSE) for i in range(1000)]
    rows += [(f"http://thin.example.com/{i}", "<p>too short</p>") for i in range(400)]  # also a very busy host
    rows += [(f"http://m.casino-x.example.org/{i}", PROSE) for i in range(30)]
    rows += [("http://good1.example.com/once", "too short"), ("http://seldom.example.com/", None)]
    data = pages([(i, *row) for i, row in enumerate(rows)])
    blocked = {r.host for r in judged_pages(spark, data).collect() if r.verdict == "block"}
    assert blocked == {"thin.example.com", "m.casino-x.example.org"}
    table = spark.read.parquet(f"{data}/pages.parquet").selectExpr("*", "'x' AS host", "'y' AS rule", "true AS blocked")
    kept = keep_reputable(table)
    assert kept.columns == table.columns and kept.count() == 1002


def test_hosts_without_labels_and_empty_tables(spark, pages):
    outcomes = spark.createDataFrame([], "host string, bad boolean")
    some = spark.createDataFrame([("a.com", 1)], "host string, x int")
    assert judge_hosts(some, outcomes).collect() == [("a.com", 1, False)]
    assert judged_pages(spark, pages([])).collect() == []
