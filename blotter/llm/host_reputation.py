"""Filtering pages by the reputation of their hosts.

Some pages are labelled good or bad. A host with few of them says little about
itself, so its share of bad pages is shrunk towards that of its registered domain,
which is shrunk towards that of its suffix, and this towards that of all pages. How
strongly is learnt from the labels themselves: where hosts of one domain differ
little, the domain counts for much. A host is blocked when its share of bad pages is
high beyond reasonable doubt. Fixed rules for hosts and paths come before all that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import WORD, packed, read_corpus_table, settle

#: Verdicts for a host with all its subdomains, and the start of a path; the longest rule that fits counts.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: A host goes if even the lower bound of its share of bad pages, this many standard deviations down, exceeds this.
MOST_BAD = 0.5
DEVIATIONS = 1.645
#: Second-level names under a country's suffix that belong to the suffix, as in ``co.uk``.
SHARED_NAMES = ("ac", "co", "com", "edu", "gov", "net", "org")
#: A page is labelled bad if its address names one of these trades, ...
BAD_TRADES = ("adult", "bets", "casino", "pills", "spam", "xxx")
#: ... if it has fewer words than this, or if fewer than this share of its words differ.
LEAST_WORDS = 20
LEAST_DISTINCT = 0.1
#: Hosts with more than this share of all pages are joined apart from the others; there are at most as many as it fits into 1.
BUSY_SHARE = 0.001


def host_of(url: Column) -> Column:
    """From ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty where there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[\s\S]*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^[\s\S]*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule for the host or a domain above it whose path begins the page's, else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def suffix_of(host: Column) -> Column:
    """The last name of a host, with the one before it where a country shares its suffix (``co.uk``)."""
    return F.regexp_extract(host, rf"((?:(?<![^.])(?:{'|'.join(SHARED_NAMES)})\.)?[a-z]{{2}}|[^.]*)$", 1)


def domain_of(host: Column) -> Column:
    """The registered domain: one name more than the suffix."""
    rest = F.substr(host, F.lit(1), F.greatest(F.length(host) - F.length(suffix_of(host)) - 1, F.lit(0)))
    return F.concat_ws(".", F.nullif(F.substring_index(rest, ".", -1), F.lit("")), suffix_of(host))


def bad_page(url: Column, html: Column) -> Column:
    """Whether a page is bad by itself: from its address, and from how many and how varied words it shows."""
    shown = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    words = F.regexp_extract_all(shown, F.lit(f"({WORD})"), F.lit(1))
    poor = (F.size(words) < LEAST_WORDS) | (F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words))
    return F.coalesce(F.lower(url).rlike("|".join(BAD_TRADES)), F.lit(False)) | poor


def prior_strength(groups: DataFrame) -> float:
    """How many labelled pages the priors of ``groups`` (prior, n, bad) are worth, by the method of moments.

    The more the groups' shares of bad pages differ from their priors beyond chance, the less.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    apart = F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2)
    apart, least, most = (v or 0.0 for v in groups.agg(F.sum(apart), F.sum(chance), F.sum(chance * F.col("n"))).first())
    alike = (apart - least) / (most - least) if most > least else 0.0
    return 1 / min(max(alike, 0.001), 0.999) - 1


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """(host, n, mean, bound) of each host's share of bad pages, from ``outcomes``: one row (host, n, bad) a host.

    ``n`` labelled pages with ``bad`` bad ones turn the beta prior that a level takes from the level above
    into its posterior, whose mean is the prior of the level below. ``bound`` is the lower end of Wilson's
    interval for the posterior, which stays wide where there is little to go by.
    """
    named = settle(outcomes.where("n > 0").withColumns({"suffix": suffix_of(F.col("host")), "domain": domain_of(F.col("host"))}))
    n, bad = named.agg(F.sum("n"), F.sum("bad")).first()
    above = None
    for key, name in (None, "suffix"), ("suffix", "domain"), ("domain", "host"):
        groups = named.groupBy(*filter(None, [key, name])).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = settle(groups.join(above, key) if key else groups.withColumn("prior", F.lit(bad / n if n else 0.0)))
        strength = prior_strength(groups)
        a = F.col("prior") * strength + F.col("bad")
        b = (1 - F.col("prior")) * strength + F.col("n") - F.col("bad")
        posterior = groups.select(name, "n", a.alias("a"), b.alias("b"))
        above = posterior.select(name, (F.col("a") / (F.col("a") + F.col("b"))).alias("prior"))
    size, mean, square = F.col("a") + F.col("b"), F.col("a") / (F.col("a") + F.col("b")), DEVIATIONS * DEVIATIONS
    apart = DEVIATIONS * F.sqrt(mean * (1 - mean) / size + square / (4 * size * size))
    return posterior.select("host", "n", mean.alias("mean"), ((mean + square / (2 * size) - apart) / (1 + square / size)).alias("bound"))


def judge_hosts(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``pages`` plus ``blocked``: whether their ``host`` is bad beyond reasonable doubt by ``outcomes`` (host, bad).

    Hosts without labelled pages are not blocked. The few busiest hosts are looked up without a
    shuffle, so that a host with a third of all pages keeps no task busier than the others.
    """
    counts = outcomes.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
    judged = settle(host_reputations(counts).select("host", "n", (F.col("bound") > MOST_BAD).alias("blocked")))
    most = BUSY_SHARE * (judged.agg(F.sum("n")).first()[0] or 0)
    busy = judged.filter(F.col("n") > most).select("host", F.col("blocked").alias("_busy"))
    # Pages of busy hosts are dealt out over keys that no host has.
    elsewhere = F.concat(F.lit("/"), F.floor(F.rand(0) * 4096))
    keyed = pages.join(F.broadcast(busy), "host", "left").withColumn("_host", F.when(F.col("_busy").isNull(), F.col("host")).otherwise(elsewhere))
    others = judged.filter(F.col("n") <= most).select(F.col("host").alias("_host"), F.col("blocked").alias("_other"))
    return keyed.join(others, "_host", "left").select(*[F.col(f"`{c}`") for c in pages.columns], F.coalesce("_busy", "_other", F.lit(False)).alias("blocked"))


def keep_reputable(pages: DataFrame) -> DataFrame:
    """The rows of ``pages`` (url, html and any other columns) that no rule and no bad reputation blocks."""
    row = pages.select(packed(pages).alias("row"), host_of(F.col("url")).alias("host"), fitting_rule(host_of(F.col("url")), path_of(F.col("url"))).alias("rule"))
    outcomes = pages.select(host_of(F.col("url")).alias("host"), bad_page(F.col("url"), F.col("html")).alias("bad"))
    return judge_hosts(row, outcomes).filter(_verdict() == "allow").select("row.*")


def _verdict() -> Column:
    by_rule = F.create_map(*[F.lit(v) for item in RULES.items() for v in item])[F.col("rule")]
    return F.coalesce(by_rule, F.when(F.col("blocked"), "block").otherwise("allow"))


def judged_pages(spark: SparkSession, data: str) -> DataFrame:
    """Whether to allow or block every page, by the longest fitting rule, else by its host's reputation.

    A NULL url, or one without ``://``, has an empty host and path, and shares one reputation with all
    such pages. Every page counts as labelled, by its address and its words.
    """
    pages = read_corpus_table(spark, data, "pages")
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(F.col("host"), F.col("path")))
    outcomes = pages.select(host.alias("host"), bad_page(F.col("url"), F.col("html")).alias("bad"))
    return judge_hosts(rows, outcomes).select("page_id", "host", "path", "rule", _verdict().alias("verdict"))
