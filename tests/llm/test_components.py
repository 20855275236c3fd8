"""Components against a plain search, and the number of jobs they take."""

import random

from blotter.llm.components import connected_components


def plain_components(links):
    component = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return component


def found(spark, links):
    return sorted(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))


def test_components_equal_a_plain_search(spark):
    pick = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(2000, i) for i in range(2001, 2300)]
    links = [*chain, *star, *star, *((pick.randrange(400), pick.randrange(400)) for _ in range(250))]
    pick.shuffle(links)
    linked = [(a, b) for a, b in links if a != b]
    assert found(spark, links) == sorted(plain_components(linked).items())
    assert found(spark, []) == []


def test_few_jobs(spark):
    """The driver keeps the plan and the stages of every job, so few small steps have to do."""
    sc = spark.sparkContext
    sc.setJobGroup("components", "components")
    try:
        assert len(found(spark, [(1, i) for i in range(2, 500)])) == 499
        assert len(sc.statusTracker().getJobIdsForGroup("components")) <= 12
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
