import random

from telemetra.llm.components import connected_components


def brute(links):
    group = {}
    for a, b in links:
        for x in (a, b):
            group.setdefault(x, {x})
        if group[a] is not group[b]:
            group[a] |= group[b]
            for x in group[b]:
                group[x] = group[a]
    return {x: min(g) for x, g in group.items()}


def test_components_equal_a_direct_union(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 140)] + [(500, x) for x in range(501, 560)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)] + [(7, 7), (3, 2), (2, 3), (3, 2)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {x: low for x, low in brute(links).items() if x != low}
    assert got == want


def test_no_links_and_null_links(spark):
    assert connected_components(spark.createDataFrame([(None, 1), (2, 2)], "a long, b long")).count() == 0
