"""Connected components against a plain search."""

import random

from ledgerlane.operators.components import connected_components


def plainly(edges):
    group = {n: n for e in edges for n in e if None not in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a is not None and b is not None and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_equals_plain_search(spark):
    rng = random.Random(2)
    chain = list(range(1000, 1300))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(0, n) for n in range(1, 200)]
    edges += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)] + [(5, 5), (3, 0), (None, 7)]
    got = connected_components(spark.createDataFrame(edges, "u long, x long")).collect()
    expected = plainly([e for e in edges if e[0] != e[1]])
    assert {r.node: r.component for r in got} == expected
    assert len(got) == len(expected)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
