"""Linked customers against union-find, and products bought together against plain counting."""

import pytest
from helpers import rows
from storelytics.operators.components import connected_groups
from storelytics.operators.shares import share_borders


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in list(parent)}


def test_connected_groups(spark):
    """A long chain, a star, a repeated link, a link to itself and a pair."""
    links = [(f"c{k:03}", f"c{k + 1:03}") for k in range(200)] + [("hub", f"s{k}") for k in range(100)]
    links += [("hub", "s1"), ("alone", "alone"), ("é", "z"), (None, "z")]
    got = {r.node: r.first for r in connected_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    groups = union_find([link for link in links if None not in link])
    assert {**groups, **got} == groups and set(groups) - set(got) == {x for x in groups if groups[x] == x}


@pytest.mark.parametrize("values", [[], [5], [1, 1, 1, 1, 1, 1, 2], list(range(11)), [3] * 40 + [1, 2, 9], [None, 4, 4, 7]])
def test_share_borders(spark, values):
    got = share_borders(spark.createDataFrame([(v,) for v in values], "v long").repartition(3), "v", 5)
    known = sorted(v for v in values if v is not None)
    assert got == ([known[-(-len(known) * k // 5) - 1] for k in range(1, 5)] if known else [])
