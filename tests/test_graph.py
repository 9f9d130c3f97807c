"""Connected components on long chains, stars and random graphs."""

from __future__ import annotations

import random

from souklake.operators.graph import component_labels, connected_components


def union_find(links):
    up = {}

    def root(x):
        up.setdefault(x, x)
        while up[x] != x:
            x = up[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        up[b] = a
    return {x: root(x) for x in up}


def test_a_long_chain_of_shared_keys_is_one_cluster(spark):
    edges = [(f"id-{i:03}", f"key-{k}") for i in range(300) for k in (i, i + 1)]
    rows = connected_components(spark.createDataFrame(edges, "entity string, key string")).collect()
    assert len(rows) == 300 and {r.component for r in rows} == {"id-000"}


def test_random_links_against_union_find(spark):
    r = random.Random(7)
    links = [(r.randrange(400), r.randrange(400)) for _ in range(260)] + [(1000, x) for x in range(900, 950)]
    expected = union_find([x for x in links if x[0] != x[1]])
    got = component_labels(spark.createDataFrame(links, "a long, b long")).collect()
    assert {x.node: x.component for x in got} == expected and len(got) == len(expected)


def test_missing_keys_link_nothing(spark):
    edges = spark.createDataFrame([("a", None), ("b", None), ("c", "k"), (None, "k")], "entity string, key string")
    assert [(x.entity, x.component) for x in connected_components(edges).collect()] == [("c", "c")]
    assert component_labels(spark.createDataFrame([], "a long, b long")).collect() == []
