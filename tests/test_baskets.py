"""FP-growth item sets, rules and pair counts against brute-force enumeration."""

from __future__ import annotations

import itertools
import math
import random

from souklake.jobs import baskets


def _tx(n=300, seed=2):
    rnd = random.Random(seed)
    items = [f"S{i}" for i in range(12)]
    weights = [30, 25, 20, 10, 8, 6, 5, 4, 3, 2, 1, 1]
    out = []
    for i in range(n):
        k = rnd.randint(0, 5)
        out.append((f"o{i}", sorted(set(rnd.choices(items, weights, k=k)))))
    return out


def _brute(tx, min_count):
    counts = {}
    for _, s in tx:
        for r in range(1, len(s) + 1):
            for c in itertools.combinations(s, r):
                counts[c] = counts.get(c, 0) + 1
    return {c: n for c, n in counts.items() if n >= min_count}


def test_itemsets_match_brute_force(spark):
    tx = _tx()
    df = spark.createDataFrame(tx, "order_id string, items array<string>")
    got = {tuple(r["items"]): r.freq for r in baskets.frequent_itemsets_frame(df, 0.05).collect()}
    assert got == _brute(tx, math.ceil(0.05 * len(tx)))


def test_rules_match_definitions(spark):
    tx = _tx()
    df = spark.createDataFrame(tx, "order_id string, items array<string>")
    model = baskets._model(df, 0.05, 0.2)
    freq = _brute(tx, math.ceil(0.05 * len(tx)))
    n = len(tx)
    want = {}
    for s, f in freq.items():
        if len(s) < 2:
            continue
        for c in s:
            ante = tuple(x for x in s if x != c)
            conf = f / freq[ante]
            if conf >= 0.2:
                want[(ante, c)] = (round(f / n, 9), round(conf, 9), round(conf / (freq[(c,)] / n), 9))
    got = {
        (tuple(sorted(r.antecedent)), r.consequent[0]): (round(r.support, 9), round(r.confidence, 9), round(r.lift, 9))
        for r in model.associationRules.collect()
    }
    assert got == want


def test_empty_baskets_count_as_transactions(spark):
    tx = [("a", ["X", "Y"]), ("b", ["X", "Y"]), ("c", []), ("d", [])]
    df = spark.createDataFrame(tx, "order_id string, items array<string>")
    got = {tuple(r["items"]): r.freq for r in baskets.frequent_itemsets_frame(df, 0.5).collect()}
    assert got == {("X",): 2, ("Y",): 2, ("X", "Y"): 2}
