"""Frame operators against brute-force Python versions on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from souklake.operators.graph import connected_components
from souklake.operators.history import asof_join, change_points, gap_stats, intervals
from souklake.operators.ranking import global_index, ntile_of_index


def _events(n=400, seed=1):
    rnd = random.Random(seed)
    rows = []
    base = dt.datetime(2024, 3, 4)
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(1, 12)}"
        t = base + dt.timedelta(seconds=rnd.randint(0, 5 * 86400))
        rows.append((key, t, f"o{i:04d}", rnd.choice(["tunis", "sfax", "sousse"])))
    # Repeated rows and a tie on time change nothing.
    rows += rows[:5]
    rows.append(("k1", base + dt.timedelta(days=1), "o9998", "sfax"))
    rows.append(("k1", base + dt.timedelta(days=1), "o9999", "tunis"))
    return rows


def _brute_changes(rows):
    out = set()
    by = {}
    for k, t, o, v in sorted(set(rows), key=lambda r: (r[0], r[1], r[2])):
        if by.get(k, object()) != v:
            out.add((k, t, v))
        by[k] = v
    return out


def test_change_points_match_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, o string, v string")
    got = {(r.k, r.t, r.v) for r in change_points(df, "k", "t", "o", "v").collect()}
    assert got == _brute_changes(rows)


def test_intervals_chain(spark):
    rows = [("a", dt.datetime(2024, 1, d), str(d), v) for d, v in [(1, 1), (3, 2), (7, 1)]]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, o string, v long")
    got = sorted((tuple(r) for r in intervals(df, "k", "t", "v").collect()), key=lambda r: r[2])
    assert got == [
        ("a", 1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3), False),
        ("a", 2, dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 7), False),
        ("a", 1, dt.datetime(2024, 1, 7), None, True),
    ]


def test_gap_stats_match_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, o string, v string")
    got = {r.k: (r.gaps, round(r.mean_gap_seconds, 6), r.min_gap_seconds, r.max_gap_seconds) for r in gap_stats(df, "k", "t", "o").collect()}
    want = {}
    for k in {r[0] for r in rows}:
        ts = sorted((r[1], r[2]) for r in rows if r[0] == k)
        gaps = [int((b[0] - a[0]).total_seconds()) for a, b in zip(ts, ts[1:])]
        if gaps:
            want[k] = (len(gaps), round(sum(gaps) / len(gaps), 6), min(gaps), max(gaps))
    assert got == want


def test_global_index_and_ntile(spark):
    rnd = random.Random(4)
    vals = [(f"c{i:03d}", rnd.randint(0, 20)) for i in range(103)]
    df = spark.createDataFrame(vals, "c string, v long")
    idx = global_index(df, [F.col("v").asc(), F.col("c").asc()], "i", partitions=7)
    got = {r.c: (r.i, r.b) for r in idx.select("c", "i", ntile_of_index("i", F.lit(len(vals)), 5).alias("b")).collect()}
    order = sorted(vals, key=lambda x: (x[1], x[0]))
    q, r = divmod(len(vals), 5)
    sizes = [q + 1] * r + [q] * (5 - r)
    buckets = [b + 1 for b, s in enumerate(sizes) for _ in range(s)]
    assert got == {c: (i, buckets[i]) for i, (c, _) in enumerate(order)}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(7)
    edges = [(f"e{rnd.randint(0, 60):02d}", f"k{rnd.randint(0, 45)}") for _ in range(70)]
    edges += [("e99", "hub")] + [(f"e{i:02d}", "hub") for i in range(0, 60, 10)]
    got = {r.entity: r.component for r in connected_components(spark.createDataFrame(edges, "entity string, key string")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e, k in edges:
        a, b = find(e), find("#" + k)
        parent[a] = b
    groups = {}
    for e, _ in edges:
        groups.setdefault(find(e), []).append(e)
    want = {e: min(m) for m in groups.values() for e in m}
    assert got == want


def test_asof_join_picks_version_in_force(spark):
    versions = spark.createDataFrame(
        [("A", 10, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5)), ("A", 12, dt.datetime(2024, 1, 5), None)],
        "sku string, price long, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    events = spark.createDataFrame(
        [("A", dt.datetime(2023, 12, 31)), ("A", dt.datetime(2024, 1, 2)), ("A", dt.datetime(2024, 1, 5)), ("B", dt.datetime(2024, 1, 2)), (None, dt.datetime(2024, 1, 2))],
        "sku string, t timestamp_ntz",
    )
    got = sorted(((r.sku, r.t.day, r.price) for r in asof_join(events, versions, "sku", "t", ["price"]).collect()), key=repr)
    assert got == sorted([("A", 31, None), ("A", 2, 10), ("A", 5, 12), ("B", 2, None), (None, 2, None)], key=repr)


def test_identity_clusters_on_the_seed_match_union_find(spark, mid_dir):
    from souklake.jobs.customers import customer_identity_clusters
    from souklake.sources import tables

    seed = tables.shoppers(spark, mid_dir).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in seed:
        find(r.customer_id)
        email = (r.email or "").strip().lower()
        phone = (r.phone or "").replace(" ", "")
        for key in (f"e:{email}" if email.strip() else None, f"p:{phone}" if phone.strip() else None):
            if key:
                parent[find(r.customer_id)] = find(key)
    members = {}
    for r in seed:
        members.setdefault(find(r.customer_id), []).append(r.customer_id)
    want = {c: (min(m), len(m)) for m in members.values() for c in m}
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customer_identity_clusters(spark, mid_dir).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())
