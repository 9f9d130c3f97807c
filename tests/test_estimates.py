"""Approximate figures stay within their error bounds against exact answers;
the stratified sample keeps its size bounds and is repeatable."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from souklake.functions.columns import normalize_sku, trim_lower
from souklake.jobs import sales
from souklake.operators.frames import clean_orders, first_delivery
from souklake.sources import tables


def test_distinct_estimates_within_five_percent(spark, mid_dir):
    o = clean_orders(tables.order_feed(spark, mid_dir))
    exact = {
        r.order_day: (r.c, r.s)
        for r in o.select(F.to_date("order_time").alias("order_day"), "customer_id", F.explode_outer(F.transform("products", normalize_sku)).alias("k"))
        .groupBy("order_day")
        .agg(F.count_distinct("customer_id").alias("c"), F.count_distinct("k").alias("s"))
        .collect()
    }
    got = {r.order_day: (r.customers, r.skus) for r in sales.approx_distinct_customers_per_day(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for d, (c, s) in exact.items():
        assert abs(got[d][0] - c) <= 0.05 * c and abs(got[d][1] - s) <= 0.05 * s


def test_quantiles_within_rank_error(spark, mid_dir):
    totals = sales.order_totals_asof(clean_orders(tables.order_feed(spark, mid_dir)), tables.catalog_cards(spark, mid_dir))
    values = {}
    for r in totals.select(F.to_date("order_time").alias("d"), F.col("value").cast("double").alias("v")).collect():
        values.setdefault(r.d, []).append(r.v)
    for r in sales.approx_order_value_quantiles(spark, mid_dir).collect():
        vs = sorted(values[r.order_day])
        assert r.orders == len(vs)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = vs[max(0, math.ceil((q - 0.01) * len(vs)) - 1)]
            hi = vs[min(len(vs) - 1, math.ceil((q + 0.01) * len(vs)) - 1)]
            assert lo <= got <= hi


def test_heavy_hitters(spark, mid_dir):
    units = (
        first_delivery(tables.order_feed(spark, mid_dir))
        .select(F.explode("products").alias("k"))
        .where(F.col("k").isNotNull())
        .groupBy(normalize_sku("k").alias("k"))
        .count()
        .collect()
    )
    n = sum(r["count"] for r in units)
    got = {r.product_sku: r.units for r in sales.approx_top_skus(spark, mid_dir).collect()}
    for r in units:
        if r["count"] >= 0.01 * n:
            assert abs(got[r.k] - r["count"]) <= 0.001 * n
        if r["count"] < 0.009 * n:
            assert r.k not in got


def test_stratified_sample_bounds_and_repeatability(spark, mid_dir):
    s1 = sales.stratified_order_sample(spark, mid_dir, fraction=0.05, seed=3)
    s2 = sales.stratified_order_sample(spark, mid_dir, fraction=0.05, seed=3)
    a = sorted(r.order_id for r in s1.collect())
    assert a == sorted(r.order_id for r in s2.collect()) and len(a) == len(set(a))
    sizes = {
        r.s: r.n
        for r in clean_orders(tables.order_feed(spark, mid_dir)).groupBy(trim_lower("city").alias("s")).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    got = {r.stratum: r.k for r in s1.groupBy("stratum").agg(F.count(F.lit(1)).alias("k")).collect()}
    for s, n in sizes.items():
        k = got.get(s, 0)
        assert abs(k - 0.05 * n) <= 3 * math.sqrt(0.05 * n * 0.95) + 1
        assert k == math.floor(0.05 * n + 0.5)
