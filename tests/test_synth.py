"""Synthetic orders: bounds, seed customers and SKUs, and repeatability."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from souklake.plans import synth
from souklake.sources import tables


def test_generated_orders(spark, small_dir):
    cust = tables.shoppers(spark, small_dir)
    skus = tables.sku_list(spark, small_dir)
    ts = dt.datetime(2024, 3, 6, 10)
    a = synth.generate_orders(cust, skus, ts, seed=1, n_orders=500)
    b = synth.generate_orders(cust.repartition(5), skus.repartition(3), ts, seed=1, n_orders=500)
    rows = a.collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, b.collect()))
    assert len({r.order_id for r in rows}) == 500
    known = {r.customer_id for r in cust.collect()}
    sku_set = {r.product_sku for r in skus.collect()}
    for r in rows:
        assert 1 <= len(r.products) <= 10 and set(r.products) <= sku_set
        assert r.customer_id in known
        t = dt.datetime.strptime(r.order_date, "%Y-%m-%d %H:%M:%S")
        assert ts - dt.timedelta(hours=1) <= t <= ts
    other = synth.generate_orders(cust, skus, ts + dt.timedelta(hours=1), seed=1, n_orders=10)
    assert not {r.order_id for r in other.collect()} & {r.order_id for r in rows}


def test_default_count_in_range():
    n = synth.default_order_count(0, dt.datetime(2024, 3, 6, 10))
    assert 2000 <= n <= 5000


def test_uses_whole_range(spark, small_dir):
    cust = tables.shoppers(spark, small_dir)
    skus = tables.sku_list(spark, small_dir)
    g = synth.generate_orders(cust, skus, dt.datetime(2024, 3, 6, 10), seed=2, n_orders=3000)
    sizes = {r[0] for r in g.select(F.size("products")).distinct().collect()}
    assert sizes == set(range(1, 11))
