"""Model jobs: the forecast equals a direct least-squares fit, recommendations
beat popularity on held-out purchases, segments cover every customer once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from souklake.jobs import models


def test_forecast_matches_least_squares(spark, mid_dir):
    daily = models.daily_units_by_subcategory(spark, mid_dir).collect()
    series = {}
    for r in daily:
        series.setdefault(r.subcategory, []).append((r.day, r.units))
    got = {r.subcategory: r.units_forecast for r in models.demand_forecast(spark, mid_dir).collect()}
    for sub, pts in series.items():
        pts = sorted(pts)[-7:]
        x = np.array([(d - pts[-1][0]).days for d, _ in pts], dtype=float)
        y = np.array([u for _, u in pts], dtype=float)
        slope, intercept = np.polyfit(x, y, 1)
        assert abs(got[sub] - max(intercept + slope, 0.0)) < 1e-6 * max(1.0, abs(intercept))


def test_forecast_ignores_orders_dated_after_the_last_landing(spark, small_dir, work):
    feed = spark.read.parquet(f"{small_dir}/order_feed.parquet")
    # An order made up for this test: copied from a real row, dated months ahead.
    ahead = feed.where("size(products) > 0").limit(1).withColumns({"order_id": F.lit("ahead"), "order_date": F.lit("2031-06-01 10:00:00")})
    feed.unionByName(ahead).write.parquet(f"{work}/order_feed.parquet")
    spark.read.parquet(f"{small_dir}/catalog_cards.parquet").write.parquet(f"{work}/catalog_cards.parquet")
    rows = lambda folder: sorted(map(tuple, models.demand_forecast(spark, folder).collect()))
    assert rows(work) == rows(small_dir) != []


def test_segments_cover_customers_once(spark, mid_dir):
    seg = models.customer_segments(spark, mid_dir, k=4)
    rows = seg.collect()
    assert len(rows) == len({r.customer_id for r in rows})
    assert {r.segment for r in rows} == {0, 1, 2, 3}


def test_best_items_come_from_all_blocks(spark, monkeypatch):
    """Equal to a full multiplication, with several blocks and tasks on either side."""
    for name, size in {"USER_BLOCK": 16, "ITEM_BLOCK": 9, "ITEM_SHARE": 40}.items():
        monkeypatch.setattr(models, name, size)
    rng = np.random.default_rng(1)
    users, items = rng.normal(size=(50, 4)).astype("float32"), rng.normal(size=(100, 4)).astype("float32")
    frame = lambda m: spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(m)], "id int, features array<float>")
    got = {(r.user, r["rank"]): r.item for r in models.best_items(frame(users), frame(items), 10).collect()}
    best = np.argsort(-(users @ items.T), axis=1)[:, :10]
    assert got == {(u, k + 1): i for u, row in enumerate(best.tolist()) for k, i in enumerate(row)}
    few = models.best_items(frame(users), frame(items[:3]), 10)  # fewer items than asked for
    assert few.count() == 150


def test_recommendations_beat_random_on_held_out_orders(spark, mid_dir):
    from souklake.operators.frames import clean_orders
    from souklake.sources import tables

    o = clean_orders(tables.order_feed(spark, mid_dir)).where(F.col("customer_id").isNotNull())
    held = F.pmod(F.xxhash64("order_id"), F.lit(5)) == 0
    def items(df):
        return df.select("customer_id", F.explode("products").alias("sku")).where(F.col("sku").isNotNull())

    train, test = items(o.where(~held)), items(o.where(held))
    recs = models.recommend(train.select("customer_id", F.replace("sku", F.lit(" "), F.lit("")).alias("sku")), top=10)
    rows = recs.collect()
    per = {}
    for r in rows:
        per.setdefault(r.customer_id, []).append((r.rank, r.product_sku))
    assert all(sorted(k for k, _ in v) == list(range(1, len(v) + 1)) and len(v) <= 10 for v in per.values())
    truth = {}
    for r in test.select("customer_id", F.replace("sku", F.lit(" "), F.lit("")).alias("sku")).distinct().collect():
        truth.setdefault(r.customer_id, set()).add(r.sku)
    catalog = sorted({r.sku for r in train.select(F.replace("sku", F.lit(" "), F.lit("")).alias("sku")).distinct().collect()})
    rng = np.random.default_rng(0)
    users = [c for c in per if c in truth]
    hit_model = np.mean([len({s for _, s in per[c]} & truth[c]) for c in users])
    hit_random = np.mean([len(set(rng.choice(catalog, 10, replace=False)) & truth[c]) for c in users])
    assert hit_model > 2 * hit_random
