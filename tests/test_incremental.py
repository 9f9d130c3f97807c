"""Incremental gold resumes across runs without repeating or skipping a day;
the per-day customer upsert is idempotent."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from souklake.jobs import catalog_history, customers, daily, sales


def test_incremental_gold_resumes(spark, small_dir, tmp_path):
    step = str(tmp_path / "steps")
    first = daily.incremental_daily_gold(spark, small_dir, lake_root=step, days_per_run=3)
    days_after_first = {(r.year, r.month, r.day) for r in first.collect()}
    assert 0 < len(days_after_first) <= 3
    daily.incremental_daily_gold(spark, small_dir, lake_root=step, days_per_run=2)
    final = daily.incremental_daily_gold(spark, small_dir, lake_root=step)
    again = daily.incremental_daily_gold(spark, small_dir, lake_root=step)
    once = daily.incremental_daily_gold(spark, small_dir, lake_root=str(tmp_path / "once"))
    def rows(df):
        return sorted(map(repr, df.collect()))

    assert rows(final) == rows(once) == rows(again)


def test_customer_upsert_per_day(spark):
    schema = "customer_id string, first_name string, last_name string, gender string, age string, city string, email string, phone string"
    seed = spark.createDataFrame([("c1", "A", "B", "F", "30", "Tunis", None, None), ("c2", "C", "D", "M", "40", "Sfax", None, None)], schema)
    day = dt.date(2024, 3, 6)
    batch = [("c2", "C", "D", "M", "41", "Sousse", None, None), ("c3", "E", "F", "F", "22", "Ariana", None, None), (None, "X", "Y", "M", "1", "Z", None, None)]
    seen = lambda rows, day: spark.createDataFrame(rows, schema).withColumn("run_day", F.lit(day))
    rows = lambda df: sorted((r.customer_id, r.city, r.source, r.updated_on) for r in df.collect())
    once = customers.upserted_customers(None, seed, seen(batch, day))
    assert rows(once) == [("c1", "Tunis", "seed", None), ("c2", "Sousse", "orders", day), ("c3", "Ariana", "orders", day)]
    assert rows(customers.upserted_customers(once, seed, seen(batch, day))) == rows(once)
    older = customers.upserted_customers(once, seed, seen([("c2", "C", "D", "M", "40", "Beja", None, None)], day - dt.timedelta(days=1)))
    assert rows(older) == rows(once)


KEYED = {"catalog_price_history": catalog_history, "customer_city_history": customers, "dedupe_order_feed": sales, "merge_customer_dimension": customers}


@pytest.mark.parametrize("name", sorted(KEYED))
def test_days_one_by_one_equal_all_at_once(spark, small_dir, tmp_path, name):
    job = getattr(KEYED[name], name)
    days = [dt.date(2024, 3, d) for d in (4, 6, 5, 6, 7, 8, 9, 10, 11, 12)]  # one comes late, one twice
    for table in ("order_feed", "catalog_cards", "shoppers"):
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        for k, day in enumerate(days):
            part = rows if table == "shoppers" else rows.where(F.to_date("landed_at") == F.lit(day))
            part.coalesce(1).write.parquet(f"{tmp_path}/{k}/{table}.parquet")
    for k in range(len(days)):
        last = job(spark, f"{tmp_path}/{k}", lake_root=f"{tmp_path}/lake")
    assert sorted(map(repr, last.collect())) == sorted(map(repr, job(spark, small_dir, lake_root=f"{tmp_path}/once").collect()))
