"""Refreshing by order date: orders landed after midnight count on their own day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import golden
from souklake.plans import gold, silver
from souklake.plans.refresh import days_touched, refresh_all, refresh_days
from souklake.plans.report import stored_gold
from souklake.sources import schemas as S
from souklake.sources.lake import Lake

BEFORE = golden.DAY - dt.timedelta(days=1)


def _cards(spark):
    older = [(golden.ts(3, 0, BEFORE), "B2", "Mouse", "20,000 DT", "Computing", "Accessories")]
    return golden.cards(spark).unionByName(spark.createDataFrame(older, S.CATALOG_CARDS))


def _rows(lake):
    return sorted((tuple(r) for r in stored_gold(lake).collect()), key=repr)


def test_an_order_landed_after_midnight_counts_on_its_own_day(spark, work):
    feed, cards, lake = golden.orders(spark), _cards(spark), Lake(spark, work)
    assert days_touched(feed) == [golden.DAY]
    assert days_touched(feed, late_days=0) == [golden.DAY]
    assert refresh_all(lake, feed, cards, late_days=1) == [BEFORE, golden.DAY]
    rows = _rows(lake)
    assert [r for r in rows if r[2] == 1] == [
        (2024, 1, 1, "orders_by_hour", "23", 1.0), (2024, 1, 1, "spending_by_city", "Ariana", 20.0), (2024, 1, 1, "units_by_category", "Computing", 1.0)]
    # Again, one day alone, and in another order: nothing changes.
    for days in ([golden.DAY], [BEFORE], [golden.DAY, BEFORE]):
        refresh_days(lake, feed, cards, days, late_days=1)
        assert _rows(lake) == rows


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_appending_a_day_adds_its_own_figures(spark, work, fmt):
    feed, cards, lake = golden.orders(spark), _cards(spark), Lake(spark, work, fmt)
    refresh_days(lake, feed.where("order_id = 'o1'"), cards, [golden.DAY], late_days=1)
    refresh_days(lake, feed.where("order_id = 'o2'"), cards, [golden.DAY], late_days=1, mode="append")
    hours = stored_gold(lake).where("section = 'orders_by_hour'").collect()
    assert sorted(r.value for r in hours) == [1.0, 4.0]
    assert {r.order_id for r in lake.read("silver", "order_lines", S.SILVER_ORDER_LINES).collect()} == {"o1", "o2"}
    with pytest.raises(ValueError):
        refresh_days(lake, feed, cards, [golden.DAY], mode="upsert")


def test_gold_figures_come_from_one_scan(spark, work):
    refresh_days(Lake(spark, work), golden.orders(spark), golden.cards(spark), [golden.DAY])
    lines = spark.read.schema(S.SILVER_ORDER_LINES).parquet(f"{work}/silver/order_lines")
    found = gold.figures(silver.lines_dated_run_day(lines))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    customers = silver.customers(silver.landed_on_days(golden.orders(spark), [golden.DAY]))
    tables = gold.tables_from_figures(found, customers)
    plain = {"units_by_category": gold.units_by_category(lines.where("day = 2")), "orders_by_hour": gold.orders_by_hour(lines.where("day = 2")),
             "spending_by_city": gold.spending_by_city(lines.where("day = 2"), customers)}
    for name, rows in plain.items():
        assert sorted(map(repr, tables[name].collect())) == sorted(map(repr, rows.collect()))


def test_a_large_catalog_is_joined_by_a_shuffle_with_the_same_lines(spark, tmp_path, monkeypatch):
    found = []
    for limit in (300_000, 1):
        monkeypatch.setattr("souklake.plans.refresh.CATALOG_ROWS", limit)
        lake = Lake(spark, str(tmp_path / str(limit)))
        refresh_days(lake, golden.orders(spark), golden.cards(spark), [golden.DAY])
        found.append(sorted(map(repr, lake.read("silver", "order_lines").collect())))
    assert found[0] == found[1] and len(found[0]) == 8
