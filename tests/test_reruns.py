"""Reruns and odd inputs that must not leave, lose or invent rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from souklake.functions.columns import hour_start
from souklake.sources import schemas as S
from souklake.sources.lake import Lake

PARTS = ("year", "month", "day", "landed_on")


def test_a_rerun_replaces_all_lines_of_its_landing_day(spark, work):
    kind = "order_id string, year int, month int, day int, landed_on date"
    one, two = dt.date(2024, 3, 5), dt.date(2024, 3, 6)
    lake = Lake(spark, work)
    rows = [("a", 2024, 3, 5, one), ("b", 2024, 3, 4, one), ("c", None, None, None, one), ("d", 2024, 3, 5, two)]
    store = lambda r: lake.replace_days(spark.createDataFrame(r, kind), "silver", "order_lines", [one], PARTS, clear_empty=False)
    left = lambda: sorted(r.order_id for r in lake.read("silver", "order_lines").collect())
    store(rows)
    assert left() == ["a", "b", "c", "d"]
    store(rows[:1])
    assert left() == ["a", "d"]
    store([])
    assert left() == ["d"]


def test_hours_do_not_depend_on_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark.sql("select timestamp_ntz'2024-03-10 02:30:00' t").select(hour_start("t")).first()[0] == dt.datetime(2024, 3, 10, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_price_at_the_limit_is_no_outlier(spark, monkeypatch):
    from souklake.jobs import catalog_history as job

    rows = [(f"s{i}", "sub", Decimal(p)) for i, p in enumerate(["9.9", "10.0", "10.1", "9.9", "10.1", "10.5", "10.0", "9.5", "10.6"])]
    current = spark.createDataFrame(rows, "product_sku string, product_subcategory string, product_price decimal(18,3)")
    monkeypatch.setattr(job, "latest_catalog_frame", lambda cards: current)
    monkeypatch.setattr(job.tables, "catalog_cards", lambda spark, folder: None)
    assert [r.product_sku for r in job.price_outliers(spark, "").collect()] == ["s8"]
