"""Physical plans of the daily jobs: no Python, no cartesian or nested-loop
joins, landing-day filters pushed into the Parquet scan, columns pruned."""

from __future__ import annotations

import datetime as dt

import pytest

from souklake.jobs import daily, sales
from souklake.plans import gold, silver
from souklake.sources import tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")
DAY = dt.date(2024, 3, 6)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _daily_frames(spark, d):
    feed = silver.landed_on_days(tables.order_feed(spark, d), [DAY])
    cards = silver.landed_on_days(tables.catalog_cards(spark, d), [DAY])
    lines = silver.lines_dated_run_day(silver.order_lines(feed, silver.products(cards)))
    cust = silver.customers(feed)
    return {
        "customers": cust,
        "products": silver.products(cards),
        "lines": lines,
        "units": gold.units_by_category(lines),
        "spending": gold.spending_by_city(lines, cust),
        "hours": gold.orders_by_hour(lines),
    }


@pytest.mark.parametrize("name", ["customers", "products", "lines", "units", "spending", "hours"])
def test_daily_plans_stay_in_the_jvm(spark, small_dir, name):
    plan = _plan(_daily_frames(spark, small_dir)[name])
    assert not [f for f in FORBIDDEN if f in plan]


def test_landing_day_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(_daily_frames(spark, small_dir)["lines"])
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "landed_at" in pushed


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(daily.orders_by_hour_distinct(spark, small_dir))
    feed_scan = [s for s in plan.split("FileScan") if "order_feed" in s][0]
    schema = feed_scan.split("ReadSchema: ", 1)[1].split("\\n", 1)[0]
    for unused in ("first_name", "email", "phone", "city"):
        assert unused not in schema


def test_asof_lines_have_no_nested_loop(spark, small_dir):
    plan = _plan(sales.order_lines_asof_price(spark, small_dir))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_hot_customer_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(_daily_frames(spark, small_dir)["customers"])
    before, after = plan.split("Exchange", 1)
    # A partial group limit runs on both sides of the exchange.
    assert "WindowGroupLimit" in before and "WindowGroupLimit" in after
    assert "Partial" in after and "Final" in before
