"""The golden landing day through silver, gold and the report, with and without
the corrections."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

import golden
from souklake.plans import gold, report, silver
from souklake.plans.refresh import RefreshOptions, refresh_day, refresh_days
from souklake.sources.lake import Lake


def _day(spark, options=RefreshOptions()):
    feed = silver.landed_on_days(golden.orders(spark), [golden.DAY])
    cards = silver.landed_on_days(golden.cards(spark), [golden.DAY])
    prods = silver.products(cards, options.unicode_spaces, options.latest_only)
    lines = silver.order_lines(feed, prods, options.normalize_order_skus)
    return feed, prods, lines


def test_customers_keep_latest_order(spark):
    feed, _, _ = _day(spark)
    got = {r.customer_id: r.city for r in silver.customers(feed).collect()}
    assert got == {"cust1": "Tunis", "cust2": "Sfax", "cust3": "Sousse"}


def test_defaults(spark):
    feed, prods, lines = _day(spark)
    assert prods.count() == 5
    dated = silver.lines_dated_run_day(lines)
    assert dated.count() == 7
    assert lines.where(F.col("day") == 1).count() == 1
    units = {r.product_category: r.products_count for r in gold.units_by_category(dated).collect()}
    assert units == {"Computing": 4, "Phones": 1, "TV": 1, None: 0}
    spend = {r.city: r.spending_by_city for r in gold.spending_by_city(dated, silver.customers(feed)).collect()}
    assert spend == {"Tunis": Decimal("2549.000"), "Sfax": None, "Sousse": None}
    hours = {r.order_hour: r.orders_count for r in gold.orders_by_hour(dated).collect()}
    assert hours == {9: 5, 22: 2}


def test_corrections(spark):
    opts = RefreshOptions(latest_only=True, unicode_spaces=True, normalize_order_skus=True, distinct_orders=True)
    feed, prods, lines = _day(spark, opts)
    assert prods.count() == 4
    dated = silver.lines_dated_run_day(lines)
    assert dated.count() == 6
    units = {r.product_category: r.products_count for r in gold.units_by_category(dated).collect()}
    assert units == {"Computing": 3, "Phones": 1, "TV": 1, None: 0}
    spend = {r.city: r.spending_by_city for r in gold.spending_by_city(dated, silver.customers(feed)).collect()}
    assert spend == {"Sousse": Decimal("2000.000"), "Tunis": Decimal("1250.000"), "Sfax": None}
    hours = {r.order_hour: r.orders_count for r in gold.orders_by_hour(dated, distinct_orders=True).collect()}
    assert hours == {9: 2, 22: 1}


def test_refresh_report_and_rerun(spark, work):
    lake = Lake(spark, work)
    refresh_day(lake, golden.orders(spark), golden.cards(spark), golden.DAY)
    first = sorted((tuple(r) for r in report.daily_report(lake, golden.DAY).collect()), key=repr)
    refresh_day(lake, golden.orders(spark), golden.cards(spark), golden.DAY)
    again = sorted((tuple(r) for r in report.daily_report(lake, golden.DAY).collect()), key=repr)
    assert first == again
    cities = [r.label for r in report.daily_report(lake, golden.DAY).where("section = 'spending_by_city'").orderBy("position").collect()]
    assert cities == ["Tunis", "Sfax", "Sousse"]
    total = report.daily_report(lake, golden.DAY).where("section = 'units_total'").first()
    assert total.value == 6.0 and total.position == 1


def test_report_of_empty_day(spark, work):
    lake = Lake(spark, work)
    refresh_day(lake, golden.orders(spark), golden.cards(spark), golden.DAY)
    rows = report.daily_report(lake, dt.date(2024, 1, 5)).collect()
    assert [(r.section, r.value) for r in rows] == [("units_total", 0.0)]


def test_late_lines_do_not_erase_previous_day(spark, work):
    lake = Lake(spark, work)
    prev = dt.date(2024, 1, 1)
    older = spark.createDataFrame(
        [(golden.ts(20, 0, prev), "p1", ["B2"], "cust9", "F", "L", "M", "30", "Tunis", "e", "p", "2024-01-01 19:30:00")],
        golden.orders(spark).schema,
    )
    cards = golden.cards(spark).unionByName(
        spark.createDataFrame([(golden.ts(3, 0, prev), "B2", "Mouse", "25,500 DT", "Computing", "Accessories")], golden.cards(spark).schema)
    )
    refresh_day(lake, older, cards, prev)
    refresh_day(lake, golden.orders(spark), cards, golden.DAY)
    lines = lake.read("silver", "order_lines")
    assert lines.where((F.col("day") == 1) & (F.col("landed_on") == prev)).count() == 1
    assert lines.where((F.col("day") == 1) & (F.col("landed_on") == golden.DAY)).count() == 1


def test_all_six_tables_unchanged_by_a_second_run(spark, tmp_path):
    feed, cards = golden.orders(spark), golden.cards(spark)
    lake = Lake(spark, str(tmp_path))
    days = [golden.DAY - dt.timedelta(days=1), golden.DAY]
    refresh_days(lake, feed, cards, days)
    tables = [("silver", "customers"), ("silver", "products"), ("silver", "order_lines"),
              ("gold", "units_by_category"), ("gold", "spending_by_city"), ("gold", "orders_by_hour")]
    once = {t: sorted(map(repr, lake.read(*t).collect())) for t in tables}
    refresh_days(lake, feed, cards, days)
    refresh_days(lake, feed, cards, [golden.DAY])
    assert {t: sorted(map(repr, lake.read(*t).collect())) for t in tables} == once


def test_sku_matching_cases(spark):
    cards = spark.createDataFrame(
        [(golden.ts(3), sku, "n", "1,000 DT", "K", "S") for sku in ["[AB 12]", "AB 12", "AB12", None]],
        "landed_at timestamp_ntz, product_sku string, product_name string, product_price string, category string, subcategory string",
    )
    orders = golden.orders(spark).limit(1).select(
        "landed_at", "order_id", F.array(F.lit("[AB12]"), F.lit("AB 12"), F.lit("ab12"), F.lit(None).cast("string")).alias("products"),
        "customer_id", "first_name", "last_name", "gender", "age", "city", "email", "phone", "order_date",
    ).withColumn("landed_at", F.lit(golden.ts(10)).cast("timestamp_ntz"))
    lines = silver.order_lines(silver.landed_on_days(orders, [golden.DAY]), silver.products(silver.landed_on_days(cards, [golden.DAY])))
    got = sorted(((r.product_sku, r.product_category) for r in lines.collect()), key=repr)
    # '[AB 12]' normalises to the basket's '[AB12]'; 'AB 12' in a basket is not normalised;
    # case matters; a NULL element keeps its line with no attributes.
    assert got == sorted([("[AB12]", "K"), ("AB 12", None), ("ab12", None), (None, None)], key=repr)
    normalised = silver.order_lines(
        silver.landed_on_days(orders, [golden.DAY]), silver.products(silver.landed_on_days(cards, [golden.DAY])), normalize_order_skus=True
    )
    # With basket normalisation 'AB 12' matches both 'AB 12' and 'AB12' cards.
    assert normalised.where("product_sku = 'AB 12'").count() == 2
