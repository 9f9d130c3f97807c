"""Daily silver and gold jobs, variants of the gold figures, the refresh of every
day (from the tables or from landed bronze), the report, incremental gold and
rollups of the stored gold tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souklake.functions.columns import as_date, money_out, normalize_sku, on_days, parse_order_time
from souklake.plans import gold, report, silver
from souklake.plans.refresh import RefreshOptions, landing_days, priced_lines, refresh_all, refresh_day, refresh_days, store_lines
from souklake.session import new_work_dir
from souklake.sources import schemas as S
from souklake.sources import tables
from souklake.sources.bronze import BronzeZone
from souklake.sources.lake import Lake

DEFAULT_DAY = "2024-03-06"
S_DONE = T.StructType([T.StructField("day", T.DateType())])

SILVER_LINE_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "product_sku",
    "product_price",
    "product_category",
    "product_subcategory",
    "year",
    "month",
    "day",
]


def open_lake(spark: SparkSession, name: str, lake_root: str | None = None, fmt: str = "parquet") -> Lake:
    """The lake at ``lake_root``, or a fresh one in the shared folder for this run."""
    return Lake(spark, lake_root or new_work_dir(spark, name), fmt)


def _inputs(spark: SparkSession, tables_dir: str, day: dt.date):
    feed = silver.landed_on_days(tables.order_feed(spark, tables_dir), [day])
    cards = silver.landed_on_days(tables.catalog_cards(spark, tables_dir), [day])
    return feed, cards


def _day_lines(spark, tables_dir, day, options: RefreshOptions = RefreshOptions()) -> tuple[DataFrame, DataFrame]:
    """Lines of the run day dated that day, and the day's customers (in memory)."""
    feed, cards = _inputs(spark, tables_dir, day)
    prods = silver.products(cards, options.unicode_spaces, options.latest_only)
    lines = silver.lines_dated_run_day(silver.order_lines(feed, prods, options.normalize_order_skus))
    return lines, silver.customers(feed)


# ---- silver ----------------------------------------------------------------
def silver_customers(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_DAY, lake_root: str | None = None) -> DataFrame:
    """Customers seen in the orders landed on ``run_date``, stored and read back."""
    day = as_date(run_date)
    lake = open_lake(spark, "silver_customers", lake_root)
    feed, _ = _inputs(spark, tables_dir, day)
    lake.replace_days(silver.customers(feed).drop(silver.RUN_DAY), "silver", "customers", [day])
    return lake.read_day("silver", "customers", day, S.SILVER_CUSTOMERS)


def silver_products(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_DAY, lake_root: str | None = None) -> DataFrame:
    """Cleaned catalog cards landed on ``run_date`` (every card kept)."""
    day = as_date(run_date)
    lake = open_lake(spark, "silver_products", lake_root)
    _, cards = _inputs(spark, tables_dir, day)
    lake.replace_days(silver.products(cards).drop(silver.RUN_DAY), "silver", "products", [day])
    out = lake.read_day("silver", "products", day, S.SILVER_PRODUCTS)
    return out.withColumn("product_price", money_out("product_price"))


def silver_order_lines(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_DAY, lake_root: str | None = None) -> DataFrame:
    """Basket lines of orders landed on ``run_date``, priced from that day's catalog."""
    day = as_date(run_date)
    lake = open_lake(spark, "silver_order_lines", lake_root)
    feed, cards = _inputs(spark, tables_dir, day)
    store_lines(lake, feed, silver.products(cards), [day])
    out = lake.read("silver", "order_lines", S.SILVER_ORDER_LINES).where(F.col("landed_on") == F.lit(day))
    return out.withColumn("product_price", money_out("product_price")).select(*SILVER_LINE_COLUMNS)


# ---- gold --------------------------------------------------------------------
def _store_gold(spark, lake_root, name, table, df, day):
    lake = open_lake(spark, name, lake_root)
    lake.replace_days(df.drop("landed_on"), "gold", table, [day])
    return lake.read_day("gold", table, day)


def gold_units_by_category(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_DAY, lake_root: str | None = None) -> DataFrame:
    """Units sold per category on ``run_date``; unmatched lines form a NULL group with 0."""
    day = as_date(run_date)
    lines, _ = _day_lines(spark, tables_dir, day)
    return _store_gold(spark, lake_root, "gold_units_by_category", "units_by_category", gold.units_by_category(lines), day)


def gold_spending_by_city(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_DAY, lake_root: str | None = None) -> DataFrame:
    """Spending per customer city on ``run_date`` (exact decimals, DOUBLE out)."""
    day = as_date(run_date)
    lines, cust = _day_lines(spark, tables_dir, day)
    out = _store_gold(spark, lake_root, "gold_spending_by_city", "spending_by_city", gold.spending_by_city(lines, cust), day)
    return out.withColumn("spending_by_city", money_out("spending_by_city"))


def gold_orders_by_hour(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_DAY, lake_root: str | None = None) -> DataFrame:
    """Order lines per hour of day on ``run_date``."""
    day = as_date(run_date)
    lines, _ = _day_lines(spark, tables_dir, day)
    return _store_gold(spark, lake_root, "gold_orders_by_hour", "orders_by_hour", gold.orders_by_hour(lines), day)


def spending_by_city(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_DAY, options: RefreshOptions = RefreshOptions()) -> DataFrame:
    """Gold spending by city computed in memory (no write), with options."""
    day = as_date(run_date)
    lines, cust = _day_lines(spark, tables_dir, day, options)
    out = gold.spending_by_city(lines, cust)
    return out.select("city", money_out("spending_by_city").alias("spending_by_city"), "year", "month", "day")


# ---- variants of the gold figures ---------------------------------------------------
def order_totals(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_DAY) -> DataFrame:
    """Total value and line count of each (order_id, customer_id) on ``run_date``."""
    lines, _ = _day_lines(spark, tables_dir, as_date(run_date))
    t = gold.order_totals(lines)
    return t.select("order_id", "customer_id", money_out("spending_per_order").alias("spending_per_order"), "lines")


def units_by_category_latest_catalog(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_DAY) -> DataFrame:
    """Units per category when each SKU is priced once, from the day's latest scrape."""
    lines, _ = _day_lines(spark, tables_dir, as_date(run_date), RefreshOptions(latest_only=True))
    return gold.units_by_category(lines).drop("landed_on")


def orders_by_hour_distinct(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_DAY) -> DataFrame:
    """Distinct orders per hour of day on ``run_date``."""
    lines, _ = _day_lines(spark, tables_dir, as_date(run_date))
    return gold.orders_by_hour(lines, distinct_orders=True).drop("landed_on")


def spending_by_city_corrected(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_DAY) -> DataFrame:
    """Spending per city with latest catalog, Unicode-space prices and normalised basket SKUs."""
    opts = RefreshOptions(latest_only=True, unicode_spaces=True, normalize_order_skus=True)
    return spending_by_city(spark, tables_dir, run_date, opts)


def city_spending_share(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_DAY) -> DataFrame:
    """Each city's share of the day's spending (NULL when its spending is NULL or the sum is 0)."""
    g = spending_by_city(spark, tables_dir, run_date)
    total = F.sum("spending_by_city").over(Window.partitionBy("year", "month", "day"))
    return g.select(
        "city",
        "spending_by_city",
        F.when(total != 0, F.col("spending_by_city") / total).alias("share"),
    )


def order_lines_by_order_date(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_DAY, late_days: int = 1) -> DataFrame:
    """Lines of orders dated ``run_date`` landed that day or up to ``late_days`` later,
    priced from ``run_date``'s catalog."""
    day = as_date(run_date)
    last = day + dt.timedelta(days=late_days)
    feed = tables.order_feed(spark, tables_dir).where(on_days("landed_at", day, last))
    feed = feed.where(F.to_date(parse_order_time("order_date")) == F.lit(day)).withColumn(silver.RUN_DAY, F.lit(day))
    _, cards = _inputs(spark, tables_dir, day)
    lines = silver.order_lines(feed, silver.products(cards))
    return lines.withColumn("product_price", money_out("product_price")).select(*SILVER_LINE_COLUMNS)


# ---- whole-period refresh and report ----------------------------------------------
def daily_refresh(spark: SparkSession, tables_dir: str, lake_root: str | None = None, chunk_days: int = 31) -> DataFrame:
    """Rebuild all six tables for every landing day; returns the stored order lines."""
    lake = open_lake(spark, "daily_refresh", lake_root)
    refresh_all(lake, tables.order_feed(spark, tables_dir), tables.catalog_cards(spark, tables_dir), chunk_days=chunk_days)
    out = lake.read("silver", "order_lines", S.SILVER_ORDER_LINES)
    return out.withColumn("product_price", money_out("product_price"))


def daily_refresh_late_orders(spark: SparkSession, tables_dir: str, late_days: int = 1, lake_root: str | None = None,
                              mode: str = "replace", fmt: str = "parquet") -> DataFrame:
    """Rebuild all six tables for every order date, with the orders that landed up to
    ``late_days`` after it; returns the stored gold rows of all days.

    Orders of the last hour of a day land after midnight. Here they count on the day
    they were placed. ``mode="append"`` adds to stored days instead of replacing them.
    """
    lake = open_lake(spark, "daily_refresh_late_orders", lake_root, fmt)
    feed, cards = tables.order_feed(spark, tables_dir), tables.catalog_cards(spark, tables_dir)
    refresh_all(lake, feed, cards, late_days=late_days, mode=mode)
    return report.stored_gold(lake)


def units_total_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units total (lines with a known category, dated their landing day) for every landing day.

    One aggregation over all days; days without such lines give 0.
    """
    feed = tables.order_feed(spark, tables_dir)
    days = landing_days(feed)
    orders = silver.landed_on_days(feed, days)
    prods = silver.products(silver.landed_on_days(tables.catalog_cards(spark, tables_dir), days))
    lines = silver.lines_dated_run_day(silver.order_lines(orders, prods))
    counted = lines.groupBy("landed_on").agg(F.count("product_category").alias("units_total"))
    all_days = orders.select(F.col(silver.RUN_DAY).alias("landed_on")).distinct()
    return all_days.join(counted, "landed_on", "left").select(
        F.col("landed_on").alias("day"), F.coalesce("units_total", F.lit(0)).cast("bigint").alias("units_total")
    )


def units_bronze_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account for every basket item landed on a day: undated, dated another day, unknown to
    the day's catalog, or matched, beside the units that the day's gold figures report."""
    feed = tables.order_feed(spark, tables_dir).withColumns(
        {"landed_on": F.to_date("landed_at"), "dated": F.to_date(parse_order_time("order_date"))})
    on_day = F.col("dated") == F.col("landed_on")
    # Equal items are counted before the join, so a best-seller is one row for each day.
    items = feed.select("landed_on", "dated", F.explode("products").alias("sku")).groupBy(
        "landed_on", F.when(F.col("dated").isNull(), "undated").when(on_day, "on_day").otherwise("other_day").alias("kind"),
        F.when(on_day, F.col("sku")).alias("sku")).agg(F.count(F.lit(1)).alias("n"))
    cards = tables.catalog_cards(spark, tables_dir)
    known = cards.select(F.to_date("landed_at").alias("landed_on"), normalize_sku("product_sku").alias("sku"), F.lit(True).alias("known")).distinct()
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    kind, matched = F.col("kind"), F.coalesce("known", F.lit(False))
    account = items.join(known, ["landed_on", "sku"], "left").groupBy("landed_on").agg(
        F.sum("n").alias("items"),
        total(kind == "undated").alias("undated_items"),
        total(kind == "other_day").alias("other_day_items"),
        total((kind == "on_day") & ~matched).alias("unmatched_items"),
        total((kind == "on_day") & matched).alias("matched_items"),
    )
    gold_units = units_total_by_day(spark, tables_dir).select(F.col("day").alias("landed_on"), F.col("units_total").alias("gold_units"))
    return gold_units.join(account, "landed_on", "left").na.fill(0).select("landed_on", *account.columns[1:], "gold_units")


def daily_report(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, lake_root: str | None = None) -> DataFrame:
    """Refresh ``day`` and return its report read from the stored gold tables."""
    d = as_date(day)
    lake = open_lake(spark, "daily_report", lake_root)
    refresh_day(lake, tables.order_feed(spark, tables_dir), tables.catalog_cards(spark, tables_dir), d)
    return report.daily_report(lake, d)



# ---- incremental gold ---------------------------------------------------------------------
DONE_DAYS = "processed_days"


def _done_days(lake: Lake) -> set[dt.date]:
    if not lake.exists("state", DONE_DAYS):
        return set()
    return {r[0] for r in lake.read("state", DONE_DAYS, S_DONE).select("day").collect()}


def spending_by_city_days(feed: DataFrame, cards: DataFrame, days: list[dt.date]) -> DataFrame:
    """Gold spending by city for several landing days in one plan (decimal sums)."""
    orders = silver.landed_on_days(feed, days)
    prods = silver.products(silver.landed_on_days(cards, days))
    lines = reduce(DataFrame.unionByName, [silver.lines_dated_run_day(part) for _, part in priced_lines(orders, prods, days)])
    return gold.spending_by_city(lines, silver.customers(orders)).drop("landed_on")


def incremental_daily_gold(spark: SparkSession, tables_dir: str, lake_root: str | None = None,
                           days_per_run: int | None = None, chunk_days: int = 7) -> DataFrame:
    """Process the landing days not yet marked done, in date order, and return the
    gold spending by city of every processed day.

    A chunk of days is written (replacing those days) before its days are
    marked done in a state table, so a run stopped at any point resumes without
    repeating or skipping a day. ``days_per_run`` limits the days one run takes.
    """
    lake = open_lake(spark, "incremental_daily_gold", lake_root)
    feed = tables.order_feed(spark, tables_dir)
    cards = tables.catalog_cards(spark, tables_dir)
    done = _done_days(lake)
    pending = [d for d in landing_days(feed) if d not in done]
    if days_per_run is not None:
        pending = pending[:days_per_run]
    for i in range(0, len(pending), chunk_days):
        chunk = pending[i : i + chunk_days]
        lake.replace_days(spending_by_city_days(feed, cards, chunk), "gold", "spending_by_city", chunk)
        lake.append(spark.createDataFrame([(d,) for d in chunk], S_DONE), "state", DONE_DAYS, partition_cols=())
    if not lake.exists("gold", "spending_by_city"):
        return spark.createDataFrame([], "city string, spending_by_city double, year int, month int, day int")
    out = lake.read("gold", "spending_by_city", S.GOLD_SPENDING_BY_CITY)
    return out.withColumn("spending_by_city", money_out("spending_by_city"))


# ---- bronze to gold ---------------------------------------------------------------------
def landed_as_feed(rows: DataFrame) -> DataFrame:
    """Landed bronze rows with ``landed_at`` set to the start of their landing hour."""
    return rows.withColumn(
        "landed_at", F.make_timestamp_ntz("year", "month", "day", "hour", F.lit(0), F.lit(0))
    ).drop("year", "month", "day", "hour")


def daily_refresh_from_bronze(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land the order feed and the catalog scrapes as bronze JSON, then refresh
    every landing day from the landed envelopes; returns the stored order lines."""
    root = lake_root or new_work_dir(spark, "daily_refresh_from_bronze")
    zone = BronzeZone(spark, f"{root}/bronze")
    zone.land(tables.order_feed(spark, tables_dir), "orders", [f.name for f in S.ORDER_RECORD.fields], compression="gzip")
    zone.land(tables.catalog_cards(spark, tables_dir), "catalog", S.CARD_FIELDS, compression="gzip")
    feed = landed_as_feed(zone.read("orders", S.ORDER_RECORD))
    cards = landed_as_feed(zone.read("catalog", S.CATALOG_RECORD))
    lake = Lake(spark, f"{root}/lake")
    refresh_all(lake, feed, cards)
    out = lake.read("silver", "order_lines", S.SILVER_ORDER_LINES)
    return out.withColumn("product_price", money_out("product_price"))


# ---- rollups of stored gold ----------------------------------------------------------------
def spending_by_city_weekly(spark: SparkSession, tables_dir: str, week_start: str = "2024-03-04",
                            lake_root: str | None = None) -> DataFrame:
    """Spending per city over the seven landing days from ``week_start``, rolled
    up from the stored daily gold partitions of those days (exact decimal sums,
    NULL when every day's figure is NULL), with the number of days the city had a row."""
    first = as_date(week_start)
    days = [first + dt.timedelta(days=i) for i in range(7)]
    lake = open_lake(spark, "spending_by_city_weekly", lake_root)
    feed = tables.order_feed(spark, tables_dir)
    present = landing_days(feed.where(on_days("landed_at", days[0], days[-1])))
    if present:
        refresh_days(lake, feed, tables.catalog_cards(spark, tables_dir), present)
    if not lake.exists("gold", "spending_by_city"):
        return spark.createDataFrame([], "city string, spending_by_city double, days bigint")
    week = lake.read("gold", "spending_by_city", S.GOLD_SPENDING_BY_CITY).where(
        F.make_date("year", "month", "day").between(F.lit(days[0]), F.lit(days[-1]))
    )
    return week.groupBy("city").agg(
        money_out(F.sum("spending_by_city")).alias("spending_by_city"), F.count(F.lit(1)).alias("days")
    )


def landing_vs_order_hour(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_DAY) -> DataFrame:
    """Basket items and distinct orders landed on ``run_date`` per (landing hour,
    order date, order hour): shows how much activity lands after midnight, which
    the previous day's gold never sees. Unparsed order times form NULL groups."""
    day = as_date(run_date)
    feed, _ = _inputs(spark, tables_dir, day)
    items = feed.select(
        F.hour("landed_at").alias("landing_hour"), "order_id", parse_order_time("order_date").alias("_t"), F.explode("products")
    )
    return items.groupBy(
        "landing_hour", F.to_date("_t").alias("order_day"), F.hour("_t").alias("order_hour")
    ).agg(F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders"))
