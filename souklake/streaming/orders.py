"""Streaming jobs over landed order records.

Each ``start_*`` function wires a streaming source DataFrame to its sink and
returns when everything available has been processed; the ``*_job`` wrappers
stream the order feed table of a tables folder and return the final result.
Micro-batches may hold any number of landing hours; steps whose result depends
on arrival order (first arrival wins, watermarks) replay the hours of a batch
in landing order, so splitting the input differently gives the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souklake.functions.columns import hour_start, money_out, normalize_sku, ntz_lit, parse_order_time
from souklake.jobs.catalog_history import latest_catalog_frame, price_history_frame
from souklake.operators.frames import first_delivery, sent_if_small
from souklake.operators.history import asof_join
from souklake.plans.refresh import days_touched, refresh_days
from souklake.session import new_work_dir
from souklake.sources import schemas as S
from souklake.sources import tables
from souklake.sources.lake import Lake
from souklake.streaming.core import EpochStore, hour_maxima, run_available, table_stream, watermark_split

DEDUPED = T.StructType([*S.ORDER_RECORD.fields, T.StructField("first_landed_at", T.TimestampNTZType())])
# Emitted orders are stored with their landing date as a partition column.
SEEN = T.StructType([*DEDUPED.fields, T.StructField("first_landed_on", T.DateType())])
ORDER_COLUMNS = [f.name for f in S.ORDER_RECORD.fields]


# ---- bronze rows -------------------------------------------------------------------
def bronze_rows(feed: DataFrame) -> DataFrame:
    """Record fields unchanged, with landing date and hour."""
    return feed.select(*ORDER_COLUMNS, F.to_date("landed_at").alias("landed_on"), F.hour("landed_at").alias("hour"))


def start_bronze_orders(feed_stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append bronze rows to a Parquet folder; the file sink's log makes each row land once."""
    run_available(bronze_rows(feed_stream).writeStream.format("parquet").option("path", out), checkpoint)


def stream_bronze_orders(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """Landed order records picked up as a stream, with landing date and hour."""
    root = work_root or new_work_dir(spark, "stream_bronze_orders")
    start_bronze_orders(table_stream(spark, tables_dir, "order_feed"), f"{root}/bronze_orders", f"{root}/_checkpoint")
    schema = T.StructType([*S.ORDER_RECORD.fields, T.StructField("landed_on", T.DateType()), T.StructField("hour", T.IntegerType())])
    return spark.read.schema(schema).parquet(f"{root}/bronze_orders")


# ---- day refresh per batch -------------------------------------------------------------
def start_refresh_days(feed_stream: DataFrame, lake: Lake, feed: DataFrame, cards: DataFrame, checkpoint: str,
                       late_days: int | None = None) -> None:
    """For every batch, rebuild silver and gold for each landing date it holds or, with
    ``late_days``, for each order date that its orders touch.

    Whole days are recomputed from ``feed`` and ``cards``; no running totals are
    kept, so replays and any split of the input give the batch refresh result.
    """

    def refresh(batch: DataFrame, epoch: int) -> None:
        days = days_touched(batch, late_days)
        if days:
            refresh_days(lake, feed, cards, days, late_days=late_days)

    run_available(feed_stream.writeStream.foreachBatch(refresh), checkpoint)


def stream_refresh_days(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """Units by category per landing day after streaming the feed through the day refresh."""
    root = work_root or new_work_dir(spark, "stream_refresh_days")
    lake = Lake(spark, f"{root}/lake")
    start_refresh_days(
        table_stream(spark, tables_dir, "order_feed"),
        lake,
        tables.order_feed(spark, tables_dir),
        tables.catalog_cards(spark, tables_dir),
        f"{root}/_checkpoint",
    )
    return lake.read("gold", "units_by_category", S.GOLD_UNITS_BY_CATEGORY)


# ---- first arrival of each order -----------------------------------------------------------
def first_arrivals(batch: DataFrame, epoch: int, store: EpochStore, retention_hours: int) -> DataFrame:
    """Orders of this batch not emitted by an earlier batch, each from its earliest landing.

    Emitted orders are kept in ``store`` ("orders"); ids are looked up over the
    ``retention_hours`` of landing time before the batch.
    """
    first = first_delivery(batch).select(*ORDER_COLUMNS, "first_landed_at").withColumn(
        "first_landed_on", F.to_date("first_landed_at")
    )
    lo = batch.agg(F.min("landed_at")).first()[0]
    if lo is None:
        return first.limit(0).drop("first_landed_on")
    since = lo - dt.timedelta(hours=retention_hours)
    seen = (
        store.read("orders", SEEN, before=epoch)
        .where((F.col("first_landed_on") >= F.lit(since.date())) & (F.col("first_landed_at") >= ntz_lit(since)))
        .select("order_id")
    )
    new = first.join(seen, "order_id", "left_anti")
    store.write(new, "orders", epoch, partition_by=("first_landed_on",))
    return store.read("orders", SEEN).where(F.col("epoch") == epoch).drop("epoch", "first_landed_on")


def start_dedupe_orders(feed_stream: DataFrame, store: EpochStore, checkpoint: str, retention_hours: int = 48) -> None:
    def step(batch: DataFrame, epoch: int) -> None:
        first_arrivals(batch, epoch, store, retention_hours)

    run_available(feed_stream.writeStream.foreachBatch(step), checkpoint)


def stream_dedupe_orders(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """Each order once, from its first arrival, appended to a deduplicated orders table."""
    root = work_root or new_work_dir(spark, "stream_dedupe_orders")
    store = EpochStore(spark, f"{root}/state")
    start_dedupe_orders(table_stream(spark, tables_dir, "order_feed"), store, f"{root}/_checkpoint")
    return store.read("orders", SEEN).drop("epoch", "first_landed_on")


# ---- windowed counts with a watermark ---------------------------------------------------------
COUNTED = T.StructType(
    [T.StructField("window_start", T.TimestampNTZType()), T.StructField("order_id", T.StringType()), T.StructField("units", T.LongType())]
)
STATE = T.StructType([T.StructField("landing_hour", T.TimestampNTZType()), T.StructField("max_event_time", T.TimestampNTZType())])
LATE = T.StructType([T.StructField("late_rows", T.LongType())])


def start_orders_per_hour(feed_stream: DataFrame, store: EpochStore, checkpoint: str, delay_hours: int = 2) -> None:
    """Count records, orders and units per one-hour event-time window; rows below the
    watermark (largest event time seen minus ``delay_hours``) are dropped and counted."""

    def step(batch: DataFrame, epoch: int) -> None:
        events = batch.withColumn("t", parse_order_time("order_date")).where(F.col("t").isNotNull())
        kept, late = watermark_split(events, store.read("state", STATE, before=epoch), delay_hours)
        counted = kept.select(
            hour_start("t").alias("window_start"),
            "order_id",
            F.coalesce(F.size("products"), F.lit(0)).cast("long").alias("units"),
        )
        store.write(counted, "counted", epoch)
        store.write(late.agg(F.count(F.lit(1)).alias("late_rows")), "late", epoch)
        store.write(hour_maxima(events), "state", epoch)

    run_available(feed_stream.writeStream.foreachBatch(step), checkpoint)


def stream_orders_per_hour_windowed(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """Records, orders and units per hour window of order time, late rows dropped."""
    root = work_root or new_work_dir(spark, "stream_orders_per_hour_windowed")
    store = EpochStore(spark, f"{root}/state")
    start_orders_per_hour(table_stream(spark, tables_dir, "order_feed"), store, f"{root}/_checkpoint")
    return (
        store.read("counted", COUNTED)
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("order_id").alias("orders"), F.sum("units").alias("units"))
    )


# ---- running spend per city --------------------------------------------------------------------
CITY_SPEND = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("orders", T.LongType()), T.StructField("spend", T.DecimalType(38, 3))]
)


def spending_of_orders(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Orders and spend per trimmed city, at the prices in force (``versions``). An order counts
    with its first line; one without items has a line of its own."""
    lines = orders.select("city", "order_time", F.posexplode_outer("products").alias("item", "_raw")).withColumn(
        "product_sku", normalize_sku("_raw")
    )
    priced = asof_join(lines, versions, "product_sku", "order_time", ["product_price"])
    return priced.groupBy(F.trim("city").alias("city")).agg(
        F.count_if(F.coalesce("item", F.lit(0)) == 0).alias("orders"),
        F.coalesce(F.sum("product_price"), F.lit(0)).cast("decimal(38,3)").alias("spend"),
    )


def start_spending_by_city(feed_stream: DataFrame, cards: DataFrame, store: EpochStore, checkpoint: str) -> None:
    """Per batch: first arrivals priced at the catalog price in force, summed per
    trimmed city; the final totals are the sums over batches."""
    versions = sent_if_small(price_history_frame(cards))

    def step(batch: DataFrame, epoch: int) -> None:
        orders = first_arrivals(batch, epoch, store, 48).withColumn("order_time", parse_order_time("order_date"))
        store.write(spending_of_orders(orders, versions), "city_spend", epoch)

    run_available(feed_stream.writeStream.foreachBatch(step), checkpoint)


def stream_spending_by_city_running(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """Running orders and spend per trimmed city over the deduplicated order stream."""
    root = work_root or new_work_dir(spark, "stream_spending_by_city_running")
    store = EpochStore(spark, f"{root}/state")
    start_spending_by_city(
        table_stream(spark, tables_dir, "order_feed"), tables.catalog_cards(spark, tables_dir), store, f"{root}/_checkpoint"
    )
    return (
        store.read("city_spend", CITY_SPEND)
        .groupBy("city")
        .agg(F.sum("orders").cast("bigint").alias("orders"), money_out(F.sum("spend")).alias("spend"))
    )


# ---- units per category and order day with a one-day watermark ------------------------------------
DAY_UNITS = T.StructType(
    [T.StructField("order_day", T.DateType()), T.StructField("product_category", T.StringType()), T.StructField("units", T.LongType())]
)


def start_units_by_category_daily(feed_stream: DataFrame, cards: DataFrame, store: EpochStore, checkpoint: str,
                                  delay_hours: int = 24) -> None:
    """First arrivals with an order time, late rows (below the watermark) dropped and
    counted, units per order day and current trimmed category."""
    categories = latest_catalog_frame(cards).select(
        F.col("product_sku").alias("_sku"), F.trim("product_category").alias("product_category")
    )

    def step(batch: DataFrame, epoch: int) -> None:
        orders = first_arrivals(batch, epoch, store, 48)
        events = orders.withColumns({"t": parse_order_time("order_date"), "landed_at": F.col("first_landed_at")}).where(
            F.col("t").isNotNull()
        )
        kept, late = watermark_split(events, store.read("state", STATE, before=epoch), delay_hours)
        items = kept.select(F.to_date("t").alias("order_day"), F.explode("products").alias("_raw")).withColumn(
            "_sku", normalize_sku("_raw")
        )
        units = (
            items.join(categories, "_sku", "left")
            .groupBy("order_day", "product_category")
            .agg(F.count(F.lit(1)).alias("units"))
        )
        store.write(units, "day_units", epoch)
        store.write(late.agg(F.count(F.lit(1)).alias("late_rows")), "late", epoch)
        store.write(hour_maxima(events), "state", epoch)

    run_available(feed_stream.writeStream.foreachBatch(step), checkpoint)


def stream_units_by_category_daily(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """Units per order day and category over the deduplicated stream, one-day watermark."""
    root = work_root or new_work_dir(spark, "stream_units_by_category_daily")
    store = EpochStore(spark, f"{root}/state")
    start_units_by_category_daily(
        table_stream(spark, tables_dir, "order_feed"), tables.catalog_cards(spark, tables_dir), store, f"{root}/_checkpoint"
    )
    return store.read("day_units", DAY_UNITS).groupBy("order_day", "product_category").agg(F.sum("units").cast("bigint").alias("units"))
