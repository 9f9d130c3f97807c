"""Daily report: a chosen day's three gold tables and the units total.

Reads only the chosen day's partitions of the gold tables and returns one long
table ``(section, label, value, position)``; callers convert it with
``toPandas()`` at the edge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souklake.sources import schemas as S
from souklake.sources.lake import Lake


def units_total(units: DataFrame) -> DataFrame:
    """Sum of the day's category counts; 0 on a day without rows."""
    return units.agg(F.coalesce(F.sum("products_count"), F.lit(0)).alias("units_total"))


def cities_by_spending(spending: DataFrame) -> DataFrame:
    """Cities ranked by spending, highest first, NULL spending last, ties by city."""
    w = Window.orderBy(F.desc_nulls_last("spending_by_city"), F.asc_nulls_first("city"))
    return spending.withColumn("position", F.row_number().over(w))


def report_frames(units: DataFrame, spending: DataFrame, hours: DataFrame) -> DataFrame:
    """Long report of one day's gold rows (each section is a handful of rows)."""
    u = units.select(
        F.lit("units_by_category").alias("section"),
        F.col("product_category").alias("label"),
        F.col("products_count").cast("double").alias("value"),
        F.row_number().over(Window.orderBy(F.asc_nulls_first("product_category"))).alias("position"),
    )
    s = cities_by_spending(spending).select(
        F.lit("spending_by_city").alias("section"),
        F.col("city").alias("label"),
        F.col("spending_by_city").cast("double").alias("value"),
        "position",
    )
    h = hours.select(
        F.lit("orders_by_hour").alias("section"),
        F.col("order_hour").cast("string").alias("label"),
        F.col("orders_count").cast("double").alias("value"),
        F.row_number().over(Window.orderBy("order_hour")).alias("position"),
    )
    t = units_total(units).select(
        F.lit("units_total").alias("section"),
        F.lit(None).cast("string").alias("label"),
        F.col("units_total").cast("double").alias("value"),
        F.lit(1).alias("position"),
    )
    return u.unionByName(s).unionByName(h).unionByName(t).withColumn("position", F.col("position").cast("int"))


def daily_report(lake: Lake, day: dt.date) -> DataFrame:
    """The report for ``day`` from the stored gold tables."""
    units = lake.read_day("gold", "units_by_category", day, S.GOLD_UNITS_BY_CATEGORY)
    spending = lake.read_day("gold", "spending_by_city", day, S.GOLD_SPENDING_BY_CITY)
    hours = lake.read_day("gold", "orders_by_hour", day, S.GOLD_ORDERS_BY_HOUR)
    return report_frames(units, spending, hours)


def stored_gold(lake: Lake) -> DataFrame:
    """All stored gold rows as one long table: the day, the ``section`` (the gold table),
    its label as text and its value."""
    parts = [
        ("units_by_category", S.GOLD_UNITS_BY_CATEGORY, "product_category", "products_count"),
        ("spending_by_city", S.GOLD_SPENDING_BY_CITY, "city", "spending_by_city"),
        ("orders_by_hour", S.GOLD_ORDERS_BY_HOUR, "order_hour", "orders_count"),
    ]
    rows = []
    for table, schema, label, value in parts:
        stored = lake.read("gold", table, schema) if lake.exists("gold", table) else lake.spark.createDataFrame([], schema)
        rows.append(stored.select("year", "month", "day", F.lit(table).alias("section"), F.col(label).cast("string").alias("label"),
                                  F.col(value).cast("double").alias("value")))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])
