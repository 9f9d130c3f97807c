"""Gold aggregates of the order lines of one or more run days.

Lines are grouped by ``landed_on`` (the run day) as well as the report key, so
one job computes every day of a range. Aggregations run partially before the
shuffle, so a hot category, city or hour costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY = "landed_on"


def _ymd() -> list:
    return [F.year(DAY).alias("year"), F.month(DAY).alias("month"), F.dayofmonth(DAY).alias("day")]


def units_by_category(lines: DataFrame) -> DataFrame:
    """Lines per category. Unmatched lines form the NULL group with count 0."""
    return (
        lines.groupBy(DAY, "product_category")
        .agg(F.count("product_category").alias("products_count"))
        .select("product_category", "products_count", *_ymd(), DAY)
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Total per (order_id, customer_id); NULL prices skipped, NULL if all are NULL."""
    return lines.groupBy(DAY, "order_id", "customer_id").agg(
        F.sum("product_price").alias("spending_per_order"), F.count(F.lit(1)).alias("lines")
    )


def spending_by_city(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Order totals of the day joined to the day's customers, summed per city.

    Lines are summed per customer before the join (exact decimal sums regroup
    freely), so the join sees one row per (day, customer) however many
    orders a customer placed. Orders with a NULL or unknown customer_id drop out
    in the inner join.
    """
    return _by_city(lines.groupBy(DAY, "customer_id").agg(F.sum("product_price").alias("spending")), customers)


def _by_city(per_customer: DataFrame, customers: DataFrame) -> DataFrame:
    cust = customers.select(F.col("run_day").alias(DAY), "customer_id", "city")
    return (
        per_customer.join(cust, [DAY, "customer_id"], "inner")
        .groupBy(DAY, "city")
        .agg(F.sum("spending").alias("spending_by_city"))
        .select("city", "spending_by_city", *_ymd(), DAY)
    )


def orders_by_hour(lines: DataFrame, distinct_orders: bool = False) -> DataFrame:
    """Lines (or distinct orders) per hour of the order time; empty hours absent."""
    agg = F.count_distinct("order_id") if distinct_orders else F.count("order_id")
    return (
        lines.groupBy(DAY, F.hour("order_date").alias("order_hour"))
        .agg(agg.alias("orders_count"))
        .select("orders_count", "order_hour", *_ymd(), DAY)
    )


# Which of (category, customer, hour) a row of ``figures`` is grouped by.
BY_CATEGORY, BY_CUSTOMER, BY_HOUR = 0b011, 0b101, 0b110


def figures(lines: DataFrame) -> DataFrame:
    """Everything that the three gold tables need, from one pass over the lines: units by
    category, spending by customer and lines by hour, told apart by ``part``."""
    keys = ["product_category", "customer_id", "order_hour"]
    rows = lines.withColumn("order_hour", F.hour("order_date"))
    return rows.groupingSets([[DAY, k] for k in keys], DAY, *keys).agg(
        F.grouping_id().alias("part"),
        F.count("product_category").alias("units"),
        F.sum("product_price").alias("spending"),
        F.count("order_id").alias("orders"),
    )


def tables_from_figures(found: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """The gold tables by name; the same rows as from the lines themselves."""
    part = lambda p: found.where(F.col("part") == p)
    return {
        "units_by_category": part(BY_CATEGORY).select("product_category", F.col("units").alias("products_count"), *_ymd(), DAY),
        "spending_by_city": _by_city(part(BY_CUSTOMER).select(DAY, "customer_id", "spending"), customers),
        "orders_by_hour": part(BY_HOUR).select(F.col("orders").alias("orders_count"), "order_hour", *_ymd(), DAY),
    }
