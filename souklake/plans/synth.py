"""Synthetic hourly orders drawn from the customer and SKU seeds.

For one landing time ``run_ts``: each order has a UUID-shaped id, one customer
drawn uniformly from the seed, 1 to 10 SKUs drawn uniformly with replacement
from the SKU list, and an order time in the hour before ``run_ts`` (both ends
included). Every draw is a hash of (seed, run_ts, order, field), so the rows do
not depend on partitioning and a rerun gives the same orders; ``run_ts`` is in
the hash so that each hour gets new ids. The order count may be any size:
orders come from ``spark.range`` and seeds are joined by position.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souklake.functions.columns import ntz_lit, order_time_text, time_in_last_hour
from souklake.operators.ranking import global_index
from souklake.sources.schemas import CUSTOMER_FIELDS

MIN_ORDERS, MAX_ORDERS = 2000, 5000
MIN_ITEMS, MAX_ITEMS = 1, 10


def _draw(seed: int, *parts: Column) -> Column:
    return F.xxhash64(F.lit(seed), "_run", *parts)


def default_order_count(seed: int, run_ts: dt.datetime) -> int:
    """Orders in an hour: uniform in 2000..5000, fixed by seed and hour."""
    h = int(hashlib.sha256(f"{seed}:{run_ts.isoformat()}".encode()).hexdigest()[:8], 16)
    return MIN_ORDERS + h % (MAX_ORDERS - MIN_ORDERS + 1)


def _uuid_text(h: Column) -> Column:
    """Format a 32-hex-digit hash as a lower-case UUID."""
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def _orders_of_hour(customers: DataFrame, run_ts: dt.datetime, seed: int, n: int, n_cust: int) -> DataFrame:
    """Everything of one hour's orders but the seeds' values: those come by position."""
    rows = customers.sparkSession.range(0, n, 1, 1 + n // 100_000).select(
        F.lit(run_ts.isoformat()).alias("_run"), F.col("id").alias("_row"), ntz_lit(run_ts).alias("landed_at"))
    return rows.select(
        "*",
        _uuid_text(F.md5(F.concat_ws(":", F.lit(str(seed)), "_run", F.col("_row").cast("string")))).alias("order_id"),
        F.pmod(_draw(seed, F.col("_row"), F.lit("customer")), F.lit(n_cust)).alias("_cidx"),
        (F.pmod(_draw(seed, F.col("_row"), F.lit("items")), F.lit(MAX_ITEMS - MIN_ITEMS + 1)) + MIN_ITEMS).alias("_k"),
        order_time_text(time_in_last_hour(F.col("landed_at"), _draw(seed, F.col("_row"), F.lit("time")))).alias("order_date"),
    )


def generate_hours(
    customers: DataFrame,
    skus: DataFrame,
    run_times: Sequence[dt.datetime],
    seed: int = 0,
    n_orders: int | None = None,
) -> DataFrame:
    """Order records for several landing times in one plan, with ``landed_at``. An hour has
    ``n_orders`` orders, or a number between 2,000 and 5,000 that its seed fixes."""
    cust = global_index(customers.select(*CUSTOMER_FIELDS), [F.col("customer_id").asc_nulls_first()], "_cidx")
    sku = global_index(skus.select("product_sku"), [F.col("product_sku").asc_nulls_first()], "_sidx")
    n_cust = cust.count()
    n_sku = sku.count()
    if n_cust == 0 or n_sku == 0:
        raise ValueError("generating orders needs at least one customer and one SKU")

    hours = [_orders_of_hour(customers, t, seed, default_order_count(seed, t) if n_orders is None else n_orders, n_cust) for t in run_times]
    orders = reduce(DataFrame.unionByName, hours)
    items = orders.select("_run", "_row", F.explode(F.sequence(F.lit(1), F.col("_k").cast("int"))).alias("_pos")).withColumn(
        "_sidx", F.pmod(_draw(seed, F.col("_row"), F.col("_pos"), F.lit("sku")), F.lit(n_sku))
    )
    baskets = (
        items.join(sku, "_sidx")
        .groupBy("_run", "_row")
        .agg(F.array_sort(F.collect_list(F.struct("_pos", "product_sku"))).alias("_b"))
        .select("_run", "_row", F.transform("_b", lambda x: x["product_sku"]).alias("products"))
    )
    return (
        orders.join(cust, "_cidx")
        .join(baskets, ["_run", "_row"])
        .select("landed_at", "order_id", "products", *CUSTOMER_FIELDS, "order_date")
    )


def generate_orders(
    customers: DataFrame,
    skus: DataFrame,
    run_ts: dt.datetime,
    seed: int = 0,
    n_orders: int | None = None,
) -> DataFrame:
    """Order records of one hour like the landed feed (without ``landed_at``)."""
    return generate_hours(customers, skus, [run_ts], seed, n_orders).drop("landed_at")
