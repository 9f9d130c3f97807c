"""Frame operators shared by the jobs: top row per key, dedupe, basket explode.

Each is a ``DataFrame -> DataFrame`` function made of built-in operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souklake.functions.columns import normalize_sku, parse_order_time


SENT_ROWS = 4_000_000  # rows of a narrow lookup table, about 130 bytes each in memory, that are sent to every task


def sent_if_small(table: DataFrame, rows: int | None = None) -> DataFrame:
    """A lookup table for a join: sent to every task if it has up to ``SENT_ROWS`` rows, so
    that the other side stays where it is. A larger one is joined by a shuffle. Give ``rows``
    (at least its row count) if that is known or cheaper to count."""
    return F.broadcast(table) if (table.count() if rows is None else rows) <= SENT_ROWS else table


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of every key group under ``order``.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so a key holding a large share of the rows sends at most one row
    per map task across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def explode_basket(df: DataFrame, basket: str = "products", as_col: str = "product_sku") -> DataFrame:
    """One row per basket item. Repeats stay; an empty or NULL basket gives no row,
    a NULL element gives a row with a NULL SKU."""
    cols = [c for c in df.columns if c != basket]
    return df.select(*cols, F.explode(basket).alias(as_col))


def first_delivery(feed: DataFrame) -> DataFrame:
    """One record per order_id, the earliest landed, without the delivery count."""
    return first_per_key(feed, ["order_id"], [F.col("landed_at").asc()]).withColumnRenamed(
        "landed_at", "first_landed_at"
    )


def clean_orders(feed: DataFrame) -> DataFrame:
    """Deduplicated orders whose order time parses; adds ``order_time``."""
    return (
        first_delivery(feed)
        .withColumn("order_time", parse_order_time("order_date"))
        .where(F.col("order_time").isNotNull())
    )


def item_set(basket: str = "products") -> Column:
    """Distinct non-NULL basket SKUs with U+0020 removed, sorted."""
    return F.array_sort(F.array_distinct(F.filter(F.transform(F.col(basket), normalize_sku), lambda x: x.isNotNull())))
