"""Silver tables: customers, products and order lines of one or more run days.

Every builder works on rows tagged with ``run_day`` (the landing date), so the
same plan builds one day or a whole range of days in one Spark job; grouping
and join keys include ``run_day``. A run day's silver tables depend only on
what landed that day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souklake.functions.columns import (
    date_parts,
    normalize_sku,
    on_days,
    parse_order_time,
    parse_price,
)
from souklake.operators.frames import explode_basket, first_per_key
from souklake.sources.schemas import CUSTOMER_FIELDS

RUN_DAY = "run_day"


def landed_on_days(df: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Rows landed on the given days, tagged with ``run_day``.

    The range predicate on ``landed_at`` reaches the Parquet scan; the exact
    day list is applied after it.
    """
    days = sorted(set(days))
    tagged = df.where(on_days("landed_at", days[0], days[-1])).withColumn(RUN_DAY, F.to_date("landed_at"))
    if len(days) == (days[-1] - days[0]).days + 1:
        return tagged
    return tagged.where(F.col(RUN_DAY).isin(days))


def _placed_on() -> Column:
    return F.to_date(parse_order_time("order_date"))


def _in_time(late_days: int) -> Column:
    """Landed on the order's own date or up to ``late_days`` after it."""
    return F.date_diff(F.to_date("landed_at"), _placed_on()).between(0, late_days)


def dated_on_days(feed: DataFrame, days: Iterable[dt.date], late_days: int) -> DataFrame:
    """Orders dated on the given days and landed by ``late_days`` after their date, tagged
    with their date as ``run_day``. The scan reads only the landings that can hold them."""
    days = sorted(set(days))
    landed = on_days("landed_at", days[0], days[-1] + dt.timedelta(days=late_days))
    return feed.where(landed & _in_time(late_days) & _placed_on().isin(days)).withColumn(RUN_DAY, _placed_on())


def dates_of_orders(feed: DataFrame, late_days: int) -> DataFrame:
    """The distinct order dates (``day``) that the landings of ``feed`` touch."""
    return feed.where(_in_time(late_days)).select(_placed_on().alias("day")).distinct()


def on_every_day(cards: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """One catalog for all of the given days: its cards tagged with each of them."""
    return cards.withColumn(RUN_DAY, F.explode(F.array(*[F.lit(d) for d in sorted(set(days))])))


def _run_day_parts() -> list:
    return [c.alias(n) for n, c in date_parts(RUN_DAY).items()]


def customers(orders: DataFrame) -> DataFrame:
    """One row per (run_day, customer_id) from the customer's latest order.

    Latest order time first (unparsed times last), then lowest order_id, then
    the other fields ascending with NULL first, so the choice is deterministic.
    All NULL customer ids form one group. Values are copied unchanged.
    """
    o = orders.select(RUN_DAY, "order_id", *CUSTOMER_FIELDS, parse_order_time("order_date").alias("_t"))
    order = [F.col("_t").desc_nulls_last(), F.col("order_id").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in CUSTOMER_FIELDS[1:]]
    picked = first_per_key(o, [RUN_DAY, "customer_id"], order)
    return picked.select(*CUSTOMER_FIELDS, *_run_day_parts(), RUN_DAY)


def latest_cards(cards: DataFrame, by: Iterable[str] = (RUN_DAY,)) -> DataFrame:
    """Each normalised SKU's card from its latest landing (within ``by``).

    NULL SKUs are dropped; among several cards of that landing the smallest by
    (name, price text, category, subcategory), NULL first, wins.
    """
    c = cards.where(F.col("product_sku").isNotNull()).withColumn("_sku", normalize_sku("product_sku"))
    order = [F.col("landed_at").desc()] + [
        F.col(n).asc_nulls_first() for n in ("product_name", "product_price", "category", "subcategory")
    ]
    return first_per_key(c, [*by, "_sku"], order).drop("_sku")


def products(cards: DataFrame, unicode_spaces: bool = False, latest_only: bool = False) -> DataFrame:
    """Clean catalog cards: normalised SKU, parsed price, renamed categories.

    Every card is kept (SKUs repeat once per scrape) unless ``latest_only``
    keeps one card per SKU from the day's latest scrape.
    """
    c = latest_cards(cards) if latest_only else cards
    return c.select(
        normalize_sku("product_sku").alias("product_sku"),
        "product_name",
        parse_price("product_price", unicode_spaces).alias("product_price"),
        F.col("category").alias("product_category"),
        F.col("subcategory").alias("product_subcategory"),
        *_run_day_parts(),
        RUN_DAY,
    )


def price_list(products_df: DataFrame) -> DataFrame:
    """What order lines take from the products of their run day. Scrapes repeat most cards:
    equal ones are one row with their number, ``_cards``."""
    return products_df.groupBy(
        F.col(RUN_DAY).alias("_pday"), F.col("product_sku").alias("_psku"), "product_price", "product_category", "product_subcategory"
    ).agg(F.count(F.lit(1)).cast("int").alias("_cards"))


def order_lines(orders: DataFrame, products_df: DataFrame, normalize_order_skus: bool = False,
                sent: bool = False, spread_by_day: bool = False) -> DataFrame:
    """One line per basket item, priced by every product row of the same run day.

    A left join: an unknown SKU keeps its line with NULL price and category, and
    a SKU listed several times multiplies the line. The basket text is matched
    as is unless ``normalize_order_skus``. year/month/day come from the order
    time; ``landed_on`` is the run day.

    ``sent`` is for a ``price_list`` small enough to go to every task. ``spread_by_day`` is for lines
    that will be stored: they are rebalanced by run day while they are few and narrow, so
    adaptive execution splits a large day and each write task holds one day's lines (few
    partitions, full files). With a sent list that is done to whole orders, else
    to priced items before repeated cards multiply them.
    """
    o = orders.select(RUN_DAY, "order_id", "customer_id", parse_order_time("order_date").alias("order_date"), "products")
    items = explode_basket(o.hint("rebalance", RUN_DAY) if spread_by_day and sent else o)
    key = normalize_sku("product_sku") if normalize_order_skus else F.col("product_sku")
    items = items.withColumn("_key", key)
    p = F.broadcast(price_list(products_df)) if sent else price_list(products_df)
    joined = items.join(p, (items[RUN_DAY] == p["_pday"]) & (items["_key"] == p["_psku"]), "left").drop("_key", "_pday", "_psku")
    if spread_by_day and not sent:
        joined = joined.hint("rebalance", RUN_DAY)
    copies = F.explode(F.array_repeat(F.lit(True), F.coalesce("_cards", F.lit(1))))
    return joined.withColumn("_copy", copies).select(
        "order_id",
        "customer_id",
        "order_date",
        "product_sku",
        "product_price",
        "product_category",
        "product_subcategory",
        *[c.alias(n) for n, c in date_parts("order_date").items()],
        F.col(RUN_DAY).alias("landed_on"),
    )


def lines_dated_run_day(lines: DataFrame) -> DataFrame:
    """Lines whose order time falls on their landing (run) day."""
    return lines.where(F.to_date("order_date") == F.col("landed_on"))
