"""Day refresh: build and store the six silver and gold tables for landing days.

``refresh_days`` rebuilds a set of landing days. Days are processed in date
order in chunks; every chunk is one Spark plan per table over all its days
(keys carry the run day), not a loop of small jobs. Stored tables are
partitioned by ``year, month, day``; order lines add ``landed_on`` so that the
lines of orders dated the day before, landed after midnight, are stored beside
(and never replace) the lines of the previous day's run.

Gold tables are built from the stored lines and customers of the run, so a
rerun reads exactly what it wrote and gives the same answer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souklake.operators.frames import SENT_ROWS
from souklake.plans import gold, silver
from souklake.sources import schemas as S
from souklake.sources.lake import DAY_COLS, Lake

LINE_PARTITIONS = (*DAY_COLS, "landed_on")
CATALOG_ROWS = SENT_ROWS  # rows of price lists that are sent to every task at once


@dataclass(frozen=True)
class RefreshOptions:
    """Opt-in corrections; the defaults reproduce the shop's original figures."""

    latest_only: bool = False  # price each SKU once, from the day's latest scrape
    unicode_spaces: bool = False  # strip every Unicode space from prices
    normalize_order_skus: bool = False  # remove U+0020 from basket SKUs too
    distinct_orders: bool = False  # orders_by_hour counts orders, not lines


def landing_days(feed: DataFrame) -> list[dt.date]:
    """Distinct landing dates of a feed (one small row per day)."""
    return sorted(r[0] for r in feed.select(F.to_date("landed_at")).distinct().collect() if r[0] is not None)


def _chunks(days: list[dt.date], size: int) -> list[list[dt.date]]:
    return [days[i : i + size] for i in range(0, len(days), size)]


def _stored(lake: Lake, table: str, schema, days: list[dt.date]) -> DataFrame:
    """A silver table's rows of the given run days, tagged with their day."""
    run_day = F.make_date("year", "month", "day")
    return lake.read("silver", table, schema).where(run_day.isin(days)).withColumn(silver.RUN_DAY, run_day)


def stored_lines(lake: Lake, days: list[dt.date]) -> DataFrame:
    """Stored lines of the runs for ``days`` (pruned to their partitions)."""
    return lake.read("silver", "order_lines", S.SILVER_ORDER_LINES).where(F.col("landed_on").isin(days))


def _store(lake: Lake, df: DataFrame, layer: str, table: str, days: list[dt.date], mode: str) -> None:
    if mode == "append":
        lake.append(df, layer, table)
    else:
        lake.replace_days(df, layer, table, days)


def days_by_prices(products: DataFrame, days: list[dt.date], most: int) -> list[tuple[list[dt.date], bool]]:
    """Split run days into groups whose price lists have up to ``most`` rows together. A day
    with more is a group of its own, marked False: its list is not sent to every task."""
    rows = {r["_pday"]: r["count"] for r in silver.price_list(products).groupBy("_pday").count().collect()}
    groups, held = [], most + 1
    for day in sorted(days):
        n = rows.get(day, 0)
        if held + n > most:
            groups.append(([], n <= most))
            held = 0
        groups[-1][0].append(day)
        held += n
    return groups


def priced_lines(orders: DataFrame, products: DataFrame, days: list[dt.date], normalize_order_skus: bool = False,
                 spread_by_day: bool = False) -> list[tuple[list[dt.date], DataFrame]]:
    """The order lines of the run days, for groups of days whose prices fit into every task,
    so that orders need not be dealt out by SKU."""
    of = lambda rows, group: rows.where(F.col(silver.RUN_DAY).isin(group))
    return [
        (group, silver.order_lines(of(orders, group), of(products, group), normalize_order_skus, sent, spread_by_day))
        for group, sent in days_by_prices(products, days, CATALOG_ROWS)
    ]


def store_lines(lake: Lake, orders: DataFrame, products: DataFrame, days: list[dt.date],
                options: RefreshOptions = RefreshOptions(), mode: str = "replace") -> DataFrame:
    """Build the order lines of the run days and store them; returns them as built.

    Lines are laid out by day before repeated cards multiply them, so a day gets few, full
    files without a shuffle of all lines.
    """
    parts = priced_lines(orders, products, days, options.normalize_order_skus, spread_by_day=True)
    for group, lines in parts:
        if mode == "append":
            lake.append(lines, "silver", "order_lines", LINE_PARTITIONS, rebalance=False)
        else:
            lake.replace_days(lines, "silver", "order_lines", group, LINE_PARTITIONS, clear_empty=False, rebalance=False)
    return reduce(DataFrame.unionByName, [lines for _, lines in parts])


def build_days(lake: Lake, orders: DataFrame, cards: DataFrame, days: list[dt.date],
               options: RefreshOptions = RefreshOptions(), mode: str = "replace") -> None:
    """Build and store the six tables of ``days`` from orders and catalog cards that are
    tagged with their run day.

    ``mode="replace"`` gives the same tables however often a day is run. ``mode="append"``
    adds the run's rows to those stored before; its gold rows count this run's orders only.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode is 'replace' or 'append', not {mode!r}")
    customers, products = silver.customers(orders), silver.products(cards, options.unicode_spaces, options.latest_only)
    _store(lake, customers.drop(silver.RUN_DAY), "silver", "customers", days, mode)
    _store(lake, products.drop(silver.RUN_DAY), "silver", "products", days, mode)
    if mode == "replace":  # what is stored is what this run has built: read it instead of building it again
        customers = _stored(lake, "customers", S.SILVER_CUSTOMERS, days)
        products = _stored(lake, "products", S.SILVER_PRODUCTS, days)
    lines = store_lines(lake, orders, products, days, options, mode)
    if mode == "replace":
        # On partition columns only, so the scan skips the partitions of other days.
        lines = stored_lines(lake, days).where(F.make_date("year", "month", "day") == F.col("landed_on"))
    else:
        lines = silver.lines_dated_run_day(lines)
    found = gold.figures(lines).persist()  # one row for each category, customer and hour of a day
    try:
        tables = gold.tables_from_figures(found, customers)
        if options.distinct_orders:
            tables["orders_by_hour"] = gold.orders_by_hour(lines, distinct_orders=True)
        for name, rows in tables.items():
            _store(lake, rows.drop("landed_on"), "gold", name, days, mode)
    finally:
        found.unpersist()


def refresh_days(
    lake: Lake,
    feed: DataFrame,
    cards: DataFrame,
    days: Iterable[dt.date],
    options: RefreshOptions = RefreshOptions(),
    chunk_days: int = 31,
    late_days: int | None = None,
    mode: str = "replace",
) -> list[dt.date]:
    """Rebuild silver and gold for ``days``; returns the days processed.

    A day's orders are those landed on it. With ``late_days`` they are those dated on it
    that landed by so many days later, so that orders landed after midnight count on their
    own day. Use one of the two for all runs over a lake.
    """
    all_days = sorted(set(days))
    for chunk in _chunks(all_days, chunk_days):
        orders = silver.landed_on_days(feed, chunk) if late_days is None else silver.dated_on_days(feed, chunk, late_days)
        build_days(lake, orders, silver.landed_on_days(cards, chunk), chunk, options, mode)
    return all_days


def days_touched(landed: DataFrame, late_days: int | None = None) -> list[dt.date]:
    """The run days that the given landed orders belong to (one small row for each)."""
    if late_days is None:
        return landing_days(landed)
    return sorted(r.day for r in silver.dates_of_orders(landed, late_days).collect())


def refresh_day(lake: Lake, feed: DataFrame, cards: DataFrame, run_date: dt.date,
                options: RefreshOptions = RefreshOptions()) -> None:
    """Rebuild the six tables for one landing day."""
    refresh_days(lake, feed, cards, [run_date], options)


def refresh_all(lake: Lake, feed: DataFrame, cards: DataFrame, options: RefreshOptions = RefreshOptions(),
                chunk_days: int = 31, late_days: int | None = None, mode: str = "replace") -> list[dt.date]:
    """Rebuild every run day of the feed, in date order."""
    return refresh_days(lake, feed, cards, days_touched(feed, late_days), options, chunk_days, late_days, mode)


def refresh_with_snapshot(lake: Lake, feed: DataFrame, snapshot: DataFrame, chunk_days: int = 31) -> list[dt.date]:
    """Rebuild every landing day of the feed with one catalog that serves all days."""
    all_days = landing_days(feed)
    for chunk in _chunks(all_days, chunk_days):
        build_days(lake, silver.landed_on_days(feed, chunk), silver.on_every_day(snapshot, chunk), chunk)
    return all_days
