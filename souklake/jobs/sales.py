"""Order-feed analytics: deduplication and delivery reports, late data, priced
lines at the catalog price in force, revenue, product rankings and
approximate dashboard figures.

"Clean orders" are the feed deduplicated by order_id (earliest landing) whose
order time parses. Lines are priced with the SKU's price version valid at the
order time (an as-of join on the price history).
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souklake.functions.columns import hour_start, money_out, normalize_sku, parse_order_time, trim_lower
from souklake.jobs.catalog_history import current_menu_place, price_change_events, price_history_frame
from souklake.jobs.ingest import validate_order_files
from souklake.operators.frames import clean_orders, first_delivery, first_per_key, item_set, sent_if_small
from souklake.operators.history import asof_join, counted_before
from souklake.session import new_work_dir
from souklake.sources import tables
from souklake.sources.lake import Lake
from souklake.sources.schemas import ORDER_FIELDS


def priced_lines(orders: DataFrame, cards: DataFrame, *also: str, empty_baskets: bool = False) -> DataFrame:
    """One line per basket element of clean orders (NULL elements included), with its
    place ``item`` in the basket, the normalised SKU, the exact price in force at the order
    time, and the columns ``also`` of its order. With ``empty_baskets``, an order without
    elements has one line, without ``item``.

    Prices go to the lines, unless there are too many: the lines of an order stay together.
    """
    items = (F.posexplode_outer if empty_baskets else F.posexplode)("products").alias("item", "_raw")
    lines = orders.select("order_id", "customer_id", "order_time", *also, items).withColumn("product_sku", normalize_sku("_raw"))
    return asof_join(lines, sent_if_small(price_history_frame(cards)), "product_sku", "order_time", ["product_price"]).drop("_raw")


def _clean(spark, tables_dir):
    return clean_orders(tables.order_feed(spark, tables_dir))


def order_totals_asof(orders: DataFrame, cards: DataFrame) -> DataFrame:
    """Per clean order, with its customer and time: items, priced sum (0 when none) and
    unpriced items.

    Lines are totalled per order first, so later groupings see one row per order.
    """
    return priced_lines(orders, cards, empty_baskets=True).groupBy("order_id", "customer_id", "order_time").agg(
        F.count("item").alias("items"),
        F.coalesce(F.sum("product_price"), F.lit(0)).alias("value"),
        F.count_if(F.col("item").isNotNull() & F.col("product_price").isNull()).alias("unpriced_items"),
    )


# ---- deliveries and late data -------------------------------------------------------
def merged_deliveries(stored: DataFrame | None, feed: DataFrame) -> DataFrame:
    """One record per order, the earliest landed, with the number of its deliveries in each
    landing (``landings``). Landings given again count as given last."""
    per_landing = feed.groupBy("order_id", "landed_at").agg(F.count(F.lit(1)).alias("n"))
    landings = per_landing.groupBy("order_id").agg(F.map_from_entries(F.collect_list(F.struct("landed_at", "n"))).alias("landings"))
    new = first_delivery(feed).join(landings, "order_id").select("order_id", F.struct("first_landed_at", *ORDER_FIELDS[1:]).alias("record"), "landings")
    if stored is not None:
        old = stored.select(F.col("order_id").alias("_id"), F.struct("first_landed_at", *ORDER_FIELDS[1:]).alias("_record"), F.col("landings").alias("_landings"))
        kept = F.map_filter("_landings", lambda at, n: ~F.coalesce(F.map_contains_key("landings", at), F.lit(False)))
        both = F.coalesce(F.map_concat(kept, "landings"), "landings", "_landings")
        old_first = F.col("record").isNull() | (F.col("_record.first_landed_at") < F.col("record.first_landed_at"))
        new = new.join(old, F.col("order_id") == F.col("_id"), "full").select(
            F.coalesce("order_id", "_id").alias("order_id"), F.when(old_first, F.col("_record")).otherwise(F.col("record")).alias("record"), both.alias("landings"))
    return new.select("order_id", *[F.col(f"record.{c}") for c in ORDER_FIELDS[1:]], "record.first_landed_at", "landings")


def dedupe_order_feed(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """One record per order_id (earliest landing) with its delivery count, merged with the
    deduplicated orders of earlier runs. A run brings whole landings; giving one again
    changes nothing."""
    lake = Lake(spark, lake_root or new_work_dir(spark, "dedupe_order_feed"))
    merged = merged_deliveries(lake.current("silver", "orders_deduplicated"), tables.order_feed(spark, tables_dir))
    stored = lake.replace_table(merged, "silver", "orders_deduplicated")
    deliveries = F.aggregate(F.map_values("landings"), F.lit(0).cast("long"), lambda a, n: a + n)
    return stored.select(*ORDER_FIELDS, "first_landed_at", deliveries.alias("deliveries"))


def repeated_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders delivered more than once: deliveries, landings, first/last landing, identical copies."""
    feed = tables.order_feed(spark, tables_dir)
    rest = F.struct(*[c for c in ORDER_FIELDS if c != "order_id"])
    g = feed.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("landed_at").alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.min(rest).eqNullSafe(F.max(rest)).alias("identical"),
    )
    return g.where(F.col("deliveries") > 1)


def late_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: orders, orders dated an earlier day, unparsed times, worst delay."""
    o = first_delivery(tables.order_feed(spark, tables_dir)).withColumns(
        {"t": parse_order_time("order_date"), "landed_on": F.to_date("first_landed_at")}
    )
    return o.groupBy("landed_on").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.to_date("t") < F.col("landed_on")).alias("late_orders"),
        F.count_if(F.col("t").isNull()).alias("unparsed"),
        F.max(F.timestamp_diff("SECOND", F.col("t"), F.col("first_landed_at"))).alias("max_delay_seconds"),
    )


def landing_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing hour: records, distinct orders, repeats, late, unparsed, empty baskets."""
    feed = tables.order_feed(spark, tables_dir)
    hour = hour_start("landed_at")
    t = parse_order_time("order_date")
    g = feed.groupBy(hour.alias("landing_hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("order_id").alias("orders"),
        F.count_if(t < F.timestamp_add("HOUR", F.lit(-1), hour)).alias("late"),
        F.count_if(t.isNull()).alias("unparsed"),
        F.count_if(F.coalesce(F.size("products"), F.lit(0)) == 0).alias("empty_baskets"),
    )
    return g.select(
        "landing_hour", "records", "orders", (F.col("records") - F.col("orders")).alias("repeated"), "late", "unparsed", "empty_baskets"
    )


# ---- baskets and SKUs -------------------------------------------------------------
def unmatched_basket_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket texts that equal no normalised catalog SKU, with counts, and whether
    removing spaces would make them match."""
    feed = tables.order_feed(spark, tables_dir)
    items = feed.select("order_id", F.explode("products").alias("product_sku")).where(F.col("product_sku").isNotNull())
    skus = sent_if_small(
        tables.catalog_cards(spark, tables_dir)
        .where(F.col("product_sku").isNotNull())
        .select(normalize_sku("product_sku").alias("_sku"))
        .distinct()
    )
    # Most items match: they are left out before anything is counted.
    unmatched = items.join(skus, items["product_sku"] == skus["_sku"], "left_anti").groupBy("product_sku").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders"))
    flagged = unmatched.join(skus, normalize_sku(unmatched["product_sku"]) == skus["_sku"], "left")
    return flagged.select("product_sku", "items", "orders", F.col("_sku").isNotNull().alias("would_match_normalised"))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per (items in basket, distinct normalised SKUs)."""
    o = first_delivery(tables.order_feed(spark, tables_dir))
    return o.groupBy(
        F.coalesce(F.size("products"), F.lit(0)).cast("int").alias("items"),
        F.coalesce(F.size(item_set()), F.lit(0)).cast("int").alias("distinct_skus"),
    ).agg(F.count(F.lit(1)).alias("orders"))


# ---- priced lines and revenue ------------------------------------------------------
def order_lines_asof_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of clean orders priced at the catalog price in force at the order time."""
    lines = priced_lines(_clean(spark, tables_dir), tables.catalog_cards(spark, tables_dir))
    return lines.select("order_id", F.col("order_time").alias("order_date"), "product_sku", money_out("product_price").alias("product_price"))


def daily_revenue_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order day: clean orders, items, exact revenue (``_revenue``) and unpriced items."""
    totals = order_totals_asof(_clean(spark, tables_dir), tables.catalog_cards(spark, tables_dir))
    return totals.groupBy(F.to_date("order_time").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").cast("bigint").alias("items"),
        F.sum("value").alias("_revenue"),
        F.sum("unpriced_items").cast("bigint").alias("unpriced_items"),
    )


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order day: clean orders, items, revenue at the prices in force, unpriced items."""
    d = daily_revenue_frame(spark, tables_dir)
    return d.select("order_day", "orders", "items", money_out("_revenue").alias("revenue"), "unpriced_items")


def running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative revenue and orders by order day, and each day's change."""
    d = daily_revenue_frame(spark, tables_dir)
    # One row per day: ordering the days in one task is cheap.
    w = Window.orderBy("order_day")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return d.select(
        "order_day",
        money_out("_revenue").alias("revenue"),
        money_out(F.sum("_revenue").over(run)).alias("cumulative_revenue"),
        F.sum("orders").over(run).cast("bigint").alias("cumulative_orders"),
        money_out(F.col("_revenue") - F.lag("_revenue").over(w)).alias("revenue_change"),
    )


def lines_with_category(spark: SparkSession, tables_dir: str, *also: str) -> DataFrame:
    """Priced lines of clean orders with their day and the SKU's current (trimmed) category."""
    cards = tables.catalog_cards(spark, tables_dir)
    lines = priced_lines(_clean(spark, tables_dir), cards, *also).withColumn("order_day", F.to_date("order_time"))
    cat = current_menu_place(cards, "product_category", "product_category")
    return lines.join(cat, lines["product_sku"] == cat["_sku"], "left")


def revenue_by_category_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per order day and current (trimmed) product category."""
    return lines_with_category(spark, tables_dir).groupBy("order_day", "product_category").agg(
        F.count(F.lit(1)).alias("units"), money_out(F.coalesce(F.sum("product_price"), F.lit(0))).alias("revenue")
    )


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, customers, units and revenue by order day, city and category, with all subtotals.

    ``by_day``, ``by_city`` and ``by_category`` tell which columns a row is grouped by. Lines are
    totalled per order and category, then per customer, before they are copied for the eight
    groupings. Orders need no distinct count there: an order has one row per category, and
    its first line marks it once where categories are taken together. Customers need none
    either: the copies of a customer's rows stay in one task, which makes them one row for
    each group, and the rows of all customers are then counted.
    """
    dims = ["order_day", "city", "product_category"]
    lines = lines_with_category(spark, tables_dir, "city").withColumn("city", trim_lower("city"))
    per_order = lines.groupBy("order_id", "customer_id", *dims).agg(
        F.count(F.lit(1)).alias("units"), F.sum("product_price").alias("value"), F.count_if(F.col("item") == 0).alias("first_lines")
    )
    per_customer = per_order.groupBy("customer_id", *dims).agg(
        F.count(F.lit(1)).alias("category_orders"), *[F.sum(c).alias(c) for c in ("first_lines", "units", "value")]
    )
    flags = ["by_day", "by_city", "by_category"]
    subsets = F.array(*[
        F.struct(*[F.lit(by).alias(f) for f, by in zip(flags, chosen)], *[F.when(F.lit(by), F.col(c)).alias(c) for c, by in zip(dims, chosen)])
        for chosen in product((True, False), repeat=3)])
    sums = [F.sum(c).alias(c) for c in ("category_orders", "first_lines", "units", "value")]
    copies = per_customer.repartition("customer_id").select("customer_id", "category_orders", "first_lines", "units", "value", F.inline(subsets))
    cube = copies.groupBy("customer_id", *flags, *dims).agg(*sums).groupBy(*flags, *dims).agg(F.count("customer_id").alias("customers"), *sums)
    orders = F.when(F.col("by_category"), F.col("category_orders")).otherwise(F.col("first_lines"))
    return cube.where("units > 0").select(
        "by_day", "by_city", "by_category", *dims, orders.alias("orders"), "customers", "units", money_out(F.coalesce("value", F.lit(0))).alias("revenue")
    )


def top_products_by_units(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` normalised SKUs by units per order day, ties by SKU."""
    units = (
        _clean(spark, tables_dir)
        .select(F.to_date("order_time").alias("order_day"), F.explode("products").alias("_raw"))
        .where(F.col("_raw").isNotNull())
        .groupBy("order_day", normalize_sku("_raw").alias("product_sku"))
        .agg(F.count(F.lit(1)).alias("units"))
    )
    w = Window.partitionBy("order_day").orderBy(F.desc("units"), F.asc("product_sku"))
    return (
        units.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("order_day", "rank", "product_sku", "units")
    )


def orders_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders and units per (weekday 1=Monday..7, hour of order time)."""
    o = _clean(spark, tables_dir)
    return o.groupBy(
        (F.weekday("order_time") + 1).alias("weekday"), F.hour("order_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce(F.size("products"), F.lit(0))).cast("bigint").alias("units"))


# ---- approximate figures -----------------------------------------------------------
def approx_distinct_customers_per_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct customers and SKUs per order day."""
    o = _clean(spark, tables_dir)
    skus = F.explode_outer(F.transform("products", normalize_sku))
    return (
        o.select(F.to_date("order_time").alias("order_day"), "customer_id", skus.alias("_sku"))
        .groupBy("order_day")
        .agg(
            F.approx_count_distinct("customer_id", rsd).alias("customers"),
            F.approx_count_distinct("_sku", rsd).alias("skus"),
        )
    )


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per order day: exact order count and sketch-based p50, p90, p99 of order value."""
    totals = order_totals_asof(_clean(spark, tables_dir), tables.catalog_cards(spark, tables_dir))
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        totals.groupBy(F.to_date("order_time").alias("order_day"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select("order_day", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_top_skus(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """SKUs holding at least ``share`` of all units.

    Counting per SKU is a map-side-combined aggregation (one partial row per SKU
    and task), so the counts are exact at no more cost than a sketch.
    """
    units = (
        first_delivery(tables.order_feed(spark, tables_dir))
        .select(F.explode("products").alias("_raw"))
        .where(F.col("_raw").isNotNull())
        .groupBy(normalize_sku("_raw").alias("product_sku"))
        .agg(F.count(F.lit(1)).alias("units"))
    )
    # The grand total is one number.
    total = units.agg(F.sum("units")).first()[0] or 0
    return units.where(F.col("units") >= F.lit(share * total))


def stratified_order_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 11,
                            buckets: int = 1 << 20) -> DataFrame:
    """Exactly round(fraction x n) clean orders of every city stratum of n orders,
    repeatable by seed.

    Each order gets a hash-based uniform number u and the orders with the
    smallest u are kept. Counts per (stratum, u-bucket) are combined map-side;
    a window over those counts finds each stratum's boundary bucket, and only
    the few orders of that bucket are ranked. No stratum is sorted whole.
    """
    o = _clean(spark, tables_dir).withColumn("stratum", trim_lower("city"))
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    o = o.withColumns({"_u": u, "_b": F.floor(u * buckets).cast("long")})
    counts = o.groupBy("stratum", "_b").agg(F.count(F.lit(1)).alias("_c"))
    per = Window.partitionBy("stratum")
    upto = per.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumns(
        {"_k": F.round(F.sum("_c").over(per) * fraction).cast("long"), "_cum": F.sum("_c").over(upto)}
    ).withColumn("_before", F.col("_cum") - F.col("_c"))
    # The boundary bucket of a stratum holds its k-th smallest u.
    bounds = cum.where((F.col("_before") < F.col("_k")) & (F.col("_cum") >= F.col("_k"))).select(
        "stratum", F.col("_b").alias("_edge"), (F.col("_k") - F.col("_before")).alias("_need")
    )
    tagged = o.join(bounds, o["stratum"].eqNullSafe(bounds["stratum"])).drop(bounds["stratum"])
    inside = tagged.where(F.col("_b") < F.col("_edge"))
    edge = tagged.where(F.col("_b") == F.col("_edge"))
    edge = edge.withColumn("_r", F.row_number().over(Window.partitionBy("stratum").orderBy("_u", "order_id"))).where(
        F.col("_r") <= F.col("_need")
    )
    cols = ["order_id", "customer_id", "order_date", "products", "stratum"]
    return inside.select(*cols).unionByName(edge.select(*cols))


# ---- price changes and sales ---------------------------------------------------------
def price_change_effect(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Units of a product ordered in the ``hours`` before and after each of its price changes.

    Each change asks for the product's units up to three moments; differences of these
    running totals are its figures, however many changes share a span.
    """
    changes = price_change_events(spark, tables_dir).drop("pct_change")
    moments = F.array(*[F.struct(F.lit(k).alias("k"), F.timestamp_add("HOUR", F.lit(k * hours), F.col("changed_at")).alias("ts")) for k in (-1, 0, 1)])
    points = changes.select("*", F.inline(moments))
    units = _clean(spark, tables_dir).select(F.col("order_time").alias("ts"), F.explode("products").alias("_raw")).select(
        normalize_sku("_raw").alias("product_sku"), "ts", F.lit(1).cast("long").alias("n"))
    changed = changes.select("product_sku").distinct()
    found = counted_before(points, units.join(changed, "product_sku", "left_semi"), "product_sku", "ts", "n")
    upto = {k: F.max(F.when(F.col("k") == k, F.col("before"))) for k in (-1, 0, 1)}
    return found.groupBy(*changes.columns).agg((upto[0] - upto[-1]).alias("units_before"), (upto[1] - upto[0]).alias("units_after"))


# ---- channels -----------------------------------------------------------------------
def orders_of_files(records: DataFrame) -> DataFrame:
    """Clean orders of the raw objects' records: the first one of each order id, in the
    object with the smallest key, if its order time parses."""
    # A body is read in one go, so the numbers of its records rise.
    numbered = records.where("order_id is not null").withColumn("_place", F.monotonically_increasing_id())
    first = first_per_key(numbered, ["order_id"], [F.col("object_key").asc(), F.col("_place").asc()])
    return first.withColumn("order_time", parse_order_time("order_date")).where("order_time is not null")


def sales_by_channel(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Orders, customers, units and revenue of each order date in both sales channels: the
    order feed (``feed``) and the raw order objects (``files``).

    The clean orders of both are stored as ``silver/orders_of_channels``; invalid objects go to a
    quarantine with their key. Customers are shared if they ever ordered in both channels.
    """
    root = lake_root or new_work_dir(spark, "sales_by_channel")
    columns = [*ORDER_FIELDS, "order_time"]
    files = orders_of_files(validate_order_files(spark, tables_dir, root))
    merged = _clean(spark, tables_dir).select(*columns, F.lit("feed").alias("channel")).unionByName(
        files.select(*columns, F.lit("files").alias("channel")))
    orders = Lake(spark, root).replace_table(merged, "silver", "orders_of_channels")

    day = F.to_date("order_time").alias("order_day")
    key = ["order_day", "channel"]
    totals = orders.groupBy(day, "channel").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce(F.size("products"), F.lit(0))).cast("bigint").alias("units"))
    buyers = orders.where("customer_id is not null").select(day, "channel", "customer_id").distinct()
    shared = buyers.groupBy("customer_id").agg((F.min("channel") != F.max("channel")).alias("shared"))
    customers = buyers.join(shared, "customer_id").groupBy(*key).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("shared").alias("shared_customers"))
    revenue = priced_lines(orders, tables.catalog_cards(spark, tables_dir), "channel").groupBy(day, "channel").agg(
        F.sum("product_price").alias("revenue"))
    return totals.join(customers, key, "left").join(revenue, key, "left").select(
        *key, "orders", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("customers", "shared_customers")], "units",
        money_out(F.coalesce("revenue", F.lit(0))).alias("revenue"))
