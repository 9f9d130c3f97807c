"""Catalog analytics over every landed scrape: current products, price history,
price changes, conflicts, coverage, parse failures, on-order share, price
statistics and outliers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souklake.functions.columns import is_on_order, money_out, normalize_sku, parse_price
from souklake.operators.frames import first_per_key, sent_if_small
from souklake.operators.history import intervals
from souklake.session import new_work_dir
from souklake.sources import tables
from souklake.sources.lake import Lake

def card_order() -> list:
    """Latest scrape first, then the smallest card by name, price text, category, subcategory."""
    return [
        F.col("landed_at").desc(),
        F.col("product_name").asc_nulls_first(),
        F.col("product_price").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
        F.col("subcategory").asc_nulls_first(),
    ]


def priced_cards(cards: DataFrame) -> DataFrame:
    """Cards with a SKU, plus the normalised SKU ``sku`` and the parsed ``price``."""
    return cards.where(F.col("product_sku").isNotNull()).withColumns(
        {"sku": normalize_sku("product_sku"), "price": parse_price("product_price")}
    )


def latest_catalog_frame(cards: DataFrame) -> DataFrame:
    """One row per normalised SKU from its most recent scrape, with first and last seen."""
    c = priced_cards(cards)
    latest = first_per_key(c, ["sku"], card_order())
    seen = c.groupBy("sku").agg(F.min("landed_at").alias("first_seen"))
    return latest.join(seen, "sku").select(
        F.col("sku").alias("product_sku"),
        "product_name",
        F.col("price").alias("product_price"),
        F.col("category").alias("product_category"),
        F.col("subcategory").alias("product_subcategory"),
        "first_seen",
        F.col("landed_at").alias("last_seen"),
    )


def latest_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current product dimension: one row per normalised SKU."""
    return latest_catalog_frame(tables.catalog_cards(spark, tables_dir)).withColumn(
        "product_price", money_out("product_price")
    )


def scrape_prices(cards: DataFrame) -> DataFrame:
    """Each SKU's price in each scrape: the smallest parsed price; scrapes without one are left out."""
    prices = priced_cards(cards).groupBy("sku", "landed_at").agg(F.min("price").alias("price"))
    return prices.where(F.col("price").isNotNull())


def price_versions(prices: DataFrame) -> DataFrame:
    """Price versions per SKU (exact decimal price): a new version whenever the
    scrape price changes."""
    # Scrapes per SKU are few (a handful a day), so one window per SKU is bounded.
    w = Window.partitionBy("sku").orderBy("landed_at")
    changes = prices.withColumn("_prev", F.lag("price").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("price"))
    )
    return intervals(changes, "sku", "landed_at", "price").select(
        F.col("sku").alias("product_sku"), F.col("price").alias("product_price"), "valid_from", "valid_to", "is_current"
    )


def price_history_frame(cards: DataFrame) -> DataFrame:
    """Price versions per SKU of all given cards."""
    return price_versions(scrape_prices(cards))


def current_menu_place(cards: DataFrame, column: str, name: str) -> DataFrame:
    """``(_sku, name)``: each SKU's current ``column`` of the catalog, trimmed, as a lookup table."""
    skus = priced_cards(cards).select("sku").distinct().count()
    return sent_if_small(latest_catalog_frame(cards).select(F.col("product_sku").alias("_sku"), F.trim(column).alias(name)), skus)


def catalog_price_history(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Price validity intervals per SKU, from the scrapes given and those of earlier runs.

    The lake keeps the prices of each landing day, and a day that is run again replaces
    its own. So days may come one by one, in any order, or all at once.
    """
    lake = Lake(spark, lake_root or new_work_dir(spark, "catalog_price_history"))
    history = price_versions(lake.with_earlier_days(scrape_prices(tables.catalog_cards(spark, tables_dir)), "silver", "scrape_prices"))
    return lake.replace_table(history, "silver", "price_history").withColumn("product_price", money_out("product_price"))


def price_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price change between consecutive versions of a SKU."""
    hist = price_history_frame(tables.catalog_cards(spark, tables_dir))
    w = Window.partitionBy("product_sku").orderBy("valid_from")
    old = F.lag("product_price").over(w)
    ev = hist.select("product_sku", F.col("valid_from").alias("changed_at"), old.alias("old"), F.col("product_price").alias("new"))
    return ev.where(F.col("old").isNotNull()).select(
        "product_sku",
        "changed_at",
        money_out("old").alias("old_price"),
        money_out("new").alias("new_price"),
        F.when(F.col("old") != 0, ((F.col("new") - F.col("old")) / F.col("old") * 100).cast("double")).alias("pct_change"),
    )


def catalog_sku_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(SKU, scrape) pairs with more than one name, listing or parsed price."""
    c = priced_cards(tables.catalog_cards(spark, tables_dir))
    g = c.groupBy("sku", "landed_at").agg(
        F.count_distinct("product_name").alias("names"),
        F.count_distinct(F.trim("category"), F.trim("subcategory")).alias("listings"),
        F.count_distinct("price").alias("prices"),
    )
    return g.where((F.col("names") > 1) | (F.col("listings") > 1) | (F.col("prices") > 1)).select(
        F.col("sku").alias("product_sku"), "landed_at", "names", "listings", "prices"
    )


def scrape_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scrape: cards, SKUs, unpriced SKUs, SKUs new since and gone since the previous scrape."""
    cards = tables.catalog_cards(spark, tables_dir)
    per_scrape = cards.groupBy("landed_at").agg(F.count(F.lit(1)).alias("cards"))
    # One row per scrape: the scrape sequence is small.
    scrapes = per_scrape.select("landed_at", F.lag("landed_at").over(Window.orderBy("landed_at")).alias("prev"))
    sku_scrape = (
        priced_cards(cards).groupBy("landed_at", "sku").agg(F.max("price").alias("_any_price"))
    )
    cur = sku_scrape.join(scrapes, "landed_at")
    prev_keys = sku_scrape.select(F.col("landed_at").alias("prev"), "sku")
    new = cur.join(prev_keys, ["prev", "sku"], "left_anti").groupBy("landed_at").agg(F.count(F.lit(1)).alias("new_skus"))
    nxt = scrapes.where(F.col("prev").isNotNull()).select(F.col("prev").alias("landed_at"), F.col("landed_at").alias("next"))
    gone = (
        sku_scrape.join(nxt, "landed_at")
        .select(F.col("next").alias("landed_at"), "sku")
        .join(sku_scrape.select("landed_at", "sku"), ["landed_at", "sku"], "left_anti")
        .groupBy("landed_at")
        .agg(F.count(F.lit(1)).alias("gone_skus"))
    )
    skus = sku_scrape.groupBy("landed_at").agg(
        F.count(F.lit(1)).alias("skus"), F.count_if(F.col("_any_price").isNull()).alias("unpriced_skus")
    )
    return (
        per_scrape.join(skus, "landed_at", "left")
        .join(new, "landed_at", "left")
        .join(gone, "landed_at", "left")
        .select(
            "landed_at",
            "cards",
            F.coalesce("skus", F.lit(0)).alias("skus"),
            F.coalesce("unpriced_skus", F.lit(0)).alias("unpriced_skus"),
            F.coalesce("new_skus", F.lit(0)).alias("new_skus"),
            F.coalesce("gone_skus", F.lit(0)).alias("gone_skus"),
        )
    )


def price_parse_failures(spark: SparkSession, tables_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Price texts that do not parse, grouped by text, with the failing rows quarantined."""
    cards = tables.catalog_cards(spark, tables_dir)
    failing = cards.where(parse_price("product_price").isNull())
    lake = Lake(spark, quarantine_root or new_work_dir(spark, "price_parse_failures"))
    failing.write.mode("overwrite").parquet(lake.path("quarantine", "catalog_prices"))
    return failing.groupBy("product_price").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_distinct(normalize_sku("product_sku")).alias("skus"),
        F.coalesce(F.max(parse_price("product_price", unicode_spaces=True).isNotNull()), F.lit(False)).alias(
            "parses_with_unicode_spaces"
        ),
    )


def on_order_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scrape and trimmed category: distinct SKUs, those shown on order, and the share."""
    c = priced_cards(tables.catalog_cards(spark, tables_dir))
    g = c.groupBy("landed_at", F.trim("category").alias("category")).agg(
        F.count_distinct("sku").alias("products"),
        F.count_distinct(F.when(is_on_order("product_price"), F.col("sku"))).alias("on_order"),
    )
    return g.withColumn("share", F.col("on_order") / F.col("products"))


def daily_latest_cards(cards: DataFrame) -> DataFrame:
    """Per landing day and SKU, the card of the day's latest scrape."""
    c = priced_cards(cards).withColumn("day", F.to_date("landed_at"))
    return first_per_key(c, ["day", "sku"], card_order())


def subcategory_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day and trimmed subcategory: priced products and min, max, mean, median price."""
    d = daily_latest_cards(tables.catalog_cards(spark, tables_dir)).where(F.col("price").isNotNull())
    return d.groupBy("day", F.trim("subcategory").alias("subcategory")).agg(
        F.count(F.lit(1)).alias("products"),
        money_out(F.min("price")).alias("min_price"),
        money_out(F.max("price")).alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("mean_price"),
        F.median("price").cast("double").alias("median_price"),
    )


def price_outliers(spark: SparkSession, tables_dir: str, threshold: float = 5.0) -> DataFrame:
    """Current products whose price is more than ``threshold`` MADs from their subcategory's median."""
    cur = latest_catalog_frame(tables.catalog_cards(spark, tables_dir)).where(F.col("product_price").isNotNull())
    cur = cur.select("product_sku", F.trim("product_subcategory").alias("subcategory"), "product_price")
    med = cur.groupBy("subcategory").agg(F.median("product_price").cast("decimal(20,4)").alias("median_price"))
    dev = cur.join(med, "subcategory").withColumn("_dev", F.abs(F.col("product_price") - F.col("median_price")))
    mad = dev.groupBy("subcategory").agg(F.median("_dev").cast("decimal(20,5)").alias("_mad"))
    return (
        dev.join(mad, "subcategory")
        .where((F.col("_mad") > 0) & (F.col("_dev") > F.lit(Decimal(str(threshold))) * F.col("_mad")))
        .select(
            "product_sku",
            "subcategory",
            money_out("product_price").alias("product_price"),
            F.col("median_price").cast("double").alias("median_price"),
            (F.col("_dev").cast("double") / F.col("_mad").cast("double")).alias("score"),
        )
    )
