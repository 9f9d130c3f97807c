"""Catalog extraction jobs over the stored shop pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souklake.functions.columns import money_out, ntz_lit
from souklake.jobs.catalog_history import latest_catalog_frame
from souklake.plans import catalog
from souklake.session import new_work_dir
from souklake.sources import bronze, tables
from souklake.sources import schemas as S
from souklake.sources.lake import Lake


def _parsed(spark: SparkSession, tables_dir: str, work: Lake) -> DataFrame:
    """Parse every readable page once and store the result, so later steps
    reuse it instead of parsing again."""
    path = work.path("work", "parsed_pages")
    catalog.parse_pages(tables.shop_pages(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.schema(catalog.PARSED).parquet(path)


def _write_counts(work: Lake, parsed: DataFrame) -> None:
    catalog.extraction_counts(parsed).write.mode("overwrite").parquet(work.path("quality", "page_extraction"))


def extract_category_links(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """(page_url, category, subcategory, url) of the menus of the stored home pages.

    Pages without a menu give no rows and are counted as rejected.
    """
    work = Lake(spark, work_root or new_work_dir(spark, "extract_category_links"))
    parsed = _parsed(spark, tables_dir, work)
    _write_counts(work, parsed)
    return catalog.category_links(parsed)


def extract_page_counts(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """(url, page_count) of every menu link whose page is stored and readable."""
    work = Lake(spark, work_root or new_work_dir(spark, "extract_page_counts"))
    parsed = _parsed(spark, tables_dir, work)
    _write_counts(work, parsed)
    counts = catalog.page_counts(parsed)
    counts.agg(F.count_if(F.col("page_count").isNull()).alias("links_with_non_numeric_label")).write.mode(
        "overwrite"
    ).parquet(work.path("quality", "page_count_rejects"))
    return counts


def extract_product_cards(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """Every complete product card of the readable pages; incomplete cards are counted."""
    work = Lake(spark, work_root or new_work_dir(spark, "extract_product_cards"))
    parsed = _parsed(spark, tables_dir, work)
    _write_counts(work, parsed)
    parsed.where(F.col("dropped_cards") > 0).select("page_url", "dropped_cards").write.mode("overwrite").parquet(
        work.path("quality", "dropped_cards_per_page")
    )
    return catalog.product_cards(parsed)


def bronze_catalog_from_pages(spark: SparkSession, tables_dir: str, work_root: str | None = None,
                              landed_at: str | None = None) -> DataFrame:
    """One raw catalog snapshot from the stored pages, landed as bronze and read back.

    The snapshot lands under the hour of ``landed_at`` (default: the latest
    fetch time of the crawl).
    """
    work = Lake(spark, work_root or new_work_dir(spark, "bronze_catalog_from_pages"))
    parsed = _parsed(spark, tables_dir, work)
    _write_counts(work, parsed)
    snapshot = catalog.catalog_snapshot(parsed)
    if landed_at is None:
        latest = tables.shop_pages(spark, tables_dir).agg(F.max("fetched_at")).first()[0]
        snapshot = snapshot.withColumn("landed_at", ntz_lit(latest))
    else:
        snapshot = snapshot.withColumn("landed_at", ntz_lit(landed_at))
    zone = bronze.BronzeZone(spark, work.root + "/bronze")
    zone.land(snapshot, "catalog", S.CARD_FIELDS, max_records=None)
    return zone.read("catalog", S.CATALOG_RECORD).select(*S.CARD_FIELDS)


def catalog_current_from_pages(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """Current product dimension from the stored pages: one row per normalised SKU. Of several
    cards the smallest by name, price text, category and subcategory counts."""
    snapshot = bronze_catalog_from_pages(spark, tables_dir, work_root)
    current = latest_catalog_frame(snapshot.withColumn("landed_at", F.lit(None).cast("timestamp_ntz")))
    return current.withColumn("product_price", money_out("product_price")).drop("first_seen", "last_seen")


def crawl_audit(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """Check a crawl for gaps: one row per listing page that it should hold, with its state and
    number of cards. Pages that were not read are also written to ``crawl/to_fetch``."""
    work = Lake(spark, work_root or new_work_dir(spark, "crawl_audit"))
    audit = catalog.listing_audit(tables.shop_pages(spark, tables_dir), _parsed(spark, tables_dir, work))
    path = work.path("quality", "crawl_audit")
    audit.write.mode("overwrite").parquet(path)
    audit = spark.read.schema(audit.schema).parquet(path)
    audit.where("state <> 'read'").select("page_url", "state").distinct().write.mode("overwrite").parquet(work.path("crawl", "to_fetch"))
    return audit
