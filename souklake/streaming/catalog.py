"""Streaming jobs over landed catalog scrapes: the silver products table per
landing day, and an upserted current-product table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souklake.functions.columns import money_out
from souklake.jobs.catalog_history import card_order, priced_cards
from souklake.operators.frames import first_per_key
from souklake.plans import silver
from souklake.session import new_work_dir
from souklake.sources import schemas as S
from souklake.sources.lake import Lake
from souklake.streaming.core import run_available, table_stream

PRODUCTS = T.StructType(
    [
        T.StructField("product_sku", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_price", S.MONEY),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_subcategory", T.StringType()),
        T.StructField("last_seen", T.TimestampNTZType()),
    ]
)


def start_silver_products(cards_stream: DataFrame, out: str, checkpoint: str) -> None:
    """Clean every card as silver products of its landing day and append it,
    partitioned by year/month/day; the file sink writes each row once."""
    rows = silver.products(cards_stream.withColumn(silver.RUN_DAY, F.to_date("landed_at"))).drop(silver.RUN_DAY)
    run_available(rows.writeStream.format("parquet").option("path", out).partitionBy("year", "month", "day"), checkpoint)


def stream_silver_products(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """The silver products table built by streaming the catalog scrapes."""
    root = work_root or new_work_dir(spark, "stream_silver_products")
    start_silver_products(table_stream(spark, tables_dir, "catalog_cards"), f"{root}/silver/products", f"{root}/_checkpoint")
    out = spark.read.schema(S.SILVER_PRODUCTS).parquet(f"{root}/silver/products")
    return out.withColumn("product_price", money_out("product_price"))


CARD_OF_PRODUCT = {"last_seen": "landed_at", "product_sku": "product_sku", "product_name": "product_name", "price_text": "product_price",
                   "product_category": "category", "product_subcategory": "subcategory"}


def upsert_products(lake: Lake, batch: DataFrame) -> None:
    """Merge a batch of cards into the product table keyed by normalised SKU.

    Stored products take part as the cards they came from, and the rule of the current
    catalog picks one of a SKU's cards. So it doesn't matter how a scrape is split over
    batches, and a replayed batch changes nothing.
    """
    cards = batch.select(*CARD_OF_PRODUCT.values())
    stored = lake.current("silver", "products_current")
    if stored is not None:
        cards = cards.unionByName(stored.select(*[F.col(k).alias(v) for k, v in CARD_OF_PRODUCT.items()]))
    latest = first_per_key(priced_cards(cards), ["sku"], card_order())
    names = {"product_price": "price_text", "landed_at": "last_seen", "category": "product_category", "subcategory": "product_subcategory"}
    products = latest.withColumn("product_sku", F.col("sku")).withColumnsRenamed(names).withColumnRenamed("price", "product_price")
    lake.replace_table(products.select(*PRODUCTS.names, "price_text"), "silver", "products_current")


def start_latest_catalog_upsert(cards_stream: DataFrame, lake: Lake, checkpoint: str) -> None:
    run_available(cards_stream.writeStream.foreachBatch(lambda b, e: upsert_products(lake, b)), checkpoint)


def stream_latest_catalog_upsert(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """The current-product table after upserting every streamed scrape."""
    root = work_root or new_work_dir(spark, "stream_latest_catalog_upsert")
    lake = Lake(spark, f"{root}/lake")
    start_latest_catalog_upsert(table_stream(spark, tables_dir, "catalog_cards"), lake, f"{root}/_checkpoint")
    return lake.current("silver", "products_current").select(*PRODUCTS.names).withColumn("product_price", money_out("product_price"))
