"""Readers of the shop's raw tables, each with a declared schema.

A table folder holds one Parquet dataset per table, ``<dir>/<name>.parquet``.
Reading with the declared schema keeps column pruning and filter pushdown
(the scan reads only the columns a job selects).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souklake.sources import schemas as S

TABLE_SCHEMAS = {
    "shoppers": S.CUSTOMER_SEED,
    "sku_list": S.SKU_SEED,
    "catalog_cards": S.CATALOG_CARDS,
    "order_feed": S.ORDER_FEED,
    "order_files": S.ORDER_FILES,
    "shop_pages": S.SHOP_PAGES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_feed")


def catalog_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_cards")


def shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shoppers")


def sku_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sku_list")


def order_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_files")


def shop_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_pages")


def read_seed_csv(spark: SparkSession, path: str, schema=S.CUSTOMER_SEED) -> DataFrame:
    """Read a seed CSV as text: header skipped, no inference, CRLF tolerated."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("multiLine", False)
        .csv(path)
    )
