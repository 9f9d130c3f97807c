"""The whole chain from the rawest sources: stored shop pages and raw order objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souklake.functions.columns import landing_time
from souklake.jobs.catalog import bronze_catalog_from_pages
from souklake.jobs.ingest import ORDER_COLUMNS, validate_order_files
from souklake.plans.refresh import refresh_with_snapshot
from souklake.plans.report import stored_gold
from souklake.session import new_work_dir
from souklake.sources.lake import Lake


def gold_from_raw_sources(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Extract the catalog from the stored pages, take the valid order objects, and build all
    six tables for each of their landing days; returns the stored gold rows.

    The pages hold one catalog, which serves every day. Invalid objects are quarantined with
    their key under ``quality/quarantine``.
    """
    root = lake_root or new_work_dir(spark, "gold_from_raw_sources")
    lake = Lake(spark, f"{root}/lake")
    snapshot = bronze_catalog_from_pages(spark, tables_dir, f"{root}/catalog")
    records = validate_order_files(spark, tables_dir, f"{root}/quality")
    # Objects are parsed once; the refresh reads their records several times.
    landed = records.select(landing_time("landed_on", "hour").alias("landed_at"), *ORDER_COLUMNS)
    landed.write.mode("overwrite").parquet(lake.path("bronze", "orders"))
    refresh_with_snapshot(lake, spark.read.schema(landed.schema).parquet(lake.path("bronze", "orders")), snapshot)
    return stored_gold(lake)
