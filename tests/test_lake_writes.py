"""How day partitions and landed hours are written."""

from pathlib import Path

from pyspark.sql.readwriter import DataFrameWriter

from souklake.jobs.daily import daily_refresh_from_bronze
from souklake.sources import tables
from souklake.sources.lake import OPEN_FILES, Lake
from souklake.sources.schemas import ORDER_RECORD


def test_days_are_written_without_a_sort(spark, work, monkeypatch):
    """Write tasks may keep several partitions open, and the session's own setting comes back."""
    seen, save = [], DataFrameWriter.save
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, *a, **b: (seen.append(int(spark.conf.get(OPEN_FILES))), save(self, *a, **b))[1])
    before = spark.conf.get(OPEN_FILES)
    # More days than files that may be open: the rest is sorted.
    rows = spark.range(300).selectExpr("id", "2024 year", "3 month", "int(1 + id % 20) day").coalesce(1)
    lake = Lake(spark, f"{work}/lake")
    lake.replace_days(rows, "silver", "t", [])
    lake.append(rows, "silver", "t")
    assert seen and min(seen) > 0 and spark.conf.get(OPEN_FILES) == before
    stored = lake.read("silver", "t", rows.schema)
    assert {tuple(r) for r in stored.groupBy("id", "day").count().collect()} == {(i, 1 + i % 20, 2) for i in range(300)}


def test_landed_files_of_a_refresh_are_compressed(spark, small_dir, work):
    lines = daily_refresh_from_bronze(spark, small_dir, f"{work}/shop")
    landed = [p for p in Path(f"{work}/shop/bronze").rglob("part-*")]
    assert landed and all(p.name.endswith(".json.gz") for p in landed)
    ordered = tables.order_feed(spark, small_dir).where("size(products) > 0").select("order_id").distinct()
    assert lines.select("order_id").distinct().count() == ordered.count()


def test_lake_files_are_small(spark, work):
    """Days and keyed tables are stored with the codec that takes the least space."""
    lake, rows = Lake(spark, work), spark.sql("select 1 id, 2024 year, 3 month, 5 day")
    lake.replace_days(rows, "silver", "replaced", [])
    lake.append(rows, "silver", "appended")
    lake.replace_table(rows, "silver", "keyed")
    for table in ("replaced", "appended", "keyed"):
        assert [p.name for p in Path(work, "silver", table).rglob("part-*") if not p.name.endswith(".zstd.parquet")] == []
