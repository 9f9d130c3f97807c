"""Partition replacement, empty days, schema checks and keyed merges of the lake."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from souklake.sources.lake import Lake, SchemaMismatch

D1, D2 = dt.date(2024, 3, 5), dt.date(2024, 3, 6)


def _rows(spark, rows):
    return spark.createDataFrame(rows, "k string, v long, year int, month int, day int")


def test_replace_days_is_idempotent(spark, work):
    lake = Lake(spark, work)
    df = _rows(spark, [("a", 1, 2024, 3, 5), ("b", 2, 2024, 3, 6)])
    lake.replace_days(df, "gold", "t", [D1, D2])
    lake.replace_days(df, "gold", "t", [D1, D2])
    assert sorted(tuple(r) for r in lake.read("gold", "t").select("k", "v").collect()) == [("a", 1), ("b", 2)]


def test_rerun_replaces_only_its_days(spark, work):
    lake = Lake(spark, work)
    lake.replace_days(_rows(spark, [("a", 1, 2024, 3, 5), ("b", 2, 2024, 3, 6)]), "gold", "t", [D1, D2])
    lake.replace_days(_rows(spark, [("c", 3, 2024, 3, 6)]), "gold", "t", [D2])
    assert sorted(tuple(r) for r in lake.read("gold", "t").select("k", "v").collect()) == [("a", 1), ("c", 3)]


def test_empty_result_clears_its_day(spark, work):
    lake = Lake(spark, work)
    lake.replace_days(_rows(spark, [("a", 1, 2024, 3, 5), ("b", 2, 2024, 3, 6)]), "gold", "t", [D1, D2])
    lake.replace_days(_rows(spark, []), "gold", "t", [D2])
    assert [r.k for r in lake.read("gold", "t").collect()] == ["a"]


def test_schema_change_is_refused(spark, work):
    lake = Lake(spark, work)
    lake.replace_days(_rows(spark, [("a", 1, 2024, 3, 5)]), "gold", "t", [D1])
    bad = spark.createDataFrame([("a", "x", 2024, 3, 5)], "k string, v string, year int, month int, day int")
    with pytest.raises(SchemaMismatch):
        lake.replace_days(bad, "gold", "t", [D1])


def test_merge_upserts_and_is_idempotent(spark, work):
    lake = Lake(spark, work)
    lake.merge(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long"), "silver", "m", ["k"])
    upd = spark.createDataFrame([("b", 20), ("c", 3)], "k string, v long")
    lake.merge(upd, "silver", "m", ["k"])
    out = lake.merge(upd, "silver", "m", ["k"])
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1), ("b", 20), ("c", 3)]


def test_a_failed_write_loses_nothing(spark, work):
    lake, kind = Lake(spark, work), "k string, v long"
    lake.merge(spark.createDataFrame([("a", 1)], kind), "silver", "m", ["k"])
    fails = spark.createDataFrame([("a", 2)], kind).withColumn("v", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception):
        lake.merge(fails, "silver", "m", ["k"])
    assert [tuple(r) for r in lake.current("silver", "m").collect()] == [("a", 1)]
    assert [tuple(r) for r in lake.merge(spark.createDataFrame([("a", 3)], kind), "silver", "m", ["k"]).collect()] == [("a", 3)]
    assert lake.current("silver", "none") is None


def test_day_read_prunes_partitions(spark, work):
    lake = Lake(spark, work)
    lake.replace_days(_rows(spark, [("a", 1, 2024, 3, 5), ("b", 2, 2024, 3, 6)]), "gold", "t", [D1, D2])
    plan = lake.read_day("gold", "t", D2)._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "day" in filters and "year" in filters
    assert lake.read_day("gold", "t", D2).select(F.col("k")).collect()[0].k == "b"
