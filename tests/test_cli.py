"""The command line lists jobs, runs one and refreshes days into a lake."""

from __future__ import annotations

from souklake.__main__ import jobs, main
from souklake.sources.lake import Lake


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    names = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"daily_report", "gold_spending_by_city", "stream_refresh_days", "frequent_itemsets"} <= names
    assert set(jobs()) == names


def test_run_and_refresh(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    assert main(["run", "orders_by_hour_distinct", "--tables", small_dir, "--out", out, "--param", "run_date=2024-03-07"]) == 0
    assert {r.day for r in spark.read.parquet(out).collect()} == {7}
    lake = str(tmp_path / "lake")
    assert main(["refresh", "--tables", small_dir, "--lake", lake, "--day", "2024-03-06"]) == 0
    assert {r.day for r in Lake(spark, lake).read("gold", "units_by_category").collect()} == {6}
