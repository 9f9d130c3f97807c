"""Every job with reference SQL returns the same rows as DuckDB over the same
tables: the smallest scale, and the odd tables (nulls, repeated rows and keys)
when they sit beside it."""

from __future__ import annotations

import pytest

from compare import diff, duck_rows
from conftest import data_dir
from jobs_by_name import job
from souklake.jobs.reference_sql import reference_sql

SQL = reference_sql()


def _check(spark, tables_dir, name):
    df = job(name)(spark, tables_dir)
    cols, expected = duck_rows(tables_dir, SQL[name])
    assert df.columns == cols
    spark_only, duck_only = diff(df.collect(), expected)
    assert not spark_only and not duck_only, (list(spark_only.items())[:3], list(duck_only.items())[:3])


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    odd = data_dir() / "odd"
    if not odd.is_dir():
        pytest.skip("no odd tables beside the scale folders")
    _check(spark, str(odd), name)
