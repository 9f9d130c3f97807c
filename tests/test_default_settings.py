"""Jobs in a session that leaves the number of shuffle partitions to Spark."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobs_by_name import job
from souklake.operators.ranking import global_index


@pytest.fixture()
def unset(spark):
    s = spark.newSession()
    s.conf.unset("spark.sql.shuffle.partitions")
    return s


def test_rows_are_numbered(unset):
    rows = global_index(unset.range(50), [F.desc("id")]).collect()
    assert sorted((r.idx, r.id) for r in rows) == [(i, 49 - i) for i in range(50)]
