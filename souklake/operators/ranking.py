"""Global ordering without a single-partition window.

``Window.orderBy`` with no partition key moves every row into one task. These
operators instead range-partition and sort the data across tasks, number rows
inside each partition, and add the row counts of earlier partitions (a table
with one row per partition). The sorted data is checkpointed to the shared
folder first, so both passes see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souklake.session import ensure_checkpoint_dir, shuffle_partitions


def global_index(df: DataFrame, order: Sequence[Column], name: str = "idx", partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based position ``name`` under ``order`` (ties by the order given)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or shuffle_partitions(spark)
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition: a running sum over them is tiny.
    offsets = sizes.select(
        "_pid", "_first", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset")
    )
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first"))
        .drop("_pid", "_mid", "_first", "_offset")
    )


def ntile_of_index(idx: Column | str, n_rows: Column | str, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 0-based position, as SQL NTILE assigns it:
    sizes differ by at most one and earlier buckets are the larger ones."""
    i = F.col(idx) if isinstance(idx, str) else idx
    n = F.col(n_rows) if isinstance(n_rows, str) else n_rows
    q = F.floor(n / buckets)
    r = n - q * buckets
    big = r * (q + 1)
    return F.when(i < big, F.floor(i / (q + 1)) + 1).otherwise(r + F.floor((i - big) / q) + 1).cast("int")
