"""Streaming validation of raw landed order objects.

Objects arrive as rows ``(object_key, written_at, body)``. Every object is
checked on its own (no shuffle); records of valid objects and the quarantine of
invalid ones go to two file sinks, each with its own checkpoint, so every
object is processed once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souklake.session import new_work_dir
from souklake.sources import bronze
from souklake.sources import schemas as S
from souklake.streaming.core import run_available, table_stream

RECORDS = T.StructType(
    [
        *S.ORDER_RECORD.fields,
        T.StructField("object_key", T.StringType()),
        T.StructField("landed_on", T.DateType()),
        T.StructField("hour", T.IntegerType()),
    ]
)
ORDER_COLUMNS = [f.name for f in S.ORDER_RECORD.fields]


def start_order_files(objects_stream: DataFrame, out: str, quarantine: str, checkpoint: str) -> None:
    checked = bronze.objects_checked(objects_stream)
    recs = bronze.objects_records(checked.where(F.col("valid")), S.ORDER_RECORD).select(
        *ORDER_COLUMNS, "object_key", F.make_date("year", "month", "day").alias("landed_on"), "hour"
    )
    run_available(recs.writeStream.format("parquet").option("path", out), f"{checkpoint}/records")
    bad = checked.where(~F.col("valid")).select("object_key", "written_at", "reason")
    run_available(bad.writeStream.format("parquet").option("path", quarantine), f"{checkpoint}/quarantine")


def stream_order_files(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """Records of every valid raw order object picked up as a stream."""
    root = work_root or new_work_dir(spark, "stream_order_files")
    start_order_files(
        table_stream(spark, tables_dir, "order_files"), f"{root}/records", f"{root}/quarantine", f"{root}/_checkpoint"
    )
    return spark.read.schema(RECORDS).parquet(f"{root}/records")
