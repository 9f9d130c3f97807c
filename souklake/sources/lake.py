"""The lake: silver and gold tables stored under one root, partitioned by day.

Each table lives at ``<root>/<layer>/<table>`` and is partitioned by
``year, month, day`` (order lines add ``landed_on``). Writes replace the
partitions of the days a run computed (dynamic partition overwrite), so a rerun
gives the same tables as one run. A run day whose result is empty has its
partition overwritten with an empty file, so stale rows of an earlier run do not
survive. Writes check the schema of an existing table first and errors
propagate.

``fmt`` is any Spark data source that supports partitioned overwrite; Parquet
is the default.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_COLS = ("year", "month", "day")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(p) and files.getFileStatus(p).isDirectory()


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def partitions_unsorted(spark: SparkSession, most: int = 8) -> Iterator[None]:
    """Within this block, a write task that meets up to ``most`` partitions keeps a file open for
    each, instead of sorting (and spilling) its rows by partition first. It sorts what comes after
    that. For rows that are laid out by day, so that a task meets few partitions."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(most))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


class SchemaMismatch(ValueError):
    """Raised when a write would change the type or columns of a stored table."""


class Lake:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        # Order lines repeat ids and names: zstd takes about a third less space than the default.
        self.options = {"compression": "zstd"} if fmt == "parquet" else {}

    # ---- paths and reads -------------------------------------------------
    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def exists(self, layer: str, table: str) -> bool:
        return path_exists(self.spark, self.path(layer, table))

    def stored_schema(self, layer: str, table: str) -> T.StructType | None:
        if not self.exists(layer, table):
            return None
        try:
            return self.spark.read.format(self.fmt).load(self.path(layer, table)).schema
        except AnalysisException as e:
            if "UNABLE_TO_INFER_SCHEMA" in str(e):
                return None
            raise

    def read(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Every day of a table."""
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(layer, table))

    def read_day(self, layer: str, table: str, day: dt.date, schema: T.StructType | None = None) -> DataFrame:
        """One day of a table; the predicate prunes partitions at the scan."""
        return self.read(layer, table, schema).where(
            (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)
        )

    def register(self, layer: str, table: str, view: str | None = None, schema: T.StructType | None = None) -> str:
        """Name a stored table so that SQL can query it."""
        name = view or f"{layer}_{table}"
        self.read(layer, table, schema).createOrReplaceTempView(name)
        return name

    # ---- writes ----------------------------------------------------------
    def check_schema(self, df: DataFrame, layer: str, table: str) -> None:
        stored = self.stored_schema(layer, table)
        if stored is None:
            return
        have = {f.name: f.dataType.simpleString() for f in stored.fields}
        new = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        if set(have) != set(new) or any(have[k] != new[k] for k in new):
            raise SchemaMismatch(f"{layer}/{table}: stored {have} but writing {new}")

    def append(self, df: DataFrame, layer: str, table: str, partition_cols: Sequence[str] = DAY_COLS, rebalance: bool = True) -> None:
        """Append rows; creates the table on first write. ``rebalance=False`` is for data that
        is already laid out by day upstream."""
        self.check_schema(df, layer, table)
        w = (df.hint("rebalance", *partition_cols) if partition_cols and rebalance else df).write.format(self.fmt).options(**self.options).mode("append")
        if partition_cols:
            w = w.partitionBy(*partition_cols)
        with partitions_unsorted(self.spark):
            w.save(self.path(layer, table))

    def replace_days(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        run_days: Iterable[dt.date],
        partition_cols: Sequence[str] = DAY_COLS,
        clear_empty: bool = True,
        rebalance: bool = True,
    ) -> None:
        """Write ``df``, replacing exactly the partitions it produces.

        ``run_days`` are the days the run computed; those among them with no
        row get an empty partition, so an earlier result for them is replaced
        too. The days written are observed during the write itself, without a
        second pass over the data. ``rebalance=False`` is for data that is
        already laid out by day upstream.
        """
        self.check_schema(df, layer, table)
        # Rebalance by the partition columns: adaptive execution sizes the write
        # tasks evenly and splits a large day, so each partition gets few, full files.
        balanced_df = df.hint("rebalance", *partition_cols) if rebalance else df
        if self.fmt == "delta":
            self._replace_days_delta(balanced_df, layer, table, run_days, partition_cols)
            return
        by_landing = "landed_on" in partition_cols
        stored = self._landed_partitions(layer, table, run_days, partition_cols) if by_landing else set()
        obs = Observation(f"days_{layer}_{table}")
        watched = balanced_df.observe(obs, F.collect_set(F.struct(*[F.col(c) for c in partition_cols])).alias("parts"))
        with partitions_unsorted(self.spark):
            (
                watched.write.format(self.fmt)
                .options(**self.options)
                .mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*partition_cols)
                .save(self.path(layer, table))
            )
        data_fields = [f for f in df.schema.fields if f.name not in partition_cols]
        for part in sorted(stored - {tuple(r) for r in obs.get["parts"]}, key=str):
            self._write_empty(layer, table, dict(zip(partition_cols, part)), T.StructType(data_fields))
        if by_landing or not clear_empty or list(partition_cols[:3]) != list(DAY_COLS):
            return
        written = {dt.date(r["year"], r["month"], r["day"]) for r in obs.get["parts"] if r["year"] is not None}
        for day in sorted(set(run_days) - written):
            self._empty_partition(layer, table, day, T.StructType(data_fields), partition_cols)

    def versions(self, layer: str, table: str) -> tuple[int, int]:
        """Numbers of a keyed table's latest complete version and of the latest one begun; 0 if none."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(layer, table))
        store = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in store.listStatus(folder)] if store.exists(folder) else []
        begun = sorted(int(n[1:]) for n in names if re.fullmatch(r"v\d+", n))
        complete = [n for n in begun if path_exists(self.spark, f"{self.path(layer, table)}/v{n}/_SUCCESS")]
        return max(complete, default=0), max(begun, default=0)

    def current(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The latest complete version of a table written by ``replace_table``, if there is one."""
        version, _ = self.versions(layer, table)
        return self.read(layer, f"{table}/v{version}", schema) if version else None

    def replace_table(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Replace a whole table and return it as stored.

        The rows go to a new version beside the current one. Readers switch to it when the
        marker of its complete write appears, so a write that fails loses nothing, and ``df``
        may read the version that it replaces. Old versions stay for their readers; delete
        them when none is left.
        """
        version, begun = self.versions(layer, table)
        if version:
            self.check_schema(df, layer, f"{table}/v{version}")
        # The marker is the switch, whatever the session's settings say about it.
        df.write.format(self.fmt).options(**self.options).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(f"{self.path(layer, table)}/v{begun + 1}")
        return self.read(layer, f"{table}/v{begun + 1}", df.schema)

    def with_earlier_days(self, df: DataFrame, layer: str, table: str, landed: str = "landed_at") -> DataFrame:
        """Store rows by their landing day, in place of what earlier runs stored for those
        days, and return the rows of all days. A run brings whole landing days."""
        parts = {"year": F.year(landed), "month": F.month(landed), "day": F.dayofmonth(landed)}
        self.replace_days(df.withColumns(parts), layer, table, [], clear_empty=False)
        return self.read(layer, table, T.StructType([*df.schema.fields, *[T.StructField(c, T.IntegerType()) for c in DAY_COLS]])).drop(*DAY_COLS)

    def merge(self, df: DataFrame, layer: str, table: str, keys: Sequence[str]) -> DataFrame:
        """Upsert ``df`` into a table keyed by ``keys``: its rows replace stored
        rows with the same key and new keys are inserted. Merging the same rows
        again changes nothing."""
        old = self.current(layer, table, df.schema)
        if old is not None:
            df = old.join(df.select(*keys).distinct(), list(keys), "left_anti").select(*df.columns).unionByName(df)
        return self.replace_table(df, layer, table)

    def _replace_days_delta(self, df: DataFrame, layer: str, table: str, run_days, partition_cols) -> None:
        """Delta tables: one atomic overwrite of the run days' partitions
        (``replaceWhere``), which also empties days without rows."""
        days = sorted(set(run_days))
        if "landed_on" in partition_cols:
            where = "landed_on IN (" + ", ".join(f"DATE'{d.isoformat()}'" for d in days) + ")"
        else:
            where = " OR ".join(f"(year = {d.year} AND month = {d.month} AND day = {d.day})" for d in days)
        (
            df.write.format("delta")
            .mode("overwrite")
            .option("replaceWhere", where)
            .partitionBy(*partition_cols)
            .save(self.path(layer, table))
        )

    def _empty_partition(self, layer, table, day, data_schema, partition_cols) -> None:
        if len(partition_cols) == 3:
            self._write_empty(layer, table, {"year": day.year, "month": day.month, "day": day.day}, data_schema)

    def _write_empty(self, layer: str, table: str, part: dict, data_schema: T.StructType) -> None:
        """Replace one stored partition by an empty file."""
        names = [f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in part.items()]
        empty = self.spark.createDataFrame([], data_schema)
        empty.write.format(self.fmt).mode("overwrite").save("/".join([self.path(layer, table), *names]))

    def _landed_partitions(self, layer: str, table: str, run_days: Iterable[dt.date], partition_cols: Sequence[str]) -> set[tuple]:
        """Stored partitions with rows that earlier runs for these landing days wrote: a
        few for each day, read from partition values only."""
        if self.stored_schema(layer, table) is None:
            return set()
        rows = self.read(layer, table).where(F.col("landed_on").isin(list(run_days)))
        return {tuple(r) for r in rows.select(*partition_cols).distinct().collect()}
