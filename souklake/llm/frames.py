"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souklake.session import new_work_dir


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """The whole input row in one column ``row``, beside the named columns: no
    column of the input can clash with those that an operator adds on its way."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       *[c.alias(k) for k, c in columns.items()])


def unpacked(rows: DataFrame, **columns: Column) -> DataFrame:
    """The columns of ``row`` and the named ones, which replace input columns of their name."""
    kept = [f.name for f in rows.schema["row"].dataType.fields if f.name.lower() not in {c.lower() for c in columns}]
    return rows.select(*[F.col(f"row.`{c}`").alias(c) for c in kept], *[c.alias(k) for k, c in columns.items()])


def map_tables(rows: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str, size: int = 1000) -> DataFrame:
    """Replace every ``size`` rows of an Arrow batch by the columns that ``function`` makes
    from them. Memory is given back after each batch, as a Python worker outlives its task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                yield pa.RecordBatch.from_pydict(function(batch.slice(start, size)))
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)


_OPEN: list[list[str]] = []  # folders written for results that are not complete yet, innermost last


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder under the session's shared one and read them back: they
    are computed once, and later steps do not depend on the executors that made them."""
    path = new_work_dir(rows.sparkSession, name)
    if _OPEN:
        _OPEN[-1].append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def settled(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``build`` returns, and delete the folders that it stored on its way: the
    result no longer reads them."""
    _OPEN.append([])
    try:
        result = build()
        made = _OPEN.pop()
    except BaseException:
        _OPEN.pop()
        raise
    result = stored(result, name)
    hadoop = result.sparkSession.sparkContext
    for path in map(hadoop._jvm.org.apache.hadoop.fs.Path, made):
        path.getFileSystem(hadoop._jsc.hadoopConfiguration()).delete(path, True)
    return result


def within(rows: DataFrame, few: DataFrame, keys: list[str], limit: int = 1_000_000) -> DataFrame:
    """Rows whose keys are among those of ``few``. Up to ``limit`` keys are sent to all
    tasks; more are joined by a shuffle."""
    named = few.select(*keys).distinct()
    named = F.broadcast(named) if named.count() <= limit else named
    same = [rows[k].eqNullSafe(named[k]) for k in keys]
    return rows.join(named, same, "left_semi")
