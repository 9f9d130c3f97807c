"""Validity intervals and sequence statistics over ordered events per key.

A key (customer, SKU) can hold a large share of all events, so ordering all of
its events in one window task does not scale. These operators first order
events inside (key, hour) buckets, then stitch buckets together through one
summary row per (key, hour); the only per-key window runs over those summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souklake.functions.columns import hour_start


def _bucket(ts: str) -> Column:
    """Time bucket of an event: its hour."""
    return F.date_trunc("hour", ts)


def change_points(df: DataFrame, key: str, ts: str, tiebreak: str, value: str) -> DataFrame:
    """Events where ``value`` differs from the key's previous event.

    Events are ordered by (ts, tiebreak); the first event of a key is a change.
    Returns (key, ts, value) of the change events.
    """
    ev = df.select(key, ts, tiebreak, value).withColumn("_bucket", _bucket(ts))
    order = [F.col(ts), F.col(tiebreak)]
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order)
    ev = ev.withColumn("_prev", F.lag(value).over(in_bucket)).withColumn("_pos", F.row_number().over(in_bucket))

    # One row per (key, bucket): its last value, then the previous bucket's last value.
    last = ev.groupBy(key, "_bucket").agg(F.max_by(F.col(value), F.struct(*order)).alias("_last"))
    w = Window.partitionBy(key).orderBy("_bucket")
    bounds = last.select(key, "_bucket", F.lag("_last").over(w).alias("_bucket_prev"), F.lag("_bucket").over(w).alias("_pb"))

    ev = ev.join(bounds, [key, "_bucket"], "left")
    prev = F.when(F.col("_pos") == 1, F.col("_bucket_prev")).otherwise(F.col("_prev"))
    first_ever = (F.col("_pos") == 1) & F.col("_pb").isNull()
    changed = first_ever | ~prev.eqNullSafe(F.col(value))
    return ev.where(changed).select(key, ts, tiebreak, value)


def intervals(changes: DataFrame, key: str, ts: str, value: str, tiebreak: str | None = None) -> DataFrame:
    """Validity intervals from change events: valid_to is the next change's start."""
    order = [F.col(ts)] + ([F.col(tiebreak)] if tiebreak else [])
    w = Window.partitionBy(key).orderBy(*order)
    nxt = F.lead(ts).over(w)
    return changes.select(
        key,
        value,
        F.col(ts).alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def gap_stats(df: DataFrame, key: str, ts: str, tiebreak: str) -> DataFrame:
    """Per key: count, mean, min and max of the seconds between consecutive events.

    Gaps inside an hour come from a window over (key, hour); gaps across hours
    join each hour's first event to the previous busy hour's last one. Mean gap is
    (last - first) / gaps, which needs no ordering at all.
    """
    ev = df.select(key, ts, tiebreak).withColumn("_bucket", _bucket(ts))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(F.col(ts), F.col(tiebreak))
    inner = (
        ev.withColumn("_gap", F.timestamp_diff("SECOND", F.lag(ts).over(in_bucket), F.col(ts)))
        .groupBy(key, "_bucket")
        .agg(
            F.min("_gap").alias("_min"),
            F.max("_gap").alias("_max"),
            F.min(ts).alias("_first"),
            F.max(ts).alias("_last"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    w = Window.partitionBy(key).orderBy("_bucket")
    across = inner.withColumn("_cross", F.timestamp_diff("SECOND", F.lag("_last").over(w), F.col("_first")))
    per_key = across.groupBy(key).agg(
        F.sum("_n").alias("_events"),
        F.min("_first").alias("_start"),
        F.max("_last").alias("_end"),
        F.least(F.min("_min"), F.min("_cross")).alias("min_gap_seconds"),
        F.greatest(F.max("_max"), F.max("_cross")).alias("max_gap_seconds"),
    )
    gaps = F.col("_events") - 1
    return per_key.where(gaps >= 1).select(
        key,
        gaps.alias("gaps"),
        (F.timestamp_diff("SECOND", F.col("_start"), F.col("_end")) / gaps).cast("double").alias("mean_gap_seconds"),
        F.col("min_gap_seconds").cast("bigint"),
        F.col("max_gap_seconds").cast("bigint"),
    )


def asof_join(events: DataFrame, versions: DataFrame, key: str, ts: str, value_cols: list[str]) -> DataFrame:
    """Left join each event to the version of its key in force at ``ts``:
    ``valid_from <= ts < valid_to`` (open when valid_to is NULL).

    An equi-join on the key plus a range condition; versions of one key are few,
    so a hot key only repeats a handful of comparisons per event.
    """
    v = versions.select(F.col(key).alias("_vkey"), "valid_from", "valid_to", *value_cols)
    cond = (
        (events[key] == v["_vkey"])
        & (v["valid_from"] <= events[ts])
        & (v["valid_to"].isNull() | (events[ts] < v["valid_to"]))
    )
    return events.join(v, cond, "left").drop("_vkey", "valid_from", "valid_to")


def counted_before(points: DataFrame, events: DataFrame, key: str, ts: str, n: str) -> DataFrame:
    """Add ``before`` to every point: the sum of ``n`` over its key's events earlier than ``ts``.

    Points are placed among the events and read running totals there, so the cost does
    not depend on how many events lie before a point, or on how many points share them.
    Totals run inside (key, hour) buckets and over one row for each bucket.
    """
    other = [c for c in points.columns if c not in (key, ts)]
    at_once = events.groupBy(key, ts).agg(F.sum(n).alias("_n"))
    rows = points.withColumn("_n", F.lit(None).cast("long")).unionByName(at_once, allowMissingColumns=True).withColumn("_bucket", hour_start(ts))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts, F.col("_n").isNotNull())  # points come before events of their time
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, "_bucket").agg(F.sum("_n").alias("_total")).select(key, "_bucket", F.sum("_total").over(earlier).alias("_earlier"))
    found = rows.withColumn("_here", F.sum("_n").over(in_bucket)).where(F.col("_n").isNull()).join(totals, [key, "_bucket"])
    return found.select(key, ts, *other, (F.coalesce("_here", F.lit(0)) + F.coalesce("_earlier", F.lit(0))).alias("before"))


def latest_value(value: Column | str, *order: Column) -> Column:
    """Aggregate: the value of the row that is greatest under ``order``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.max_by(v, F.struct(*order))
