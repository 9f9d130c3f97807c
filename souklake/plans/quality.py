"""Validation with quarantine: split rows into accepted and rejected with a reason.

Each validator returns ``(accepted, rejected)``; ``rejected`` carries the input
columns and the first failing rule in ``reason``. Both come from one pass of
expressions over the input (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souklake.functions.columns import ORDER_TIME_PATTERN

CUSTOMER_ID_PATTERN = r"^CUST-\d+\z"
INTEGER_PATTERN = r"^[+-]?\d+\z"
PHONE_PATTERN = r"^\+216\d{8}\z"
AGE_MIN, AGE_MAX = 18, 70


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose check is not true (NULL counts as failing)."""
    expr = None
    for name, ok in rules:
        bad = ~F.coalesce(ok, F.lit(False))
        expr = F.when(bad, F.lit(name)) if expr is None else expr.when(bad, F.lit(name))
    return expr


def split_by_reason(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def validate_customers(seed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed, trimmed customers and the rejected seed rows.

    Rules, in order: id is 'CUST-' and digits; age trimmed is an integer from 18
    to 70; city is not blank; phone without spaces is '+216' and 8 digits.
    """
    age = F.trim("age")
    phone = F.replace(F.col("phone"), F.lit(" "), F.lit(""))
    rules = [
        ("customer_id", F.col("customer_id").rlike(CUSTOMER_ID_PATTERN)),
        (
            "age",
            age.rlike(INTEGER_PATTERN)
            & age.try_cast("int").between(AGE_MIN, AGE_MAX),
        ),
        ("city", ~F.col("city").rlike(r"^\s*\z")),
        ("phone", phone.rlike(PHONE_PATTERN)),
    ]
    ok, rejected = split_by_reason(seed, first_failure(rules))
    accepted = ok.select(
        "customer_id",
        F.trim("first_name").alias("first_name"),
        F.trim("last_name").alias("last_name"),
        "gender",
        F.trim("age").cast("int").alias("age"),
        F.trim("city").alias("city"),
        F.lower(F.trim("email")).alias("email"),
        F.replace(F.col("phone"), F.lit(" "), F.lit("")).alias("phone"),
    )
    return accepted, rejected


def split_order_dates(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records with a valid 'yyyy-MM-dd HH:mm:ss' order time, and the others
    with reason 'missing' (NULL or blank) or 'malformed'."""
    d = F.col("order_date")
    parsed = F.when(d.rlike(ORDER_TIME_PATTERN), d.try_cast("timestamp_ntz"))
    reason = F.when(d.isNull() | d.rlike(r"^\s*\z"), F.lit("missing")).when(parsed.isNull(), F.lit("malformed"))
    return split_by_reason(feed, reason)
