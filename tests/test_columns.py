"""Price, SKU and order-time rules on hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from souklake.functions.columns import normalize_sku, parse_order_time, parse_price

NBSP = " "


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_price_rules(spark):
    texts = ["1 299,000 DT", "-5,5DT", "\n12,5 DT\n", "1.299,000 DT", "12 dt", "12D", "", None, f"1{NBSP}299,000 DT", "Sur commande", "25,500 DT"]
    got = _one(spark, texts, parse_price("v"))
    want = [Decimal("1299.000"), Decimal("-5.500"), Decimal("12.500"), None, None, None, None, None, None, None, Decimal("25.500")]
    assert got == want


def test_price_unicode_spaces(spark):
    got = _one(spark, [f"1{NBSP}299,000 DT", f"2{NBSP}000,000\tDT"], parse_price("v", unicode_spaces=True))
    assert got == [Decimal("1299.000"), Decimal("2000.000")]


def test_currency_removed_before_spaces(spark):
    # 'D T' is not the currency token, so the text stays unparseable.
    assert _one(spark, ["12 D T"], parse_price("v")) == [None]


def test_sku_normalisation_keeps_case_and_tabs(spark):
    got = _one(spark, ["AB 12", "[AB 12]", "ab12", "A\tB", None], normalize_sku("v"))
    assert got == ["AB12", "[AB12]", "ab12", "A\tB", None]


def test_order_time_strict_layout(spark):
    texts = ["2024-03-05 07:05:03", "2024-03-05T07:05:03", "05/03/2024 07:05", "", None, "2024-02-30 10:00:00", "2024-3-05 07:05:03", "2024-03-05 07:05:03\n"]
    got = _one(spark, texts, parse_order_time("v"))
    assert got == [dt.datetime(2024, 3, 5, 7, 5, 3)] + [None] * 7


def test_order_time_type_is_ntz(spark):
    df = spark.createDataFrame([("2024-03-05 07:05:03",)], "v string").select(parse_order_time("v").alias("t"))
    assert df.schema["t"].dataType.simpleString() == "timestamp_ntz"
    assert df.select(F.hour("t")).first()[0] == 7
