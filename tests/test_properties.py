"""Property tests: the price rule against a plain-Python statement of it, and
order lines against basket sizes."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from souklake.functions.columns import parse_price
from souklake.plans import gold, silver

NBSP = " "
CONTROL = "".join(chr(i) for i in range(33))
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)")


def price_rule(text):
    """',' -> '.', drop 'DT', drop U+0020, ignore surrounding control white space."""
    if text is None:
        return None
    t = text.replace(",", ".").replace("DT", "").replace(" ", "").strip(CONTROL)
    if not NUMBER.fullmatch(t):
        return None
    try:
        return Decimal(t).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


TEXT = st.text(alphabet=list("0123456789,. -DTt\n") + [NBSP], max_size=12)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), TEXT), min_size=50, max_size=150))
def test_price_rule_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_price("v")).collect()]
    assert got == [price_rule(t) for t in texts]


BASKET = st.lists(st.sampled_from(["A", "B", "C", "Z 1", None]), max_size=6)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(BASKET, st.integers(0, 23)), min_size=1, max_size=30))
def test_lines_equal_basket_items_with_a_unique_catalog(spark, orders):
    import datetime as dt

    day = dt.date(2024, 3, 6)
    rows = [
        (dt.datetime(2024, 3, 6, 23), f"o{i}", b, "c", None, None, None, None, None, None, None, f"2024-03-06 {h:02d}:30:00")
        for i, (b, h) in enumerate(orders)
    ]
    feed = spark.createDataFrame(rows, "landed_at timestamp_ntz, order_id string, products array<string>, customer_id string, "
                                 "first_name string, last_name string, gender string, age string, city string, email string, "
                                 "phone string, order_date string")
    cards = spark.createDataFrame(
        [(dt.datetime(2024, 3, 6, 3), s, s, "1,000 DT", "K", "S") for s in ("A", "B", "C")],
        "landed_at timestamp_ntz, product_sku string, product_name string, product_price string, category string, subcategory string",
    )
    lines = silver.lines_dated_run_day(
        silver.order_lines(silver.landed_on_days(feed, [day]), silver.products(silver.landed_on_days(cards, [day])))
    )
    assert lines.count() == sum(len(b) for b, _ in orders)
    hours = gold.orders_by_hour(lines).agg(F.sum("orders_count")).first()[0] or 0
    assert hours == lines.count()
