"""Both sales channels side by side."""

from __future__ import annotations

from souklake.jobs import sales


def test_first_record_of_an_order(spark):
    """The smallest object key wins, then the place in the object."""
    records = [("b", "o1", "late object"), ("a", "o1", "first"), ("a", "o1", "second"), ("a", None, "no id"), ("a", "o2", "bad time")]
    frame = spark.createDataFrame(records, "object_key string, order_id string, city string").coalesce(1).selectExpr(
        "*", "if(order_id = 'o2', '05/03/2024 10:00', '2024-03-05 10:00:00') order_date")
    assert [r.city for r in sales.orders_of_files(frame).collect()] == ["first"]
