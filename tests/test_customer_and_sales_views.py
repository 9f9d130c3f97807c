"""One view of each person, and sales cut by day, city and category."""

from __future__ import annotations

import datetime as dt

import pytest

from souklake.jobs import customers, sales
from souklake.sources import schemas as S

FIELDS = ["customer_id", "first_name", "last_name", "gender", "age", "city", "email", "phone"]


@pytest.fixture()
def shop(spark, work) -> str:
    """Three people with five ids, made up for the test."""
    at = lambda d, h: dt.datetime(2024, 3, d, h)
    person = lambda i, first, city, email, phone: (i, first, "Test", "F", "30", city, email, phone)
    seed = [person("CUST-1", "Ann", "Sfax", "ann@example.com", "+216 1"), person("CUST-2", "Anne", "Tunis", " ANN@example.com", "+216 2"),
            person("CUST-3", "Anna", "Gabes", None, "+2162"), person("CUST-4", "Bob", None, " ", None)]
    order = lambda landed, o, products, who, date: {"landed_at": landed, "order_id": o, "products": products, "order_date": date, **dict(zip(FIELDS, who))}
    feed = [order(at(5, 9), "o1", ["A 1", "B1"], person("CUST-2", "Anne", " Tunis", None, None), "2024-03-05 08:30:00"),
            order(at(5, 9), "o1", ["A 1", "B1"], person("CUST-2", "Anne", " Tunis", None, None), "2024-03-05 08:30:00"),
            order(at(6, 9), "o2", ["A1", None], person("CUST-3", "Anja", "TUNIS", None, None), "2024-03-06 08:00:00"),
            order(at(6, 9), "o3", [], person("CUST-9", "Zoe", "Sfax", None, None), "2024-03-06 08:10:00"),
            order(at(6, 9), "o4", ["B1"], person(None, "Eve", None, None, None), "2024-03-06 08:20:00")]
    card = lambda sku, price, category: {"landed_at": at(5, 1), "product_sku": sku, "product_name": sku, "product_price": price, "category": category, "subcategory": "s"}
    cards = [card("A1", "10,500 DT", "Phones"), card("B1", "2,000 DT", "Books")]
    for name, rows, schema in (("order_feed", feed, S.ORDER_FEED), ("catalog_cards", cards, S.CATALOG_CARDS)):
        spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema).write.parquet(f"{work}/{name}.parquet")
    spark.createDataFrame(seed, S.CUSTOMER_SEED).write.parquet(f"{work}/shoppers.parquet")
    return work


def test_one_row_per_person(spark, shop):
    got = {r.person_id: r for r in customers.single_customer_view(spark, shop).collect()}
    assert {k: (r.customer_ids, r.first_name, r.city, r.orders, r.units, r.spend) for k, r in got.items()} == {
        "CUST-1": (3, "Anja", "TUNIS", 2, 4, 23.0), "CUST-4": (1, "Bob", None, 0, 0, 0.0), "CUST-9": (1, "Zoe", "Sfax", 1, 0, 0.0)}
    assert (got["CUST-1"].first_order, got["CUST-1"].last_order) == (dt.datetime(2024, 3, 5, 8, 30), dt.datetime(2024, 3, 6, 8))
    assert got["CUST-4"].first_order is None


def test_persons_add_up_to_all_customers(spark, small_dir):
    total = lambda df: tuple(df.selectExpr("sum(orders)", "sum(units)", "round(sum(spend), 3)").first())
    persons = customers.single_customer_view(spark, small_dir)
    assert total(persons) == total(customers.customer_lifetime_value(spark, small_dir))
    assert persons.count() == persons.select("person_id").distinct().count()


def test_sales_in_all_groupings(spark, shop):
    rows = sales.sales_cube(spark, shop).collect()
    got = {tuple(r)[:6]: tuple(r)[6:] for r in rows}
    assert len(got) == len(rows)
    assert got[False, False, False, None, None, None] == (3, 2, 5, 25.0)
    assert got[False, True, False, None, "tunis", None] == (2, 2, 4, 23.0)
    assert got[False, True, False, None, None, None] == (1, 0, 1, 2.0)
    assert got[False, False, True, None, None, "Phones"] == (2, 2, 2, 21.0)
    assert got[False, False, True, None, None, None] == (1, 1, 1, 0.0)
    assert got[True, False, False, dt.date(2024, 3, 6), None, None] == (2, 1, 3, 12.5)
