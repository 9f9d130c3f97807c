"""A small hand-made landing day (2024-01-02) and its expected figures."""

from __future__ import annotations

import datetime as dt

from souklake.sources import schemas as S

NBSP = " "
DAY = dt.date(2024, 1, 2)


def ts(h, m=0, day=DAY):
    return dt.datetime.combine(day, dt.time(h, m))


def cards(spark):
    rows = [
        (ts(22), "A 1", "Laptop", "1 299,000 DT", "Computing", "Laptops"),
        (ts(22), "B2", "Mouse", "25,500 DT", "Computing", "Accessories"),
        (ts(22), "C3", "Phone", "Sur commande", "Phones", "Smartphones"),
        (ts(22), "D4", "Screen", f"2{NBSP}000,000 DT", "TV", "LED"),
        (ts(23), "A 1", "Laptop", "1 199,000 DT", "Computing", "Laptops"),
    ]
    return spark.createDataFrame(rows, S.CATALOG_CARDS)


def orders(spark):
    def rec(landed, oid, cust, city, products, date):
        return (landed, oid, products, cust, "F", "L", "M", "30", city, "e@x", "+21600000000", date)

    rows = [
        rec(ts(0, 5), "o0", "cust1", "Ariana", ["B2"], "2024-01-01 23:40:00"),
        rec(ts(10, 1), "o1", "cust1", "Tunis", ["A1", "B2", "B2"], "2024-01-02 09:15:00"),
        rec(ts(10, 2), "o2", "cust2", "Sfax", ["C3"], "2024-01-02 09:45:00"),
        rec(ts(23, 1), "o3", "cust3", "Sousse", ["D4", "Z9"], "2024-01-02 22:05:00"),
        rec(ts(23, 2), "o4", "cust1", "Tunis", [], "2024-01-02 22:30:00"),
    ]
    return spark.createDataFrame(rows, S.ORDER_FEED)
