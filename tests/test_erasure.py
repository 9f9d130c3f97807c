"""Erasing customers: whose rows change, what stays, and what is left in stored files."""

from __future__ import annotations

import datetime as dt
import gzip
from pathlib import Path

from pyspark.sql import functions as F

from souklake.jobs.daily import daily_refresh
from souklake.jobs.erasure import PERSONAL_FIELDS, erase_customers
from souklake.sources import schemas as S
from souklake.sources.lake import Lake

FIELDS = S.CUSTOMER_FIELDS


def _shop(spark, work):
    """Invented customers; the first two share a phone number."""
    person = lambda i, email, phone: (i, "Ann", "Test", "F", "30", "Sfax", email, phone)
    seed = [person("C1", "one@example.com", "+216 1"), person("C2", "two@example.com", "+2161"), person("C3", "three@example.com", " "),
            person(None, "TWO@example.com", None)]
    buyers = [person("C1", None, None), person("C2", "x", ""), person("C9", " Two@Example.com", None), person(None, None, "+21 61"),
              person("C3", "three@example.com", " "), person(None, None, None), person("C1", None, None)]
    feed = [{"landed_at": dt.datetime(2024, 3, 5, 9), "order_id": f"o{k}", "products": ["A1"], "order_date": "2024-03-05 08:30:00", **dict(zip(FIELDS, b))}
            for k, b in enumerate(buyers)]
    card = (dt.datetime(2024, 3, 5, 1), "A1", "A", "2,000 DT", "c", "s")
    for name, rows, schema in (("shoppers", seed, S.CUSTOMER_SEED), ("order_feed", feed, S.ORDER_FEED), ("catalog_cards", [card], S.CATALOG_CARDS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{work}/{name}.parquet")


def test_all_rows_of_a_person_are_erased(spark, work):
    _shop(spark, work)
    rows = {r.order_id: r for r in erase_customers(spark, work, ["C1"], f"{work}/lake", "made-up secret").collect()}
    assert {o for o, r in rows.items() if r.erased} == {"o0", "o1", "o2", "o3", "o6"} and len(rows) == 7
    for r in rows.values():
        assert r.city == "Sfax" and r.products == ["A1"]
        assert not r.erased or all(r[c] is None for c in PERSONAL_FIELDS)
    ids = {o: r.customer_id for o, r in rows.items()}
    assert ids["o0"] == ids["o6"] and len({ids[o] for o in ("o0", "o1", "o2")}) == 3 and ids["o3"] is None and ids["o4"] == "C3"
    assert not {ids["o0"], ids["o1"], ids["o2"]} & {"C1", "C2", "C3", "C9"}
    lake = Lake(spark, f"{work}/lake")
    assert [r.customer_id for r in lake.read("bronze", "customer_seed").collect()] == ["C3"]
    # No table of the lake holds an erased value.
    for path in sorted({str(p.parent) for p in Path(lake.root).rglob("*.parquet")}):
        stored = " ".join(str(r).lower() for r in spark.read.parquet(path).collect())
        assert not any(f"'{v}'" in stored for v in ("c1", "c2", "c9", "two@example.com", "one@example.com", "+216 1", "+2161")), path
    landed = "".join(gzip.open(p, "rt").read() for p in Path(lake.root).rglob("*.json.gz"))
    assert "C3" in landed and not any(v in landed for v in ('"C1"', '"C2"', '"C9"', "wo@", "one@", "+216"))


def test_sales_figures_stay(spark, small_dir, work):
    erased = erase_customers(spark, small_dir, lake_root=f"{work}/erased")
    assert erased.where("erased").count() > 0 and erased.where(F.col("customer_id") == "CUST-1000").isEmpty()
    daily_refresh(spark, small_dir, f"{work}/plain")
    for table in ("units_by_category", "orders_by_hour"):
        a, b = (Lake(spark, f"{work}/{r}").read("gold", table) for r in ("erased", "plain"))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty() and not a.isEmpty()
