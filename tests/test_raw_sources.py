"""From stored pages and raw order objects to gold, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

from souklake.jobs.catalog import bronze_catalog_from_pages, catalog_current_from_pages
from souklake.jobs.raw_sources import gold_from_raw_sources


def _price(text):
    try:
        return Decimal(text.replace(",", ".").replace("DT", "").replace(" ", "").strip("\n\t\r"))
    except InvalidOperation:
        return None


def _time(text):
    try:
        return dt.datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S") if len(text or "") == 19 else None
    except ValueError:
        return None


def _plain_gold(cards, records):
    by_sku = defaultdict(list)
    for c in cards:
        by_sku[c.product_sku.replace(" ", "")].append(c)
    units, hours, spend, customers = Counter(), Counter(), {}, {}
    key = lambda r: (_time(r.order_date) or dt.datetime.min, [-ord(c) for c in r.order_id])
    for r in sorted(records, key=key):
        customers[r.landed_on, r.customer_id] = r.city
    for r in records:
        placed = _time(r.order_date)
        if placed is None or placed.date() != r.landed_on:
            continue
        for sku in r.products or []:
            for card in by_sku.get(sku) or [None]:
                units[r.landed_on, card and card.category] += card is not None
                hours[r.landed_on, str(placed.hour)] += 1
                if r.customer_id is not None:
                    at = r.landed_on, customers[r.landed_on, r.customer_id]
                    price = _price(card.product_price) if card else None
                    spend[at] = spend.get(at) if price is None else (spend.get(at) or 0) + price
    sections = {"units_by_category": units, "orders_by_hour": hours, "spending_by_city": spend}
    return {(d.year, d.month, d.day, s, label): None if v is None else round(float(v), 3) for s, found in sections.items() for (d, label), v in found.items()}


def test_current_catalog_from_pages(spark, small_dir):
    best = {}
    for c in bronze_catalog_from_pages(spark, small_dir).collect():
        card = tuple(c[k].encode() for k in ("product_name", "product_price", "category", "subcategory"))
        sku = c.product_sku.replace(" ", "")
        best[sku] = min(best.get(sku, card), card)
    got = catalog_current_from_pages(spark, small_dir)
    assert got.columns == ["product_sku", "product_name", "product_price", "product_category", "product_subcategory"]
    want = {}
    for sku, card in best.items():
        name, price, category, subcategory = (x.decode() for x in card)
        want[sku] = (name, None if _price(price) is None else float(_price(price)), category, subcategory)
    rows = got.collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)
