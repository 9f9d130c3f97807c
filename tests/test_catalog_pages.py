"""The page-derived catalog snapshot against a plain regular-expression walk of
the stored pages of the mid scale (the shop's markup there is regular)."""

from __future__ import annotations

import datetime as dt
import re

import duckdb

from souklake.jobs import catalog
from souklake.sources.lake import Lake


def _regex_snapshot(tables_dir):
    rows = duckdb.sql(f"select page_url, http_status, html from '{tables_dir}/shop_pages.parquet'").fetchall()
    store = {u: h for u, s, h in rows if s == 200 and h is not None}
    menu_re = re.compile(r'<li class="rootverticalnav nav-1 category-item">(.*?)</li></ul></nav>', re.S)
    skus = []
    for h in store.values():
        m = menu_re.search(h)
        if not m:
            continue
        for block in re.split(r'<div class="grid-item-6 clearfix">', m.group(1))[1:]:
            for href in re.findall(r'<a class="clearfix" href="([^"]*)"><span>', block):
                page = store.get(href)
                if page is None:
                    continue
                labels = re.findall(r'<li class="page-item"><a[^>]*>(.*?)</a>', page)
                if len(labels) >= 2:
                    if not labels[-2].strip().isdigit():
                        continue
                    n = int(labels[-2].strip())
                else:
                    n = 1
                for i in range(1, n + 1):
                    listing = store.get(f"{href}?page{i}")
                    for card in re.split(r'<div class="card-body', listing or "")[1:]:
                        card = card.split('<button class="tocart"', 1)[0]
                        sku = re.search(r'<div class="sku">(.*?)</div>', card, re.S)
                        if 'product-item-link' in card and sku and "final-price" in card:
                            skus.append(sku.group(1))
    return sorted(skus)


def test_snapshot_matches_regex_walk(spark, mid_dir):
    got = sorted(r.product_sku for r in catalog.bronze_catalog_from_pages(spark, mid_dir).collect())
    assert got == _regex_snapshot(mid_dir)


def test_crawl_audit_finds_every_gap(spark, work):
    """A small shop made up for the test: six listings, of which one can be read in full."""
    urls = ["/full", "/gap", "/gone", "/broken", "/odd", "/none"]
    menu = "".join(f'<a class="clearfix" href="{u}"><span>s</span></a>' for u in urls + ["/full"])
    home = ('<li class="rootverticalnav nav-1 category-item"><div class="grid-item-6 clearfix"><div class="title_normal"><a>c</a></div>'
            f'{menu}<a class="clearfix"><span>without a link</span></a></div></li>')
    labels = lambda *names: "".join(f'<li class="page-item"><a>{n}</a></li>' for n in names)
    card = '<div class="card-body"><a class="product-item-link">n</a><div class="sku">k</div><span class="final-price">1</span></div>'
    pages = [("/", 200, home), ("/full", 200, labels("1", "next")), ("/full?page1", 200, card * 2 + '<div class="card-body"></div>'),
             ("/gap", 200, labels("1", "3", "next")), ("/gap?page1", 200, ""), ("/gap?page2", 500, card), ("/broken", 200, None),
             ("/odd", 200, card + labels("many", "next")), ("/none", 200, labels("0", "next"))]
    rows = [(u, dt.datetime(2024, 3, 5), status, html) for u, status, html in pages]
    spark.createDataFrame(rows, "page_url string, fetched_at timestamp_ntz, http_status int, html string").write.parquet(f"{work}/shop_pages.parquet")
    got = {(r.listing_url, r.page): tuple(r)[2:] for r in catalog.crawl_audit(spark, work, f"{work}/out").collect()}
    assert got == {
        ("/full", 1): ("/full?page1", "read", 2, 1), ("/gap", 1): ("/gap?page1", "read", 0, 0), ("/gap", 2): ("/gap?page2", "failed", 0, 0),
        ("/gap", 3): ("/gap?page3", "missing", 0, 0), ("/gone", None): ("/gone", "missing", 0, 0),
        ("/broken", None): ("/broken", "failed", 0, 0), ("/odd", None): ("/odd", "uncounted", 0, 0)}
    again = spark.read.parquet(Lake(spark, f"{work}/out").path("crawl", "to_fetch"))
    assert {r.page_url for r in again.collect()} == {"/gap?page2", "/gap?page3", "/gone", "/broken", "/odd"}
