"""Menu, pagination and card extraction on hand-written pages, odd markup included."""

from __future__ import annotations

from souklake.functions import html as H
from souklake.plans import catalog

MENU = """
<li class="rootverticalnav nav-1 category-item">
  <div class="grid-item-6 clearfix">
    <div class="title_normal"><a href="/computing">Computing</a></div>
    <a class="clearfix" href="https://shop.example/laptops"><span>Laptops</span></a>
  </div>
</li>
<a class="clearfix" href="/outside"><span>Ignored</span></a>
"""

LISTING = """
<div class="card-body featured">
  <img src="a.png"><a class="product-item-link">Laptop &amp; <b>bag</b></a>
  <div class="sku">A 1</div><span class="final-price">1 299,000 DT</span>
</div>
<div class="card-body"><a class="product-item-link">Cable</a><div class="sku">E5</div></div>
<ul>
  <li class="page-item"><a>1</a></li>
  <li class="page-item"><a>2</a></li>
  <li class="page-item"><a>Next</a></li>
</ul>
"""


def test_menu_links():
    assert H.menu_links(H.parse(MENU)) == [("Computing", "Laptops", "https://shop.example/laptops")]


def test_menu_class_must_match_exactly():
    page = MENU.replace("rootverticalnav nav-1 category-item", "rootverticalnav nav-1 category-item extra")
    assert H.menu_links(H.parse(page)) is None


def test_cards_and_dropped():
    cards, dropped = H.product_cards(H.parse(LISTING))
    assert cards == [("Laptop & bag", "A 1", "1 299,000 DT")]
    assert dropped == 1


def test_page_labels():
    assert H.page_labels(H.parse(LISTING)) == ["1", "2", "Next"]


def test_empty_text_kept_and_unclosed_tags():
    page = '<div class="card-body"><p><a class="product-item-link"></a><div class="sku"> X 9 </div><span class="final-price">5,000 DT</span>'
    cards, dropped = H.product_cards(H.parse(page))
    assert cards == [("", " X 9 ", "5,000 DT")] and dropped == 0


def test_stray_end_tags_and_void_elements():
    page = '</span><div class="card-body"><br><img src=x><input><a class="product-item-link">N<br>ame</a></p><div class="sku">S</div><span class="final-price">1 DT</span></div>'
    assert H.product_cards(H.parse(page))[0] == [("Name", "S", "1 DT")]


def test_page_count_expression(spark):
    df = spark.createDataFrame(
        [(["1", "2", "Next"],), (["1"],), ([],), (["1", "…", "Suivant"],), ([" 7 ", "x"],)], "page_labels array<string>"
    )
    assert [r[0] for r in df.select(catalog.page_count()).collect()] == [2, 1, 1, None, 7]


def test_snapshot_from_pages(spark):
    home = MENU.replace("https://shop.example/laptops", "https://shop.example/laptops")
    pages = spark.createDataFrame(
        [
            ("https://shop.example/", None, 200, home),
            ("https://shop.example/laptops", None, 200, LISTING),
            ("https://shop.example/laptops?page1", None, 200, LISTING),
            ("https://shop.example/laptops?page2", None, 503, None),
        ],
        "page_url string, fetched_at timestamp_ntz, http_status int, html string",
    )
    parsed = catalog.parse_pages(pages)
    assert [tuple(r) for r in catalog.page_counts(parsed).collect()] == [("https://shop.example/laptops", 2)]
    snap = [tuple(r) for r in catalog.catalog_snapshot(parsed).collect()]
    # Page 2 is not stored as readable, so only page 1's complete card remains.
    assert snap == [("A 1", "Laptop & bag", "1 299,000 DT", "Computing", "Laptops")]
    counts = catalog.extraction_counts(parsed).first()
    assert counts.pages == 3 and counts.pages_without_menu == 2 and counts.dropped_cards == 2
