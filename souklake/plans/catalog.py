"""Catalog extraction from stored shop pages.

Pages are rows ``(page_url, http_status, html)``. Each readable page is parsed
once, on the executors (``mapInPandas`` over Arrow batches), into its menu
links, pagination labels and complete product cards; everything after that is
Spark: page counts, listing-page URLs, joins on URL and the catalog snapshot.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souklake.functions import html as H

# Ship the parsing code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(H)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

S = T.StringType()
LINK = T.StructType([T.StructField("category", S), T.StructField("subcategory", S), T.StructField("url", S)])
CARD = T.StructType(
    [T.StructField("product_name", S), T.StructField("product_sku", S), T.StructField("product_price", S)]
)
PARSED = T.StructType(
    [
        T.StructField("page_url", S),
        T.StructField("has_menu", T.BooleanType()),
        T.StructField("links", T.ArrayType(LINK)),
        T.StructField("page_labels", T.ArrayType(S)),
        T.StructField("cards", T.ArrayType(CARD)),
        T.StructField("dropped_cards", T.IntegerType()),
    ]
)

PAGE_SUFFIX = "?page"


def readable(pages: DataFrame) -> DataFrame:
    """Pages fetched with status 200 and some html."""
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def _parse_batches(batches):
    for pdf in batches:
        out = {k: [] for k in ("page_url", "has_menu", "links", "page_labels", "cards", "dropped_cards")}
        for url, doc in zip(pdf["page_url"], pdf["html"]):
            root = H.parse(doc)
            menu = H.menu_links(root)
            cards, dropped = H.product_cards(root)
            out["page_url"].append(url)
            out["has_menu"].append(menu is not None)
            out["links"].append([{"category": c, "subcategory": s, "url": u} for c, s, u in menu or []])
            out["page_labels"].append(H.page_labels(root))
            out["cards"].append([{"product_name": n, "product_sku": k, "product_price": p} for n, k, p in cards])
            out["dropped_cards"].append(dropped)
        yield pd.DataFrame(out)


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per readable page with everything extracted from it."""
    return readable(pages).select("page_url", "html").mapInPandas(_parse_batches, PARSED)


def category_links(parsed: DataFrame) -> DataFrame:
    """(page_url, category, subcategory, url) of every menu link."""
    return parsed.select("page_url", F.inline("links"))


def page_count(labels: str = "page_labels") -> F.Column:
    """With two or more pagination items, the second-to-last label as an integer
    (NULL when it is not one); otherwise 1."""
    a = F.col(labels)
    return F.when(F.size(a) >= 2, F.trim(F.try_element_at(a, F.lit(-2))).try_cast("int")).otherwise(F.lit(1))


def page_counts(parsed: DataFrame) -> DataFrame:
    """(url, page_count) of every distinct menu link whose page is stored and readable."""
    links = category_links(parsed).select("url").distinct()
    counts = parsed.select(F.col("page_url").alias("url"), page_count().alias("page_count"))
    return links.join(counts, "url", "inner")


def listing_urls(counts: DataFrame, suffix: str = PAGE_SUFFIX) -> DataFrame:
    """One row per listing page ``url + suffix + i`` for i in 1..page_count."""
    pages = F.transform(
        F.sequence(F.lit(1), F.col("page_count")), lambda i: F.concat(F.col("url"), F.lit(suffix), i.cast("string"))
    )
    return counts.where(F.col("page_count") >= 1).select("url", F.explode(pages).alias("listing_url"))


def product_cards(parsed: DataFrame) -> DataFrame:
    """(page_url, product_sku, product_name, product_price) of every complete card."""
    return parsed.select("page_url", F.inline("cards")).select("page_url", "product_sku", "product_name", "product_price")


def catalog_snapshot(parsed: DataFrame) -> DataFrame:
    """Cards of every listing page reached from the menus, with their listing's
    category and subcategory; a product in two listings gives two rows."""
    links = category_links(parsed).select("category", "subcategory", "url").distinct()
    pages = listing_urls(page_counts(parsed))
    cards = product_cards(parsed)
    return (
        links.join(pages, "url")
        .join(cards, pages["listing_url"] == cards["page_url"])
        .select("product_sku", "product_name", "product_price", "category", "subcategory")
    )


def listing_audit(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every listing page that the menus and page counts call for, whether it could be read,
    and its complete and incomplete cards.

    ``state`` is ``missing`` (not stored), ``failed`` (stored without content), ``uncounted``
    (a listing whose number of pages is unknown) or ``read``.
    """
    counts = page_counts(parsed).select(F.col("url").alias("_url"), "page_count")
    links = category_links(parsed).select("url").where(F.col("url").isNotNull()).distinct()
    listings = links.join(counts, links["url"] == counts["_url"], "left")
    numbers = F.when(F.col("page_count").isNull(), F.array(F.lit(None).cast("int"))).when(F.col("page_count") >= 1, F.sequence(F.lit(1), "page_count"))
    expected = listings.select(F.col("url").alias("listing_url"), F.explode(numbers).alias("page"))
    page_url = F.concat("listing_url", F.coalesce(F.concat(F.lit(PAGE_SUFFIX), F.col("page").cast("string")), F.lit("")))
    expected = expected.select("*", page_url.alias("page_url"))
    content = parsed.select("page_url", F.size("cards").cast("long").alias("_cards"), F.col("dropped_cards").cast("long").alias("_dropped"))
    stored = pages.select("page_url").join(content, "page_url", "left").withColumn("_stored", F.lit(True))
    state = (
        F.when(F.col("_stored").isNull(), "missing")
        .when(F.col("_cards").isNull(), "failed")
        .when(F.col("page").isNull(), "uncounted")
        .otherwise("read")
    )
    found = lambda c: F.when(F.col("state") == "read", F.col(c)).otherwise(F.lit(0).cast("long"))
    return expected.join(stored, "page_url", "left").withColumn("state", state).select(
        "listing_url", "page", "page_url", "state", found("_cards").alias("cards"), found("_dropped").alias("dropped_cards")
    )


def extraction_counts(parsed: DataFrame) -> DataFrame:
    """Pages without a menu, pages with a non-numeric page label, dropped cards."""
    return parsed.agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(~F.col("has_menu")).alias("pages_without_menu"),
        F.count_if(page_count().isNull()).alias("non_numeric_page_labels"),
        F.coalesce(F.sum("dropped_cards"), F.lit(0)).alias("dropped_cards"),
    )
