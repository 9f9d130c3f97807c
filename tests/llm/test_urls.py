"""URL verdicts against plain Python; all URLs are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from souklake.llm import urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
PAGES = [
    ("https://a.EXAMPLE.net/en/1", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://net/x", "net", "/x", "net/", "block"),
    ("http://a.net?x", "a.net", "", None, "allow"),
    ("http://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"),
    ("http://example.com/de/1#a", "example.com", "/de/1", "example.com/de/", "block"),
    ("http://www.bad.com/x/?utm_source=a&b=1&ref=2#top", "www.bad.com", "/x/", None, "block"),
    ("https://bad.com/x?b=1", "bad.com", "/x", None, "block"),
    ("https://bad.com/x?b=2", "bad.com", "/x", None, "allow"),
    ("http://x.org/fr/bad", "x.org", "/fr/bad", "org/fr/", "allow"),
    ("no scheme.net/", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
]


def test_rules_and_list(spark):
    pages = spark.createDataFrame([(i, p[0], "x") for i, p in enumerate(PAGES)] * 2, "page_id int, url string, host string")
    bad = spark.createDataFrame([("http://bad.com/x?b=1",), ("http://x.org/fr/bad",), (None,), ("nothing",)], "url string")
    rows = urls.judge(pages, bad, RULES).select("page_id", "url", "host", "path", "rule", "verdict").collect()
    assert len(rows) == 2 * len(PAGES) and all(tuple(r)[1:] == PAGES[r.page_id] for r in rows)
    assert {r.verdict for r in urls.judge(pages, bad.limit(0), {}).collect()} == {"allow"}
    assert urls.judge(pages.limit(0), bad, RULES).collect() == []


def test_the_join_removes_false_positives_of_a_full_filter(spark, monkeypatch):
    monkeypatch.setattr(urls, "BLOCKS", 2)
    address = F.concat(F.lit("http://h.example/"), F.col("id"))
    pages, bad = spark.range(4000).select(address.alias("url"), "id"), spark.range(0, 4000, 3).select(address.alias("url"))
    rows = urls.listed(pages, bad).collect()
    assert len(rows) == 4000 and all(r.listed == (r.id % 3 == 0) for r in rows)
