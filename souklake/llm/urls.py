"""URL filters: rules for hosts and paths, and a list of blocked URLs.

Listed URLs are compared in a canonical form. A blocked Bloom filter holds them in a
table of blocks; a URL's bits all lie in one block, so one lookup in a table of bounded
size tells that most URLs are not listed. Only possible hits go on to an exact hash join
with the list, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souklake.llm.frames import packed, unpacked

BLOCKS = 1 << 16  # at most; 80 bytes each, so the table that is broadcast stays below 6 MB
WORDS = 8  # of 64 bits in a block; each URL sets one bit in each
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TRACKING = r"(?i)(?<=[?&])(?:utm_[^=&]*|ref|fbclid|gclid)(?:=[^&]*)?(?:&|\z)"


def host(url: Column) -> Column:
    """From the first ``://`` up to the path, query or fragment, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """Host without ``www.``, path without a final slash, and the query without tracking
    parameters. Scheme and fragment do not count. Null without ``://``."""
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(url, r"(?s)://[^?#]*(\?[^#]*)", 1), TRACKING, ""), r"[?&]+\z", "")
    name = F.regexp_replace(host(url), r"\Awww\.", "")
    return F.when(url.contains("://"), F.concat(name, F.regexp_replace(path(url), r"/+\z", ""), query))


def _bits() -> list[Column]:
    """One bit for each word of a block, from six bits of the column ``h2`` each."""
    return [F.expr(f"shiftleft(1L, cast(shiftrightunsigned(h2, {6 * i}) & 63 as int))") for i in range(WORDS)]


def _block(url: Column) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(BLOCKS))


def bloom_blocks(urls: DataFrame) -> DataFrame:
    """``urls(url)`` -> at most ``BLOCKS`` rows of a block number and its words of bits."""
    hashed = urls.select(_block(F.col("url")).alias("block"), F.xxhash64("url", F.lit(1)).alias("h2"))
    return hashed.groupBy("block").agg(*[F.bit_or(b).alias(f"w{i}") for i, b in enumerate(_bits())])


def listed(pages: DataFrame, urls: DataFrame) -> DataFrame:
    """Add ``listed`` to ``pages(url, ...)``: whether the canonical URL is among those of ``urls``."""
    names = urls.select(canonical(F.col("url")).alias("url")).where("url is not null").distinct()
    rows = packed(pages, url=canonical(F.col("url"))).withColumn("block", _block(F.col("url"))).withColumn("h2", F.xxhash64("url", F.lit(1)))
    maybe = F.lit(True)
    for i, b in enumerate(_bits()):
        maybe = maybe & (F.col(f"w{i}").bitwiseAND(b) != 0)
    looked = rows.join(F.broadcast(bloom_blocks(names)), "block", "left").select("row", "url", F.coalesce(maybe & F.col("url").isNotNull(), F.lit(False)).alias("maybe"))
    hits = looked.where("maybe").join(names.withColumn("listed", F.lit(True)), "url", "left").select("row", F.coalesce("listed", F.lit(False)).alias("listed"))
    return unpacked(hits.unionByName(looked.where("not maybe").select("row", F.lit(False).alias("listed"))), listed=F.col("listed"))


def judge(pages: DataFrame, urls: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` to every row of ``pages``.

    ``rules`` maps a host and the start of a path (``example.com/de/``) to ``allow`` or
    ``block``. A rule holds for its host and all subdomains; the longest that fits
    decides. Without one, listed URLs are blocked and all others allowed. A null URL, or
    one without ``://``, has an empty host and path and is allowed. Input columns with
    the names of the new ones are replaced."""
    rows = packed(pages, url=F.col(url), host=host(F.col(url)), path=path(F.col(url)))
    rule = F.lit(None).cast("string")
    for name in sorted(rules, key=lambda r: (len(r), r)):
        own, start = name.split("/", 1)
        fits = ((F.col("host") == own) | F.col("host").endswith(f".{own}")) & F.col("path").startswith(f"/{start}")
        rule = F.when(fits, F.lit(name)).otherwise(rule)
    verdict = F.lit(None).cast("string")
    for name, decision in rules.items():
        verdict = F.when(F.col("rule") == name, F.lit(decision)).otherwise(verdict)
    found = listed(rows.withColumn("rule", rule), urls)
    return unpacked(found, host=F.col("host"), path=F.col("path"), rule=F.col("rule"),
                    verdict=F.coalesce(verdict, F.when(F.col("listed"), "block").otherwise("allow")), listed=F.col("listed"))
