"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph (line) hashes to a wide vector, and the fingerprint is the sum of the
vectors modulo powers of two. So the order of paragraphs does not matter, and adding or
removing a paragraph adds or subtracts its vector (``combined``), without the text.

Four numbers of the vector come from the whole paragraph and tell different texts apart.
48 lanes estimate the likeness of two texts, for which paragraphs are too coarse: a
lane adds up one random bit of each passage of a paragraph (up to a sentence's end, or
``LONGEST`` characters). The lanes' differences between two fingerprints grow with the
square root of the number of passages that only one text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = 32
PASSAGE = rf"[.!?]*+[^.!?]{{1,{LONGEST}}}[.!?]*+|[.!?]++"
SHIFTS = 16  # each sum holds the lanes of the hash bits s, s + 16 and s + 32
LANES = 0x000100010001
WIDTHS = [8] * 5 + [12] * SHIFTS  # hexadecimal digits: count, four identifying sums, lanes


def _text(sums: list[Column]) -> Column:
    digits = [F.lpad(F.lower(F.hex(s.bitwiseAND((1 << 4 * w) - 1))), w, "0") for s, w in zip(sums, WIDTHS)]
    return F.concat(*digits)


def _sums(fingerprint: Column) -> list[Column]:
    starts = [sum(WIDTHS[:i]) + 1 for i in range(len(WIDTHS))]
    return [F.conv(F.substring(fingerprint, s, w), 16, 10).cast("long") for s, w in zip(starts, WIDTHS)]


def fingerprints(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs``, repeated and null ids included.
    A line break at a text's end starts no further paragraph. Null and empty texts have no
    paragraph, and a fingerprint of all zeros."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    lines = F.split("text", "\n")
    ended = F.col("text").endswith("\n") | (F.col("text") == "")
    paragraphs = rows.select("row", "id", F.explode_outer(F.when(ended, F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)).alias("p"))
    known = F.col("p").isNotNull()
    hashed = paragraphs.select("row", "id", F.when(known, F.xxhash64("p")).alias("a"), F.when(known, F.xxhash64("p", F.lit(1))).alias("b"),
                               F.regexp_extract_all("p", F.lit(PASSAGE), F.lit(0)).alias("passages"))
    passages = hashed.select("row", "id", "a", "b", F.posexplode_outer("passages").alias("place", "passage")).select(
        "row", "id", *[F.when(F.coalesce("place", F.lit(0)) == 0, F.col(c)).alias(c) for c in ("a", "b")],
        F.when(F.col("passage").isNotNull(), F.xxhash64("passage")).alias("c"))
    low = 0xFFFFFFFF
    parts = [F.when(F.col("c").isNotNull(), 1), *[x for c in ("a", "b") for x in (F.col(c).bitwiseAND(low), F.shiftrightunsigned(c, 32))],
             *[F.shiftrightunsigned("c", s).bitwiseAND(LANES) for s in range(SHIFTS)]]
    summed = passages.groupBy("row", "id").agg(*[F.coalesce(F.sum(p), F.lit(0)).alias(f"s{i}") for i, p in enumerate(parts)])
    return summed.select(F.col("id").alias(doc_id), _text([F.col(f"s{i}") for i in range(len(parts))]).alias("fingerprint"))


def combined(first: Column, second: Column, sign: int = 1) -> Column:
    """Fingerprint of two texts' paragraphs together or, with ``sign=-1``, of the first's
    without the second's."""
    return _text([a + sign * b for a, b in zip(_sums(first), _sums(second))])


def likeness(first: Column, second: Column) -> Column:
    """Estimated share of common passages (0 to 1) of two fingerprinted texts; equal
    fingerprints have 1. The standard error is about a fifth of the unshared part."""
    number = lambda f, start, width: F.conv(F.substring(f, start, F.lit(width)), 16, 10).cast("long")
    a, b = (number(f, F.lit(1), WIDTHS[0]) for f in (first, second))
    start = sum(WIDTHS[:5]) + 1

    def add(total: Column, lane: Column) -> Column:
        x, y = (number(f, start + 4 * lane, 4) for f in (first, second))
        off = (x - y + (1 << 15)).bitwiseAND(0xFFFF) - (1 << 15)
        return total + F.pow((2 * off - (a - b)).cast("double"), 2) / (3 * SHIFTS)

    unshared = F.aggregate(F.sequence(F.lit(0), F.lit(3 * SHIFTS - 1)), F.lit(0.0), add)
    return F.when(first == second, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), 1 - unshared / F.greatest(a + b, F.lit(1))))
