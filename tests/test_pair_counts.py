"""Counts of products bought together, where many orders share large baskets."""

from pyspark.sql import functions as F

from souklake.jobs.baskets import pair_counts


def test_pairs_of_large_equal_baskets(spark):
    """Forty items that are always bought together form 780 pairs, but 2^40 item sets."""
    items = F.transform(F.sequence(F.lit(10), F.lit(49)), lambda i: F.concat(F.lit("S"), i.cast("string")))
    found = pair_counts(spark.range(6).select(items.alias("items")), 5)
    assert found.count() == 780 and found.where("sku_a < sku_b and orders = 6").count() == 780


def test_rare_pairs_and_short_baskets(spark):
    baskets = [["A", "B", "C"]] * 2 + [["B", "C"]] * 3 + [["C"], []]
    tx = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    assert [tuple(r) for r in pair_counts(tx, 3).collect()] == [("B", "C", 5)]
    assert {tuple(r) for r in pair_counts(tx, 1).collect()} == {("A", "B", 2), ("A", "C", 2), ("B", "C", 5)}
