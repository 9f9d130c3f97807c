"""Market-basket analysis over deduplicated orders: frequent item sets,
association rules and frequently co-bought pairs.

Item sets and rules come from Spark's parallel FP-growth, which splits
transactions into item-conditional groups. Pairs are listed and counted.
A transaction is an order's set of distinct normalised SKUs; orders with an
empty set still count as transactions.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souklake.operators.frames import first_delivery, item_set
from souklake.session import shuffle_partitions
from souklake.sources import tables


def transactions(feed: DataFrame) -> DataFrame:
    """One row per order_id (earliest landing) with its sorted item set."""
    return first_delivery(feed).select("order_id", F.coalesce(item_set(), F.array().cast("array<string>")).alias("items"))


def _model(tx: DataFrame, min_support: float, min_confidence: float = 0.1):
    """Fit FP-growth with as many conditional-tree partitions as the cluster has cores."""
    spark = tx.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence, numPartitions=parts)
    return fp.fit(tx.select("items").repartition(parts))


def frequent_itemsets_frame(tx: DataFrame, min_support: float) -> DataFrame:
    model = _model(tx, min_support)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"), F.col("freq").cast("bigint")
    )


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.001) -> DataFrame:
    """Every item set contained in at least ceil(min_support x transactions) orders."""
    return frequent_itemsets_frame(transactions(tables.order_feed(spark, tables_dir)), min_support)


def association_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.001, min_confidence: float = 0.1) -> DataFrame:
    """Rules antecedent -> one consequent with support, confidence and lift."""
    model = _model(transactions(tables.order_feed(spark, tables_dir)), min_support, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("support").cast("double"),
        F.col("confidence").cast("double"),
        F.col("lift").cast("double"),
    )


def pair_counts(tx: DataFrame, min_orders: int) -> DataFrame:
    """Pairs ``sku_a < sku_b`` that at least ``min_orders`` of the sorted item sets ``tx(items)`` hold.

    Each item is paired with those after it in its set. Pairs are counted before the shuffle,
    so their number grows with the baskets and not with the larger sets that they share.
    """
    later = F.expr("slice(items, _at + 2, size(items))")
    firsts = tx.select("items", F.posexplode("items").alias("_at", "sku_a")).select("sku_a", later.alias("_later"))
    pairs = firsts.select("sku_a", F.explode("_later").alias("sku_b"))
    return pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)


def product_pair_counts(spark: SparkSession, tables_dir: str, min_orders: int = 5) -> DataFrame:
    """Unordered SKU pairs bought together in at least ``min_orders`` orders."""
    return pair_counts(transactions(tables.order_feed(spark, tables_dir)), min_orders)
