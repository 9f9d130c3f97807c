"""Model-based jobs: customer segments, product recommendations, demand forecast.

All three train on Spark (MLlib or plain aggregates) over features that Spark
derives from the order feed and catalog; nothing is collected to the driver
except model parameters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souklake.functions.columns import normalize_sku, ntz_lit
from souklake.jobs.catalog_history import current_menu_place
from souklake.jobs.customers import PERIOD_END, customer_value_frame
from souklake.operators.frames import clean_orders
from souklake.operators.ranking import global_index
from souklake.session import ensure_checkpoint_dir, new_work_dir, shuffle_partitions
from souklake.sources import tables


def _clean_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(customer_id, order_time, sku) of every non-NULL item of clean orders."""
    o = clean_orders(tables.order_feed(spark, tables_dir))
    return (
        o.select("customer_id", "order_time", F.explode("products").alias("_raw"))
        .where(F.col("_raw").isNotNull())
        .select("customer_id", "order_time", normalize_sku("_raw").alias("sku"))
    )


# ---- segments -----------------------------------------------------------------------
def customer_segments(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 3) -> DataFrame:
    """K-means segments over recency, frequency, spend and category mix (shares of
    units per current category), standardised. One row per customer."""
    value = customer_value_frame(spark, tables_dir).select(
        "customer_id",
        (F.timestamp_diff("SECOND", F.col("last_order"), ntz_lit(PERIOD_END)) / 86400.0).alias("recency_days"),
        F.col("orders").cast("double").alias("frequency"),
        F.col("_spend").cast("double").alias("spend"),
    )
    cards = tables.catalog_cards(spark, tables_dir)
    cat = current_menu_place(cards, "product_category", "cat").withColumnRenamed("_sku", "sku")
    items = _clean_items(spark, tables_dir).where(F.col("customer_id").isNotNull()).join(cat, "sku", "left")
    # Categories are a short menu list; their names become feature columns.
    cats = sorted(r[0] for r in cat.select("cat").distinct().collect() if r[0] is not None)
    mix = items.groupBy("customer_id").pivot("cat", cats).agg(F.count(F.lit(1))).na.fill(0)
    total = sum((F.col(f"`{c}`") for c in cats), F.lit(0))
    shares = [(F.col(f"`{c}`") / F.greatest(total, F.lit(1))).alias(f"mix_{i}") for i, c in enumerate(cats)]
    # Scaling, clustering and the result all read the features: they are made once.
    ensure_checkpoint_dir(spark)
    feats = value.join(mix.select("customer_id", *shares), "customer_id", "left").na.fill(0.0).checkpoint()
    cols = ["recency_days", "frequency", "spend"] + [f"mix_{i}" for i in range(len(cats))]
    vec = VectorAssembler(inputCols=cols, outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select(
        "customer_id", F.col("segment").cast("int"), "recency_days", F.col("frequency").cast("bigint"), "spend"
    )


# ---- recommendations ----------------------------------------------------------------
USER_BLOCK, ITEM_BLOCK = 2_048, 8_192  # factors that are multiplied at once: 64 MB of scores
ITEM_SHARE = 1_000_000  # products that one task compares its customers with
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _matrix(column: pa.ListArray, row: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block and its factors, one row for each id."""
    block = column[row].values
    ids = block.field("id").to_numpy()
    return ids, block.field("features").flatten().to_numpy().reshape(len(ids), -1)


def _best_in_blocks(top: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For pairs of a block of users and a block of items: each user's ``top`` items. Later
    items of the same users only count if they beat what is held."""

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, found = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch["block"][row].as_py()
                if block != held:
                    if found:
                        yield result(users, *found)
                    held, found = block, None
                    users, of_users = _matrix(batch["users"], row)
                    least = np.full(len(users), -np.inf, np.float32)
                items, of_items = _matrix(batch["items"], row)
                scores = of_users @ of_items.T
                if found is None and len(items) > top:
                    item = np.argpartition(scores, -top, axis=1)[:, -top:].ravel()
                    user = np.repeat(np.arange(len(users)), top)
                else:
                    user, item = np.nonzero(scores > least[:, None])
                new = (user, items[item], scores[user, item])
                user, item, score = new if found is None else map(np.concatenate, zip(found, new))
                order = np.lexsort((item, -score, user))
                user, item, score = user[order], item[order], score[order]
                place = np.arange(len(user)) - np.searchsorted(user, user)
                found = tuple(c[place < top] for c in (user, item, score))
                last = place == top - 1
                least[user[last]] = score[last]
        if found:
            yield result(users, *found)

    def result(users: np.ndarray, user: np.ndarray, item: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(users[user]), pa.array(item), pa.array(score)], names=["user", "item", "score"])

    return best


def best_items(user_factors: DataFrame, item_factors: DataFrame, top: int) -> DataFrame:
    """``(user, item, score, rank)``: the ``top`` items of each user by the product of their
    factors, out of all items. Both inputs hold ``id`` and ``features``.

    Blocks of users meet blocks of items, and only the best of each pair leave a task.
    """
    spark = user_factors.sparkSession

    def blocks(factors: DataFrame, size: int, parts: int, name: str) -> DataFrame:
        placed = factors.withColumn("block", F.floor(F.col("id") / size)).repartition(parts, "block")
        return placed.groupBy("block").agg(F.collect_list(F.struct("id", "features")).alias(name))

    users = blocks(user_factors, USER_BLOCK, shuffle_partitions(spark), "users")
    items = blocks(item_factors, ITEM_BLOCK, 1 + item_factors.count() // ITEM_SHARE, "items").drop("block")
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    before = spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, "16")  # a row holds two blocks, about 1 MB
    try:
        found = users.crossJoin(items).mapInArrow(_best_in_blocks(top), "user int, item int, score float").checkpoint()
    finally:
        spark.conf.set(ARROW_ROWS, before)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def product_recommendations(spark: SparkSession, tables_dir: str, top: int = 10, rank: int = 16,
                            max_iter: int = 10, reg: float = 0.05, alpha: float = 10.0, seed: int = 5) -> DataFrame:
    """Ten products per customer from implicit feedback (units bought) with ALS.

    Customer and SKU ids are mapped to dense integers with a distributed index,
    not a driver-side dictionary.
    """
    items = _clean_items(spark, tables_dir).where(F.col("customer_id").isNotNull())
    return recommend(items, top, rank, max_iter, reg, alpha, seed)


def recommend(items: DataFrame, top: int = 10, rank: int = 16, max_iter: int = 10, reg: float = 0.05,
              alpha: float = 10.0, seed: int = 5) -> DataFrame:
    """ALS recommendations from purchased items ``(customer_id, sku)``; units bought
    are the implicit feedback."""
    spark = items.sparkSession
    ensure_checkpoint_dir(spark)
    # Both indexes and the training read the purchases: they are counted once.
    ratings = items.groupBy("customer_id", "sku").agg(F.count(F.lit(1)).cast("float").alias("units")).checkpoint()
    users = global_index(ratings.select("customer_id").distinct(), [F.col("customer_id")], "user")
    prods = global_index(ratings.select("sku").distinct(), [F.col("sku")], "item")
    train = ratings.join(users, "customer_id").join(prods, "sku").select(
        F.col("user").cast("int"), F.col("item").cast("int"), "units"
    )
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, implicitPrefs=True, userCol="user", itemCol="item",
        ratingCol="units", coldStartStrategy="drop", seed=seed, checkpointInterval=5,
    )
    model = als.fit(train)
    recs = best_items(model.userFactors, model.itemFactors, top)
    return (
        recs.join(users, recs["user"] == users["user"].cast("int"))
        .join(prods, recs["item"] == prods["item"].cast("int"))
        .select("customer_id", F.col("rank").cast("int").alias("rank"), F.col("sku").alias("product_sku"), F.col("score").cast("double").alias("score"))
    )


# ---- demand forecast ----------------------------------------------------------------
def daily_units_by_subcategory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per (current trimmed subcategory, order day), with zero days filled in.
    Orders dated after the latest landing day have a wrong date and do not count."""
    ensure_checkpoint_dir(spark)
    latest = tables.order_feed(spark, tables_dir).agg(F.max(F.to_date("landed_at"))).first()[0]
    cards = tables.catalog_cards(spark, tables_dir)
    sub = current_menu_place(cards, "product_subcategory", "subcategory").withColumnRenamed("_sku", "sku")
    units = (
        _clean_items(spark, tables_dir)
        .where(F.to_date("order_time") <= F.lit(latest))
        .join(sub, "sku")
        .groupBy("subcategory", F.to_date("order_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("units"))
        .checkpoint()  # one row for each subcategory and day, read several times
    )
    # The period's first and last day: one small row.
    d0, d1 = units.agg(F.min("day"), F.max("day")).first()
    if d0 is None:
        return units.select("subcategory", "day", "units")
    grid = units.select("subcategory").distinct().withColumn("day", F.explode(F.sequence(F.lit(d0), F.lit(d1))))
    return grid.join(units, ["subcategory", "day"], "left").select("subcategory", "day", F.coalesce("units", F.lit(0)).alias("units"))


def demand_forecast(spark: SparkSession, tables_dir: str, window_days: int = 7) -> DataFrame:
    """Next-day units per subcategory from a least-squares trend over the last
    ``window_days`` days of daily units (floored at 0), with the recent mean."""
    daily = daily_units_by_subcategory(spark, tables_dir)
    last_day = daily.agg(F.max("day")).first()[0]
    if last_day is None:
        return spark.createDataFrame([], "subcategory string, forecast_day date, units_forecast double, recent_mean_units double, daily_trend double")
    recent = daily.where(F.col("day") > F.lit(last_day - dt.timedelta(days=window_days))).withColumns(
        {"x": F.date_diff("day", F.lit(last_day)).cast("double"), "last_day": F.lit(last_day)}
    )
    fit = recent.groupBy("subcategory", "last_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("units").alias("sy"),
        F.sum(F.col("x") * F.col("units")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    return fit.select(
        "subcategory",
        F.date_add("last_day", 1).alias("forecast_day"),
        F.greatest(intercept + slope * F.lit(1.0), F.lit(0.0)).alias("units_forecast"),
        (F.col("sy") / F.col("n")).alias("recent_mean_units"),
        slope.alias("daily_trend"),
    )


# ---- products in the wrong place of the menu ------------------------------------------
def expected_subcategories(listed: DataFrame, folds: int = 5) -> DataFrame:
    """Add ``expected_subcategory`` to ``listed(product_name, subcategory)``: where the words of
    the name belong.

    Names are dealt into folds, and each fold is judged by a complement naive Bayes model of
    the other folds, so no model has seen a name that it judges. If the others hold no
    subcategory at all, the first one by text is expected.
    """
    words = RegexTokenizer(inputCol="_name", outputCol="_words", pattern=r"[^\p{L}\p{N}]+")
    terms = HashingTF(inputCol="_words", outputCol="_terms", numFeatures=1 << 16, binary=True)
    rows = terms.transform(words.transform(listed.withColumn("_name", F.coalesce("product_name", F.lit("")))))
    rows = rows.withColumn("_fold", F.pmod(F.xxhash64("_name"), F.lit(folds)))
    fallback = listed.agg(F.min("subcategory")).first()[0]

    def judged(fold: int) -> DataFrame:
        others, own = rows.where((F.col("_fold") != fold) & F.col("subcategory").isNotNull()), rows.where(F.col("_fold") == fold)
        if others.isEmpty():
            return own.select(*listed.columns, F.lit(fallback).cast("string").alias("expected_subcategory"))
        index = StringIndexer(inputCol="subcategory", outputCol="_label", stringOrderType="alphabetAsc").fit(others)
        model = NaiveBayes(featuresCol="_terms", labelCol="_label", predictionCol="_found",
                           modelType="complement", smoothing=0.1).fit(index.transform(others))
        names = IndexToString(inputCol="_found", outputCol="expected_subcategory", labels=index.labels)
        return names.transform(model.transform(own)).select(*listed.columns, "expected_subcategory")

    return reduce(DataFrame.unionByName, [judged(k) for k in range(folds)])


def misplaced_products(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """Every product name with each subcategory that lists it, the subcategory in which its
    words belong, and whether the two differ (``misplaced``)."""
    path = f"{work_root or new_work_dir(spark, 'misplaced_products')}/listed"
    cards = tables.catalog_cards(spark, tables_dir)
    # Each scrape repeats the whole catalog: it is reduced once for all models.
    cards.select("product_name", F.trim("subcategory").alias("subcategory")).distinct().write.mode("overwrite").parquet(path)
    expected = expected_subcategories(spark.read.schema("product_name string, subcategory string").parquet(path))
    return expected.withColumn("misplaced", ~F.col("subcategory").eqNullSafe(F.col("expected_subcategory")))
