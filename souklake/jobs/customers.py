"""Customer analytics: attribute history and drift, identity clusters, value,
RFM scores, cohorts, order gaps, demographics and the customer dimension.

One business customer may hold a large share of all orders, so per-customer
work is aggregated map-side before any join, and ordered per-customer logic
runs on (customer, hour) buckets (see ``operators.history``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souklake.functions.columns import money_out, ntz_lit, parse_order_time, trim_lower
from souklake.jobs.sales import order_totals_asof
from souklake.operators.frames import clean_orders, first_delivery, first_per_key
from souklake.operators.graph import connected_components
from souklake.operators.history import change_points, gap_stats, intervals
from souklake.operators.ranking import global_index, ntile_of_index
from souklake.plans import silver
from souklake.session import new_work_dir
from souklake.sources import tables
from souklake.sources.lake import Lake
from souklake.sources.schemas import CUSTOMER_FIELDS

PERIOD_END = dt.datetime(2024, 3, 11)
COMPARED_FIELDS = ["first_name", "last_name", "gender", "age", "city", "email", "phone"]


def _clean(spark, tables_dir):
    return clean_orders(tables.order_feed(spark, tables_dir))


# ---- history and drift -----------------------------------------------------------
def ordered_cities(feed: DataFrame) -> DataFrame:
    """The city on each order record (trimmed and lower-cased) with its order time."""
    return feed.select(
        "customer_id", parse_order_time("order_date").alias("t"), "order_id", trim_lower("city").alias("city"), "landed_at"
    ).where(F.col("customer_id").isNotNull() & F.col("t").isNotNull() & F.col("city").isNotNull())


def customer_city_history(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """City validity intervals per customer, from the orders given and those of earlier runs.

    The lake keeps the cities of each landing day, and a day that is run again replaces its
    own. So an order that lands late takes its place among those landed before it.
    """
    lake = Lake(spark, lake_root or new_work_dir(spark, "customer_city_history"))
    cities = lake.with_earlier_days(ordered_cities(tables.order_feed(spark, tables_dir)), "silver", "ordered_cities")
    changes = change_points(cities, "customer_id", "t", "order_id", "city")
    return lake.replace_table(intervals(changes, "customer_id", "t", "city", "order_id"), "silver", "customer_city_history")


def customer_attribute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and field: orders whose value (trimmed, lower case) disagrees
    with the seed, and the latest disagreeing value.

    Orders are first reduced map-side to one row per (customer, field, value) with
    its order count and latest order, so a customer with very many orders joins
    the seed with a handful of rows.
    """
    orders = first_delivery(tables.order_feed(spark, tables_dir)).withColumn("t", parse_order_time("order_date"))
    per_value = F.array(*[F.struct(F.lit(f).alias("field"), trim_lower(f).alias("v")) for f in COMPARED_FIELDS])
    values = (
        orders.where(F.col("customer_id").isNotNull())
        .select("customer_id", "t", "order_id", F.inline(per_value))
        .groupBy("customer_id", "field", "v")
        .agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct("t", "order_id")).alias("_last"))
    )
    seed_pairs = F.array(*[F.struct(F.lit(f).alias("field"), trim_lower(f).alias("sv")) for f in COMPARED_FIELDS])
    seed = tables.shoppers(spark, tables_dir).select("customer_id", F.inline(seed_pairs))
    diff = values.join(seed, ["customer_id", "field"]).where(~F.col("v").eqNullSafe(F.col("sv")))
    return diff.groupBy("customer_id", "field").agg(
        F.sum("_n").cast("bigint").alias("orders_differing"),
        F.max_by("v", "_last").alias("latest_value"),
    )


def email_key(email: str) -> Column:
    """An email for comparison: trimmed and in lower case; NULL when blank."""
    key = trim_lower(email)
    return F.when(~key.rlike(r"^\s*\z"), key)


def phone_key(phone: str) -> Column:
    """A phone number for comparison: without spaces; NULL when blank."""
    key = F.replace(F.col(phone), F.lit(" "), F.lit(""))
    return F.when(~key.rlike(r"^\s*\z"), key)


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids linked by a shared email or phone, transitively; every id gets
    the smallest id of its cluster and the cluster size."""
    seed = tables.shoppers(spark, tables_dir).where(F.col("customer_id").isNotNull())
    keys = F.array(F.concat(F.lit("e:"), email_key("email")), F.concat(F.lit("p:"), phone_key("phone")))
    edges = seed.select("customer_id", F.explode(keys).alias("key")).where("key is not null")
    comp = connected_components(edges, "customer_id", "key")
    ids = seed.select("customer_id").distinct()
    labelled = ids.join(comp, "customer_id", "left").withColumn("cluster_id", F.coalesce("component", "customer_id"))
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


# ---- value ---------------------------------------------------------------------------
def customer_value_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer (non-NULL id): clean orders, units, exact spend, first and last order."""
    totals = order_totals_asof(_clean(spark, tables_dir), tables.catalog_cards(spark, tables_dir))
    return (
        totals.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("items").cast("bigint").alias("units"),
            F.sum("value").alias("_spend"),
            F.min("order_time").alias("first_order"),
            F.max("order_time").alias("last_order"),
        )
    )


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units, spend, average order value and first/last order per customer."""
    v = customer_value_frame(spark, tables_dir)
    return v.select(
        "customer_id",
        "orders",
        "units",
        money_out("_spend").alias("spend"),
        (F.col("_spend").cast("double") / F.col("orders")).alias("avg_order_value"),
        "first_order",
        "last_order",
    )


def top_customers_by_spend(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` customers by spend (ties by id), with their clean order counts.

    ``orderBy().limit()`` keeps a top-k per task before merging, so no task sorts
    every customer.
    """
    v = customer_value_frame(spark, tables_dir)
    best = v.orderBy(F.desc("_spend"), F.asc("customer_id")).limit(top)
    w = Window.orderBy(F.desc("_spend"), F.asc("customer_id"))
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_id", money_out("_spend").alias("spend"), "orders"
    )


def rfm_scores(spark: SparkSession, tables_dir: str, as_of: dt.datetime = PERIOD_END) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 (n-tiles over all customers)."""
    v = customer_value_frame(spark, tables_dir).select(
        "customer_id",
        F.floor(F.timestamp_diff("SECOND", F.col("last_order"), ntz_lit(as_of)) / 86400)
        .cast("int")
        .alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("_spend").alias("_m"),
    )
    n = v.count()
    r = global_index(v, [F.desc("recency_days"), F.asc("customer_id")], "_ri")
    f = global_index(r, [F.asc("frequency"), F.asc("customer_id")], "_fi")
    m = global_index(f, [F.asc("_m"), F.asc("customer_id")], "_mi")
    scored = m.select(
        "customer_id",
        "recency_days",
        "frequency",
        money_out("_m").alias("monetary"),
        ntile_of_index("_ri", F.lit(n), 5).alias("r_score"),
        ntile_of_index("_fi", F.lit(n), 5).alias("f_score"),
        ntile_of_index("_mi", F.lit(n), 5).alias("m_score"),
    )
    return scored.withColumn("rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))


def spending_by_gender_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders and spend per seed gender and ten-year age band."""
    totals = order_totals_asof(_clean(spark, tables_dir), tables.catalog_cards(spark, tables_dir))
    per_customer = totals.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("spend"))
    seed = tables.shoppers(spark, tables_dir)
    age = F.when(F.trim("age").rlike(r"^[+-]?\d+\z"), F.trim("age").try_cast("int"))
    band = (
        F.when(age.between(18, 29), "18-29")
        .when(age.between(30, 39), "30-39")
        .when(age.between(40, 49), "40-49")
        .when(age.between(50, 59), "50-59")
        .when(age.between(60, 70), "60-70")
    )
    j = per_customer.join(seed.select("customer_id", "gender", band.alias("age_band")), "customer_id")
    return j.groupBy("gender", "age_band").agg(
        F.sum("orders").cast("bigint").alias("orders"), money_out(F.coalesce(F.sum("spend"), F.lit(0))).alias("spend")
    )


# ---- activity over time -------------------------------------------------------------
def _customer_days(spark, tables_dir) -> DataFrame:
    """Distinct (customer_id, order_day) of clean orders, with the customer's first day."""
    o = _clean(spark, tables_dir).where(F.col("customer_id").isNotNull())
    days = o.select("customer_id", F.to_date("order_time").alias("order_day")).distinct()
    first = days.groupBy("customer_id").agg(F.min("order_day").alias("cohort_day"))
    return days.join(first, "customer_id")


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first-order-day cohort and day offset: active customers, cohort size, retention."""
    cd = _customer_days(spark, tables_dir)
    sizes = cd.groupBy("cohort_day").agg(F.count_distinct("customer_id").alias("cohort_size"))
    active = cd.groupBy("cohort_day", F.date_diff("order_day", "cohort_day").cast("int").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    return active.join(sizes, "cohort_day").select(
        "cohort_day", "day_offset", "active_customers", "cohort_size", (F.col("active_customers") / F.col("cohort_size")).alias("retention")
    )


def new_customers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order day: customers, first-time customers and returning customers."""
    cd = _customer_days(spark, tables_dir)
    seen = cd.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("order_day") == F.col("cohort_day")).alias("new_customers")
    )
    # Days whose orders all lack a customer id count 0.
    days = _clean(spark, tables_dir).select(F.to_date("order_time").alias("order_day")).distinct()
    g = days.join(seen, "order_day", "left").fillna(0, ["customers", "new_customers"])
    return g.withColumn("returning_customers", F.col("customers") - F.col("new_customers"))


def customer_order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds between consecutive clean orders per customer: count, mean, min, max."""
    o = _clean(spark, tables_dir).where(F.col("customer_id").isNotNull())
    return gap_stats(o, "customer_id", "order_time", "order_id")


# ---- customer dimension ------------------------------------------------------------
def day_rows(customers: DataFrame) -> DataFrame:
    """Customers of landing days as rows of the dimension; NULL ids are skipped."""
    return customers.where(F.col("customer_id").isNotNull()).select(
        *CUSTOMER_FIELDS, F.lit("orders").alias("source"), F.col(silver.RUN_DAY).alias("updated_on"))


def seed_dimension(seed: DataFrame) -> DataFrame:
    return seed.select(*CUSTOMER_FIELDS, F.lit("seed").alias("source"), F.lit(None).cast("date").alias("updated_on"))


def upserted_customers(stored: DataFrame | None, seed: DataFrame, customers: DataFrame) -> DataFrame:
    """The dimension after merging the days' customers one after another.

    A customer has the row of the latest day that saw it, whatever the order in which days
    are merged; a day merged again replaces its own rows. Seed rows only add unknown ids.
    """
    rows = seed_dimension(seed).withColumn("_rank", F.lit(0)).unionByName(day_rows(customers).withColumn("_rank", F.lit(2)))
    if stored is not None:
        rows = rows.unionByName(stored.withColumn("_rank", F.lit(1)))
    return first_per_key(rows, ["customer_id"], [F.col("updated_on").desc_nulls_last(), F.col("_rank").desc()]).drop("_rank")


def merge_customer_dimension(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """The customer dimension after merging the seed and every landing day's customers into
    what earlier runs have stored."""
    lake = Lake(spark, lake_root or new_work_dir(spark, "merge_customer_dimension"))
    feed, seed = tables.order_feed(spark, tables_dir), tables.shoppers(spark, tables_dir)
    customers = silver.customers(feed.withColumn(silver.RUN_DAY, F.to_date("landed_at")))
    stored = lake.current("silver", "customer_dimension", seed_dimension(seed).schema)
    return lake.replace_table(upserted_customers(stored, seed, customers), "silver", "customer_dimension")


def single_customer_view(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """One row per person: all ids that share an email or phone, with the details of the id
    that was updated last and the orders, units and spend of all.

    Ids that only orders carry are persons of their own. Sums and latest details are combined
    before the shuffle, so a person with very many ids is no burden for one task.
    """
    details = merge_customer_dimension(spark, tables_dir, lake_root)
    clusters = customer_identity_clusters(spark, tables_dir).select("customer_id", "cluster_id")
    ids = details.join(clusters, "customer_id", "left").join(customer_value_frame(spark, tables_dir), "customer_id", "left")
    age = F.coalesce(-F.unix_date("updated_on"), F.lit(2**31 - 1))  # never updated counts as oldest
    persons = ids.groupBy(F.coalesce("cluster_id", "customer_id").alias("person_id")).agg(
        F.count(F.lit(1)).alias("customer_ids"),
        F.min(F.struct(age.alias("age_rank"), "customer_id", *COMPARED_FIELDS)).alias("latest"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders", "units", "_spend")],
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    )
    return persons.select(
        "person_id", "customer_ids", *[f"latest.{c}" for c in COMPARED_FIELDS], "orders", "units", money_out("_spend").alias("spend"), "first_order", "last_order"
    )
