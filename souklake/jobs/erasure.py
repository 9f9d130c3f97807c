"""Erasure of customers' personal data on their request, while the sales figures stay."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souklake.jobs.customers import customer_identity_clusters, email_key, phone_key
from souklake.plans.refresh import refresh_all
from souklake.session import new_work_dir
from souklake.sources import tables
from souklake.sources.bronze import BronzeZone
from souklake.sources.lake import Lake
from souklake.sources.schemas import ORDER_FIELDS

PERSONAL_FIELDS = ["first_name", "last_name", "gender", "age", "email", "phone"]


def _digest(value: Column, kind: str, secret: str) -> Column:
    """A keyed digest: equal for equal values, and not to be found without the secret. Null for null."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:{kind}:"), value), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256)


def _identities(secret: str) -> dict[str, Column]:
    """What tells that a row belongs to a person: the id, the email and the phone number."""
    keys = {"id": F.col("customer_id"), "email": email_key("email"), "phone": phone_key("phone")}
    return {kind: _digest(key, kind, secret) for kind, key in keys.items()}


def identities_to_erase(seed: DataFrame, clusters: DataFrame, customer_ids: Sequence[str], secret: str) -> DataFrame:
    """``(digest)`` of the given ids, of all ids in their clusters, and of the emails and phone
    numbers that the seed has for them."""
    asked = seed.sparkSession.createDataFrame([(i,) for i in customer_ids], "customer_id string")
    persons = clusters.join(asked, "customer_id", "left_semi").select("cluster_id").distinct()
    ids = clusters.join(persons, "cluster_id", "left_semi").select("customer_id").union(asked).distinct()
    kinds = F.explode(F.array(*_identities(secret).values())).alias("digest")
    known = seed.join(ids, "customer_id", "left_semi").select(kinds)
    return known.union(ids.select(_digest(F.col("customer_id"), "id", secret))).where("digest is not null").distinct()


def marked(rows: DataFrame, digests: DataFrame, secret: str) -> DataFrame:
    """Add ``erased``: whether a row's id, email or phone number is among the ``digests``.

    The digests are a stored table, so Spark knows its size: a small one goes to all tasks
    and the rows stay in place.
    """
    found = []
    out = rows
    for kind, digest in _identities(secret).items():
        known = digests.select(F.col("digest").alias(f"_{kind}"))
        out = out.join(known, digest == F.col(f"_{kind}"), "left")
        found.append(F.col(f"_{kind}").isNotNull())
    return out.select(*rows.columns, (found[0] | found[1] | found[2]).alias("erased"))


def without_personal_data(rows: DataFrame, secret: str) -> DataFrame:
    """Rows that are ``erased`` lose their personal fields and get a pseudonym as their id."""
    pseudonym = F.concat(F.lit("erased-"), _digest(F.col("customer_id"), "pseudonym", secret))
    new = {c: F.when(~F.col("erased"), F.col(c)) for c in PERSONAL_FIELDS}
    return rows.withColumns(new | {"customer_id": F.when(F.col("erased"), pseudonym).otherwise(F.col("customer_id"))})


def erase_customers(spark: SparkSession, tables_dir: str, customer_ids: Sequence[str] = ("CUST-1000",),
                    lake_root: str | None = None, secret: str | None = None) -> DataFrame:
    """Erase customers, under all ids that share an email or phone number with them, and
    return the order feed without their personal data.

    The landed order hours, all silver and gold tables and the customer seed of the lake are
    written anew from the erased rows, each hour and day in place of what the lake held. The
    given tables are only read, so a run that fails loses nothing and is run again. They still
    hold the erased values: delete them once the lake is complete. Without a ``secret`` each run draws one and
    forgets it; with the same secret, later runs give the same pseudonyms.
    """
    lake = Lake(spark, lake_root or new_work_dir(spark, "erase_customers"))
    secret = secret or secrets.token_hex(32)
    seed = tables.shoppers(spark, tables_dir)
    digests = lake.replace_table(
        identities_to_erase(seed, customer_identity_clusters(spark, tables_dir), customer_ids, secret), "quality", "erased_identities")
    kept = marked(seed, digests, secret).where("not erased").drop("erased")
    kept.write.mode("overwrite").parquet(lake.path("bronze", "customer_seed"))

    erased = without_personal_data(marked(tables.order_feed(spark, tables_dir), digests, secret), secret)
    erased.write.mode("overwrite").options(**lake.options).parquet(lake.path("bronze", "order_feed"))
    stored = spark.read.schema(erased.schema).parquet(lake.path("bronze", "order_feed"))
    BronzeZone(spark, lake.path("bronze", "landed")).land_in_place(stored, "orders", ORDER_FIELDS, compression="gzip")
    refresh_all(lake, stored.drop("erased"), tables.catalog_cards(spark, tables_dir))
    return stored
