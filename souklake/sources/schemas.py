"""Declared schemas of every input and stored table.

Nothing is inferred: JSON and CSV inference turns order times into strings and
phone numbers into integers, so every reader passes one of these.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

CUSTOMER_FIELDS = ["customer_id", "first_name", "last_name", "gender", "age", "city", "email", "phone"]

# Customer seed as read from CSV: eight text columns.
CUSTOMER_SEED = T.StructType([T.StructField(n, S) for n in CUSTOMER_FIELDS])

SKU_SEED = T.StructType([T.StructField("product_sku", S)])

ORDER_FIELDS = ["order_id", "products", *CUSTOMER_FIELDS, "order_date"]

# One order record as generated and landed (everything is text).
ORDER_RECORD = T.StructType(
    [T.StructField("order_id", S), T.StructField("products", T.ArrayType(S))]
    + [T.StructField(n, S) for n in CUSTOMER_FIELDS]
    + [T.StructField("order_date", S)]
)

CARD_FIELDS = ["product_sku", "product_name", "product_price", "category", "subcategory"]

# One product card of a catalog scrape.
CATALOG_RECORD = T.StructType([T.StructField(n, S) for n in CARD_FIELDS])

LANDED_AT = T.StructField("landed_at", T.TimestampNTZType())

# Landed order records with their landing time.
ORDER_FEED = T.StructType([LANDED_AT, *ORDER_RECORD.fields])

# Landed catalog cards with their landing time.
CATALOG_CARDS = T.StructType([LANDED_AT, *CATALOG_RECORD.fields])

# Raw objects of the landing bucket.
ORDER_FILES = T.StructType(
    [
        T.StructField("object_key", S),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("body", S),
    ]
)

SHOP_PAGES = T.StructType(
    [
        T.StructField("page_url", S),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", S),
    ]
)


def envelope(record: T.StructType) -> T.StructType:
    """Schema of a bronze JSON document ``{"data": [record, ...]}``."""
    return T.StructType([T.StructField("data", T.ArrayType(record))])


ORDER_ENVELOPE = envelope(ORDER_RECORD)
CATALOG_ENVELOPE = envelope(CATALOG_RECORD)

MONEY = T.DecimalType(18, 3)
YMD = [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()), T.StructField("day", T.IntegerType())]

# Stored silver and gold tables (partition columns last).
SILVER_CUSTOMERS = T.StructType([T.StructField(n, S) for n in CUSTOMER_FIELDS] + YMD)

SILVER_PRODUCTS = T.StructType(
    [
        T.StructField("product_sku", S),
        T.StructField("product_name", S),
        T.StructField("product_price", MONEY),
        T.StructField("product_category", S),
        T.StructField("product_subcategory", S),
        *YMD,
    ]
)

SILVER_ORDER_LINES = T.StructType(
    [
        T.StructField("order_id", S),
        T.StructField("customer_id", S),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("product_sku", S),
        T.StructField("product_price", MONEY),
        T.StructField("product_category", S),
        T.StructField("product_subcategory", S),
        *YMD,
        T.StructField("landed_on", T.DateType()),
    ]
)

GOLD_UNITS_BY_CATEGORY = T.StructType(
    [T.StructField("product_category", S), T.StructField("products_count", T.LongType()), *YMD]
)

GOLD_SPENDING_BY_CITY = T.StructType(
    [T.StructField("city", S), T.StructField("spending_by_city", T.DecimalType(38, 3)), *YMD]
)

GOLD_ORDERS_BY_HOUR = T.StructType(
    [T.StructField("orders_count", T.LongType()), T.StructField("order_hour", T.IntegerType()), *YMD]
)
