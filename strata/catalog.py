"""The product catalogue's tables: names, column lists and schemas.

Product column names live here; the operators are generic over keys and
columns and receive these lists from the jobs in ``strata.plans``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Table files of a warehouse folder: <root>/<name>.parquet
FEED_BATCHES = "feed_batches"
RAW_PRODUCTS = "raw_products"
CATALOG_CURRENT = "catalog_current"
PRODUCT_HISTORY = "product_history"
PRICE_CORRECTIONS = "price_corrections"
SERVING_HISTORY = "serving_history"
STORED_DAILY_STATS = "stored_daily_stats"
WAREHOUSE_TABLES = (FEED_BATCHES, RAW_PRODUCTS, CATALOG_CURRENT, PRODUCT_HISTORY,
                    PRICE_CORRECTIONS)

KEY = "product_id"

# Staging columns in table order, without the load time.
STAGING_VALUES = ["product_id", "title", "price", "category", "description",
                  "rating_rate", "rating_count"]
STAGING_COLUMNS = STAGING_VALUES + ["stg_updated_at"]

# Columns whose change opens a new history version, in reporting order.
TRACKED = ["title", "price", "category", "rating_rate", "rating_count"]

# Columns a day's upsert compares to tell a real update from a touch.
UPSERT_COMPARED = ["title", "price", "category", "description", "rating_rate",
                   "rating_count"]

VERSION_META = ["scd_id", "updated_at", "valid_from", "valid_to"]
HISTORY_COLUMNS = STAGING_COLUMNS + VERSION_META

# Fixed schema a feed element is read with; extra members are added as text.
RATING_TYPE = T.StructType([
    T.StructField("rate", T.DoubleType()),
    T.StructField("count", T.LongType()),
])
FEED_FIELDS = [
    ("id", T.LongType()), ("title", T.StringType()), ("price", T.DoubleType()),
    ("description", T.StringType()), ("category", T.StringType()),
    ("image", T.StringType()), ("rating", RATING_TYPE),
]
# Feed members besides the fixed schema that the raw layer keeps as text.
FEED_EXTRA_MEMBERS = ("badge",)

# A fetched page of the feed.
FEED_BATCHES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("ds", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

RAW_COLUMNS = ["id", "title", "price", "description", "category", "image",
               "rating", "ingested_at", "dt"]

STAGING_SCHEMA = T.StructType([
    T.StructField("product_id", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("rating_rate", T.DoubleType()),
    T.StructField("rating_count", T.IntegerType()),
    T.StructField("stg_updated_at", T.TimestampType()),
])

HISTORY_SCHEMA = T.StructType(
    [T.StructField("product_id", T.LongType())]
    + STAGING_SCHEMA.fields[1:]
    + [T.StructField("scd_id", T.StringType()),
       T.StructField("updated_at", T.TimestampType()),
       T.StructField("valid_from", T.TimestampType()),
       T.StructField("valid_to", T.TimestampType())]
)

DAILY_STATS_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("agg_date", T.DateType()),
    T.StructField("product_count", T.LongType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
    T.StructField("avg_rating", T.DoubleType()),
])

SUMMARY_COLUMNS = ["category", "product_count", "avg_price", "min_price", "max_price",
                   "avg_rating", "total_ratings", "computed_at"]
