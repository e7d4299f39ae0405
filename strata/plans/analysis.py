"""Analyses that join or order events of products: prices, corrections and promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from strata.catalog import KEY, PRICE_CORRECTIONS, PRODUCT_HISTORY, RAW_PRODUCTS
from strata.functions import fit_int32, parse_instant
from strata.operators.dedupe import dedupe_by_key
from strata.plans.common import Warehouse
from strata.plans.history import latest_versions, price_history_daily, versions_by_product


def chained_index(prices: DataFrame) -> DataFrame:
    """Per category and day, a price index that only price changes of the same products move.

    ``prices`` has one row per product and day.  A day's link is the geometric mean of the
    ratios to the day before, over the products that the category has on both days with
    prices above zero; the index multiplies the links up, starting at 100.
    """
    by_day = Window.partitionBy(KEY).orderBy("day")
    before = {c: F.lag(c).over(by_day) for c in ("day", "price", "category")}
    matched = ((F.date_add(before["day"], 1) == F.col("day")) & before["category"].eqNullSafe(F.col("category"))
               & (before["price"] > 0) & (F.col("price") > 0))
    ratios = prices.withColumn("_ratio", F.when(matched, F.ln(F.col("price")) - F.ln(before["price"])))
    links = ratios.groupBy("category", "day").agg(F.avg("_ratio").alias("_link"), F.count("_ratio").alias("matched_products"),
                                                  F.avg("price").alias("avg_price"))
    chain = Window.partitionBy("category").orderBy("day")  # one row per day
    return links.select("category", "day", (100 * F.exp(F.sum(F.coalesce("_link", F.lit(0.0))).over(chain))).alias("price_index"),
                        "matched_products", "avg_price")


def category_price_index(spark: SparkSession, root: str, start="2026-01-01", end="2026-02-14") -> DataFrame:
    """Daily chained price index per category: price moves without changes of the product mix."""
    return chained_index(price_history_daily(spark, root, start, end))


def undone_corrections(corrections: DataFrame, raw: DataFrame) -> DataFrame:
    """Corrections whose price the next feed load replaced by another one.

    Corrections and feed rows of a product are put in one order of time.  A correction is
    undone only if a feed row comes right behind it, since a later correction in between
    would have replaced it first; so one sorted pass finds all.  Feed rows of products without corrections
    are left out before the shuffle.
    """
    fixes = corrections.where(F.col("price").isNotNull()).select(
        KEY, F.col("requested_at").alias("_at"), F.lit(1).alias("_kind"), "fix_id", F.lit(None).cast("string").alias("dt"), "price")
    ids = fixes.select(KEY).distinct()
    # The price is compared before any text, so the survivor's price needs no other column.
    rows = raw.select(fit_int32(F.col("id")).cast("bigint").alias(KEY), "dt", "ingested_at", "price").join(ids, KEY, "left_semi")
    loads = dedupe_by_key(rows, [KEY, "dt"], [parse_instant(F.col("ingested_at")), "ingested_at", "price"]).select(
        KEY, F.to_timestamp(F.concat("dt", F.lit(" 02:00:00"))).alias("_at"), F.lit(0).alias("_kind"),
        F.lit(None).cast("bigint").alias("fix_id"), "dt", "price")
    # At the same instant the feed row comes first: it does not follow the correction.
    order = Window.partitionBy(KEY).orderBy("_at", "_kind", "fix_id")
    events = fixes.unionByName(loads).withColumn("_next", F.lead(F.struct("_kind", "dt", "price")).over(order))
    undone = (F.col("_kind") == 1) & (F.col("_next._kind") == 0) & ~F.col("_next.price").eqNullSafe(F.col("price"))
    return events.where(undone).select("fix_id", KEY, F.col("_at").alias("requested_at"), F.col("price").alias("corrected_price"),
                                       F.col("_next.dt").alias("overwritten_dt"), F.col("_next.price").alias("feed_price"))


def overwritten_price_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Manual price corrections that the next feed load undid, with the price it brought back."""
    wh = Warehouse(spark, root)
    return undone_corrections(wh.table(PRICE_CORRECTIONS), wh.table(RAW_PRODUCTS))


def promotion_rating_effect(spark: SparkSession, root: str) -> DataFrame:
    """Whether temporary price cuts bring more ratings a day than the product gained just before.

    A price period is a run of versions with the same price; a promotion is one whose price
    is below both neighbours'.  One shuffle by product serves all windows.
    """
    versions = versions_by_product(Warehouse(spark, root).table(PRODUCT_HISTORY), ["valid_from", "price", "rating_count"])
    order = Window.partitionBy(KEY).orderBy("valid_from", "scd_id")
    starts = (F.row_number().over(order) == 1) | ~F.col("price").eqNullSafe(F.lag("price").over(order))
    period = F.struct(F.col("valid_from").alias("start"), "price", F.coalesce("rating_count", F.lit(0)).alias("ratings"))
    periods = (versions.withColumn("_starts", starts).where("_starts").withColumn("own", period)
               .withColumn("before", F.lag("own").over(order)).withColumn("after", F.lead("own").over(order)))

    def a_day(start: str, end: str):
        days = (F.unix_micros(f"{end}.start") - F.unix_micros(f"{start}.start")) / 86_400_000_000
        return (F.col(f"{end}.ratings") - F.col(f"{start}.ratings")) / days
    cut = (F.col("own.price") < F.col("before.price")) & (F.col("own.price") < F.col("after.price"))
    return periods.where(cut).select(
        KEY, F.col("own.start").alias("started_at"), F.col("after.start").alias("ended_at"),
        F.col("before.price").alias("usual_price"), F.col("own.price").alias("promo_price"),
        a_day("own", "after").alias("ratings_per_day"), a_day("before", "own").alias("ratings_per_day_before"))


def sales_as_sold(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Sales, quantity and revenue per category, with each product as it was when it was sold.

    ``sales`` has ``product_id``, ``sold_at`` and ``quantity``.  A sale takes the version valid at
    its moment; where an end was lost and several are, the one that started last.  Sales without
    one are left out.  ``moved_sales`` counts those whose product is in another category today.
    Sales of a product at the same moment are summed before the shuffle, so a product that
    makes a large part of all sales stays small.
    """
    moments = sales.groupBy(KEY, "sold_at").agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("quantity"))
    versions = versions_by_product(history, ["valid_from", "valid_to", "category", "price"])
    today = latest_versions(versions).select(KEY, F.col("category").alias("_today"))
    began = versions.select(KEY, "valid_from", "valid_to", F.struct("valid_from", "scd_id", "category", "price").alias("_version"))
    valid = (F.col("valid_from") <= F.col("sold_at")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("sold_at")))
    sold = (moments.join(began, KEY).where(valid).groupBy(KEY, "sold_at")
            .agg(F.max("_version").alias("_v"), F.first("sales").alias("sales"), F.first("quantity").alias("quantity"))
            .join(today, KEY))
    moved = F.when(F.col("_v.category").eqNullSafe(F.col("_today")), 0).otherwise(F.col("sales"))
    return sold.groupBy(F.col("_v.category").alias("category")).agg(
        F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"),
        F.sum(F.col("quantity") * F.col("_v.price")).alias("revenue"), F.sum(moved).cast("bigint").alias("moved_sales"))
