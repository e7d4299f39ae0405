"""Reports over the raw layer and the fetched feed pages.

Day-level lookups (the previous landed day of each day) are built from the
distinct landed days, one row per calendar day, and broadcast: their size
is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from strata.catalog import (CATALOG_CURRENT, FEED_BATCHES, KEY, PRICE_CORRECTIONS,
                            RAW_PRODUCTS, TRACKED)
from strata.functions import fit_int32, normalize_label, parse_instant, same_values
from strata.functions.numeric import INT32_MAX, INT32_MIN
from strata.plans.common import Warehouse, day
from strata.plans.steps import cast_raw, day_survivors
from strata.sources import feed

INT32 = (INT32_MIN, INT32_MAX)


def _count_if(cond, weight=None):
    w = weight if weight is not None else F.lit(1)
    return F.sum(F.when(cond, w).otherwise(0)).cast("bigint")


def raw_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed day: rows, missing or out-of-range ids, missing or negative
    prices, missing rating members, repeated rows and distinct ids.

    Identical rows are first collapsed with a count (map-side, so the many
    copies of a promoted product never travel), then every measure is a
    weighted sum over the collapsed rows.
    """
    wh = Warehouse(spark, root)
    raw = wh.table(RAW_PRODUCTS)
    grouped = raw.groupBy(*(f"`{c}`" for c in raw.columns)).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    return grouped.groupBy("dt").agg(
        F.sum(n).cast("bigint").alias("rows"),
        _count_if(F.col("id").isNull(), n).alias("null_id"),
        _count_if(F.col("id").isNotNull() & ~F.col("id").between(*INT32), n).alias("out_of_range_id"),
        _count_if(F.col("price").isNull(), n).alias("null_price"),
        _count_if(F.col("price") < 0, n).alias("negative_price"),
        _count_if(F.col("rating.rate").isNull(), n).alias("null_rating_rate"),
        _count_if(F.col("rating.count").isNull(), n).alias("null_rating_count"),
        F.sum(n - 1).cast("bigint").alias("repeated_rows"),
        F.countDistinct("id").alias("distinct_ids"),
    )


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Products appearing more than once in a landed day, and whether the copies disagree."""
    wh = Warehouse(spark, root)
    raw = wh.table(RAW_PRODUCTS).where(F.col("id").isNotNull())
    grouped = raw.groupBy(*(f"`{c}`" for c in raw.columns)).agg(F.count(F.lit(1)).alias("_n"))
    per_key = grouped.groupBy("dt", "id").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("price").alias("distinct_prices"))
    return per_key.where(F.col("rows") >= 2).withColumn(
        "conflicting", F.col("distinct_rows") > 1)


def category_variant_report(spark: SparkSession, root: str) -> DataFrame:
    """Category spellings that differ only in case or spacing, by normal form."""
    wh = Warehouse(spark, root)
    spellings = (wh.table(RAW_PRODUCTS).where(F.col("category").isNotNull())
                 .groupBy("category").agg(F.count(F.lit(1)).alias("_n")))
    by_form = spellings.groupBy(normalize_label(F.col("category")).alias("normalized")).agg(
        F.array_sort(F.collect_list("category")).alias("variants"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("_spellings"))
    return by_form.where(F.col("_spellings") >= 2).drop("_spellings")


def landed_day_index(raw: DataFrame) -> DataFrame:
    """Distinct landed days with their position and the previous landed day."""
    days = raw.select("dt").where(F.col("dt").isNotNull()).distinct()
    w = Window.orderBy("dt")
    return (days.withColumn("day_no", F.row_number().over(w))
            .withColumn("prev_dt", F.lag("dt").over(w))
            .withColumn("next_dt", F.lead("dt").over(w)))


def missing_raw_days(spark: SparkSession, root: str, start="2026-02-15",
                     end="2026-03-31") -> DataFrame:
    """Calendar days in [start, end] with no landed raw rows."""
    wh = Warehouse(spark, root)
    landed = wh.table(RAW_PRODUCTS).select("dt").distinct()
    calendar = spark.range(1).select(F.explode(F.sequence(
        F.lit(day(start)).cast("date"), F.lit(day(end)).cast("date"))).alias("d")) \
        .select(F.date_format("d", "yyyy-MM-dd").alias("dt"))
    return calendar.join(F.broadcast(landed), "dt", "left_anti")


def late_landed_days(spark: SparkSession, root: str) -> DataFrame:
    """Days landed after their own date ended, with how many days late."""
    wh = Warehouse(spark, root)
    per_day = wh.table(RAW_PRODUCTS).groupBy("dt").agg(
        F.max(parse_instant(F.col("ingested_at"))).alias("landed_at"))
    late = F.datediff(F.to_date("landed_at"), F.to_date("dt"))
    return per_day.where(late > 0).select("dt", "landed_at", late.cast("int").alias("days_late"))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed day, which raw columns carried any value, and whether that changed."""
    wh = Warehouse(spark, root)
    raw = wh.table(RAW_PRODUCTS)
    columns = [c for c in raw.columns if c != "dt"]
    flags = raw.groupBy("dt").agg(*[F.max(F.col(c).isNotNull()).alias(c) for c in columns])
    present = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in columns]))
    w = Window.orderBy("dt")
    return (flags.select("dt", present.alias("present_columns"))
            .withColumn("_prev", F.lag("present_columns").over(w))
            .select("dt", "present_columns",
                    F.coalesce(F.col("present_columns") != F.col("_prev"), F.lit(False))
                    .alias("changed")))


def payload_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed day: pages, fetches, failures, unparseable bodies, retried and lost pages."""
    wh = Warehouse(spark, root)
    checked = feed.with_parsed_body(wh.table(FEED_BATCHES)).drop("elements")
    ok = F.col("status") == feed.OK_STATUS
    per_page = checked.groupBy("ds", "page").agg(
        F.count(F.lit(1)).alias("_fetches"),
        _count_if(~ok).alias("_failed"),
        _count_if(ok & ~F.col("parses")).alias("_unparseable"),
        _count_if(ok & F.col("parses")).alias("_good"))
    return per_page.groupBy("ds").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("_fetches").cast("bigint").alias("fetches"),
        F.sum("_failed").cast("bigint").alias("failed"),
        F.sum("_unparseable").cast("bigint").alias("unparseable"),
        _count_if(F.col("_fetches") > 1).alias("retried_pages"),
        _count_if(F.col("_good") == 0).alias("lost_pages"))


def payload_retry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Successful fetches repeating an earlier fetch of the same page byte for byte."""
    wh = Warehouse(spark, root)
    ok = wh.table(FEED_BATCHES).where(F.col("status") == feed.OK_STATUS)
    w = Window.partitionBy("ds", "page", "body").orderBy("fetched_at", "batch_id")
    ranked = (ok.withColumn("_n", F.row_number().over(w))
              .withColumn("first_batch_id", F.first("batch_id").over(w)))
    return ranked.where(F.col("_n") > 1).select("batch_id", "ds", "page", "first_batch_id")


def orphan_price_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Price corrections for products neither staging nor any raw day has seen."""
    wh = Warehouse(spark, root)
    corrections = wh.table(PRICE_CORRECTIONS)
    staged = wh.table(CATALOG_CURRENT).select(KEY).where(F.col(KEY).isNotNull())
    raw_ids = wh.table(RAW_PRODUCTS).select(F.col("id").alias(KEY)).where(F.col(KEY).isNotNull())
    seen = staged.unionByName(raw_ids).distinct()
    return corrections.join(seen, KEY, "left_anti").select("fix_id", KEY, "requested_at", "price")


def new_products_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per landed day, products first seen that day and not already in staging."""
    wh = Warehouse(spark, root)
    raw = wh.table(RAW_PRODUCTS)
    first_seen = (raw.select(fit_int32(F.col("id")).cast("bigint").alias(KEY), "dt")
                  .where(F.col(KEY).isNotNull())
                  .groupBy(KEY).agg(F.min("dt").alias("dt")))
    staged = wh.table(CATALOG_CURRENT).select(KEY).where(F.col(KEY).isNotNull())
    new = first_seen.join(staged, KEY, "left_anti").groupBy("dt").agg(
        F.count(F.lit(1)).alias("new_products"))
    days = raw.select("dt").distinct()
    return days.join(new, "dt", "left").select(
        "dt", F.coalesce("new_products", F.lit(0)).cast("bigint").alias("new_products"))


def products_absent_from_feed(spark: SparkSession, root: str) -> DataFrame:
    """Known products missing from the latest landed day, with when last seen."""
    wh = Warehouse(spark, root)
    raw = wh.table(RAW_PRODUCTS)
    days = landed_day_index(raw)
    last_seen = (raw.select(fit_int32(F.col("id")).cast("bigint").alias(KEY), "dt")
                 .where(F.col(KEY).isNotNull())
                 .groupBy(KEY).agg(F.max("dt").alias("last_seen_dt")))
    staged = wh.table(CATALOG_CURRENT).select(KEY).where(F.col(KEY).isNotNull()).distinct()
    known = staged.join(last_seen, KEY, "full_outer")
    # Number of landed days and the latest one: one row, bounded by the calendar.
    total, latest = days.agg(F.count(F.lit(1)), F.max("dt")).first()
    idx = days.select(F.col("dt").alias("last_seen_dt"), "day_no")
    joined = known.join(F.broadcast(idx), "last_seen_dt", "left")
    absent = F.col("last_seen_dt").isNull() | (F.col("last_seen_dt") != F.lit(latest))
    return joined.where(absent).select(
        KEY, "last_seen_dt",
        (F.lit(total) - F.coalesce(F.col("day_no"), F.lit(0))).cast("bigint").alias("days_absent"))


def daily_feed_diff(spark: SparkSession, root: str) -> DataFrame:
    """Each landed day against the previous one: added, removed, changed, unchanged.

    Each day's survivors are joined with the previous day's survivors
    re-labelled to the following day, on (dt, product_id): an equi-join
    with no hot key, whatever the skew of the raw rows.
    """
    wh = Warehouse(spark, root)
    raw = wh.table(RAW_PRODUCTS)
    days = F.broadcast(landed_day_index(raw).select("dt", "prev_dt", "next_dt"))
    survivors = day_survivors(cast_raw(raw)).select("dt", KEY, *TRACKED)
    cur = (survivors.join(days.select("dt", "prev_dt"), "dt")
           .where(F.col("prev_dt").isNotNull()).withColumn("_c", F.lit(True)))
    prev = (survivors.join(days.select("dt", "next_dt"), "dt")
            .where(F.col("next_dt").isNotNull())
            .select(F.col("next_dt").alias("dt"), F.col("dt").alias("prev_dt"), KEY,
                    *[F.col(c).alias(f"_p_{c}") for c in TRACKED], F.lit(True).alias("_p")))
    j = cur.join(prev, ["dt", "prev_dt", KEY], "full_outer")
    in_cur, in_prev = F.col("_c").isNotNull(), F.col("_p").isNotNull()
    same = same_values([F.col(c) for c in TRACKED], [F.col(f"_p_{c}") for c in TRACKED])
    return j.groupBy("dt", "prev_dt").agg(
        _count_if(in_cur & ~in_prev).alias("added"),
        _count_if(~in_cur & in_prev).alias("removed"),
        _count_if(in_cur & in_prev & ~same).alias("changed"),
        _count_if(in_cur & in_prev & same).alias("unchanged"))


def rating_growth_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Ratings each product gained between its first and latest landed day."""
    wh = Warehouse(spark, root)
    survivors = day_survivors(cast_raw(wh.table(RAW_PRODUCTS))).select(KEY, "dt", "rating_count")
    per = survivors.groupBy(KEY).agg(
        F.min(F.struct("dt", "rating_count")).alias("_first"),
        F.max(F.struct("dt", "rating_count")).alias("_last"))
    return per.select(
        KEY, F.col("_first.dt").alias("first_dt"), F.col("_last.dt").alias("last_dt"),
        F.col("_first.rating_count").alias("first_count"),
        F.col("_last.rating_count").alias("last_count"),
        (F.col("_last.rating_count").cast("bigint")
         - F.col("_first.rating_count").cast("bigint")).alias("growth"))
