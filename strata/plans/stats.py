"""Statistics jobs: daily category statistics, summaries and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.catalog import (CATALOG_CURRENT, DAILY_STATS_SCHEMA, FEED_BATCHES, PRICE_CORRECTIONS,
                            PRODUCT_HISTORY, RAW_PRODUCTS, SUMMARY_COLUMNS)
from strata.operators.aggregates import (approx_distinct, approx_quantiles, category_stats,
                                         category_summary, daily_category_stats as stats_for_day,
                                         partition_counts, row_counts)
from strata.operators.merge import merge_null_safe
from strata.operators.scd2 import distinct_versions, versions_valid_at
from strata.plans.common import Warehouse, day, instant, replace, save
from strata.plans.steps import cast_raw, day_survivors, summary
from strata.session import fresh_path

DAILY_STATS_COLUMNS = [f.name for f in DAILY_STATS_SCHEMA.fields]


def daily_category_stats(spark: SparkSession, root: str, agg_date="2026-02-14") -> DataFrame:
    """One day's price and rating statistics per category of the staging table.

    Every staging row counts, NULL product ids included; categories are
    grouped as stored; means are exact and rounded half-up.
    """
    wh = Warehouse(spark, root)
    return stats_for_day(wh.table(CATALOG_CURRENT), day(agg_date))


def merge_daily_stats(existing: DataFrame, today: DataFrame) -> DataFrame:
    """Merge today's rows into the accumulated table on (category, agg_date).

    Earlier days stay; a same-day rerun replaces the matching rows; NULL
    categories match each other; a category that emptied keeps its row.
    """
    return merge_null_safe(existing.select(*DAILY_STATS_COLUMNS),
                           today.select(*DAILY_STATS_COLUMNS), ["category", "agg_date"])


def merge_daily_category_stats(spark: SparkSession, root: str, existing: DataFrame,
                               agg_date="2026-02-15", target: str | None = None) -> DataFrame:
    """Compute today's statistics over staging and merge them into ``existing``.

    The merged table is written to ``target`` (a fresh location when not
    given) and returned.
    """
    wh = Warehouse(spark, root)
    today = stats_for_day(wh.table(CATALOG_CURRENT), day(agg_date))
    merged = merge_daily_stats(existing, today)
    return save(spark, merged, "daily_stats", target)


def rebuild_category_summary(spark: SparkSession, root: str, at="2026-02-15 04:00:00",
                             target: str | None = None) -> DataFrame:
    """Replace the category summary of the open history versions, stored by category."""
    wh = Warehouse(spark, root)
    result = summary(wh.table(PRODUCT_HISTORY), instant(at)).select(*SUMMARY_COLUMNS)
    return replace(spark, result, target or fresh_path(spark, "category_summary"),
                   sort_by=["category"])


def category_summary_as_of(spark: SparkSession, root: str, t="2026-02-01 00:00:00") -> DataFrame:
    """The category summary as it read at instant ``t``, from the versions valid then."""
    wh = Warehouse(spark, root)
    valid = distinct_versions(versions_valid_at(wh.table(PRODUCT_HISTORY), instant(t)))
    return category_summary(valid, instant(t)).select(*SUMMARY_COLUMNS)



def version_days(history: DataFrame, start: str, end: str) -> DataFrame:
    """Each distinct version once per date d in [start, end] on which it is
    valid at d 23:59:59 UTC, with the date as ``agg_date``.

    The expansion is a generator inside the scan's stage (no shuffle); its
    output grows with versions x days, which is what the reports need.
    """
    first_end = F.to_timestamp(F.concat(F.to_date("valid_from").cast("string"),
                                        F.lit(" 23:59:59")))
    first = F.when(F.col("valid_from") <= first_end, F.to_date("valid_from")) \
        .otherwise(F.date_add(F.to_date("valid_from"), 1))
    # last date d with d 23:59:59 < valid_to
    shifted = F.col("valid_to") - F.expr("INTERVAL 86399 SECONDS")
    last = F.when(F.col("valid_to").isNull(), F.lit(end).cast("date")).otherwise(
        F.when(F.to_timestamp(F.to_date(shifted)) == shifted, F.date_sub(F.to_date(shifted), 1))
        .otherwise(F.to_date(shifted)))
    lo = F.greatest(first, F.lit(start).cast("date"))
    hi = F.least(last, F.lit(end).cast("date"))
    return (history.withColumn("_lo", lo).withColumn("_hi", hi)
            .where(F.col("_lo") <= F.col("_hi"))
            .withColumn("agg_date", F.explode(F.sequence("_lo", "_hi")))
            .drop("_lo", "_hi"))


def backfill_daily_stats_from_history(spark: SparkSession, root: str, start="2026-01-01",
                                      end="2026-02-14", daily_stats_table: str | None = None,
                                      target: str | None = None) -> DataFrame:
    """Daily category statistics for past days from the versions valid at each day's end.

    Given the stored statistics table ``daily_stats_table``, the backfilled
    rows are merged into it by (category, agg_date) and the merged table is
    written to ``target`` (a fresh location by default).
    """
    wh = Warehouse(spark, root)
    versions = distinct_versions(wh.table(PRODUCT_HISTORY)).select(
        "scd_id", "category", "price", "rating_rate", "valid_from", "valid_to")
    rows = version_days(versions, day(start), day(end))
    stats = category_stats(rows, ["category", "agg_date"]).select(*DAILY_STATS_COLUMNS)
    if daily_stats_table is not None:
        merged = merge_daily_stats(spark.read.parquet(daily_stats_table), stats)
        save(spark, merged, "daily_stats", target)
    return stats


def feed_daily_category_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per landed day and category, statistics of that day's surviving rows only."""
    wh = Warehouse(spark, root)
    survivors = day_survivors(cast_raw(wh.table(RAW_PRODUCTS)))
    return category_stats(survivors, ["dt", "category"]).select(
        "dt", "category", "product_count", "avg_price", "min_price", "max_price", "avg_rating")


def approx_distinct_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products per landed day and category (HyperLogLog++)."""
    wh = Warehouse(spark, root)
    rows = wh.table(RAW_PRODUCTS).where(F.col("id").isNotNull()).select("dt", "category", "id")
    est = approx_distinct(rows, ["dt", "category"], "id", rsd=0.01)
    return est.withColumnRenamed("id_estimate", "products_estimate")


def approx_price_quantiles_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per category of staging."""
    wh = Warehouse(spark, root)
    rows = wh.table(CATALOG_CURRENT).where(F.col("price").isNotNull()).select("category", "price")
    return approx_quantiles(rows, ["category"], "price", [0.5, 0.9, 0.99], accuracy=10000)


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows held by each warehouse table, plus each landed raw day."""
    wh = Warehouse(spark, root)
    names = [FEED_BATCHES, RAW_PRODUCTS, CATALOG_CURRENT, PRODUCT_HISTORY, PRICE_CORRECTIONS]
    tables = {n: wh.table(n) for n in names}
    per_day = partition_counts(tables[RAW_PRODUCTS], RAW_PRODUCTS, "dt")
    return row_counts(tables).unionByName(per_day)
