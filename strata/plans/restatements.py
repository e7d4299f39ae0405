"""Daily statistics that late landings have changed since they were published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from strata.catalog import CATALOG_CURRENT, KEY, RAW_PRODUCTS
from strata.functions import parse_instant
from strata.functions.numeric import exact_quotient, unscaled
from strata.operators.dedupe import dedupe_by_key
from strata.plans.common import Warehouse
from strata.plans.steps import cast_raw, survivor_order

_VALUES = ["category", "price", "rating_rate"]
_SUMS = ["n", "prices", "price_sum", "ratings", "rating_sum"]


def _staging_changes(staging: DataFrame, rows: DataFrame) -> DataFrame:
    """What enters (`sign` 1) and leaves (-1) staging, and the day from which it counts.

    In the restated view a raw row counts from its own day, in the published one from the
    day it had landed by.  The starting rows have no `seen`: they are there from the beginning.
    """
    landed = parse_instant(F.col("ingested_at"))
    known = F.when(landed.isNotNull(), F.greatest(F.to_date("dt"), F.to_date(landed)))
    rows = rows.where(F.col(KEY).isNotNull() & F.col("dt").isNotNull()).withColumn("_known", known)
    # A later part of a day has a later landing, so from here on no text has to be compared.
    parts = dedupe_by_key(rows, [KEY, "dt", "_known"], survivor_order()).select(
        KEY, F.to_date("dt").alias("_day"), "_known", *_VALUES).repartition(KEY)
    views = F.explode(F.array(F.struct(F.lit(True).alias("restated"), F.col("_day").alias("seen")),
                              F.struct(F.lit(False).alias("restated"), F.col("_known").alias("seen"))))
    states = (parts.select(KEY, views.alias("_v"), F.struct("_day", "_known", *_VALUES).alias("_row"))
              .where("_v.seen IS NOT NULL").groupBy(KEY, "_v.restated", "_v.seen").agg(F.max("_row").alias("_row"))
              .select(KEY, "restated", "seen", "_row"))
    order = Window.partitionBy(KEY, "restated").orderBy("seen")
    states = states.withColumns({"_now": F.max("_row").over(order.rowsBetween(Window.unboundedPreceding, 0)),
                                 "_before": F.max("_row").over(order.rowsBetween(Window.unboundedPreceding, -1))})
    replaced = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("_now").alias("row")),
                                 F.struct(F.lit(-1).alias("sign"), F.col("_before").alias("row"))))
    changes = (states.select("restated", "seen", replaced.alias("_c")).where("_c.row IS NOT NULL")
               .select("restated", "seen", "_c.sign", *[f"_c.row.{c}" for c in _VALUES]))

    start = staging.select(F.col(KEY).cast("int").alias(KEY), *_VALUES)
    first = states.groupBy(KEY, "restated").agg(F.min("seen").alias("seen"))
    leaving = start.join(first, KEY).select("restated", "seen", F.lit(-1).alias("sign"), *_VALUES)
    there = start.select(F.explode(F.array(F.lit(True), F.lit(False))).alias("restated"), F.lit(None).cast("date").alias("seen"),
                         F.lit(1).alias("sign"), *_VALUES)
    return changes.unionByName(leaving).unionByName(there)


def restated_statistics(staging: DataFrame, raw: DataFrame) -> DataFrame:
    """Category statistics of each landed day that differ from those published at its end.

    Counts and exact sums can be taken back, so each row of staging is counted when it enters
    and when it leaves instead of once a day; running totals per category give every day.
    """
    # One entry a day: bounded by the calendar.
    days = sorted(r.dt for r in raw.select("dt").where("dt IS NOT NULL").distinct().collect())
    if not days:
        days = ["1970-01-01"]
    calendar = F.array(*[F.lit(d).cast("date") for d in days])

    def signed(column: str):
        return [F.sum(F.when(F.col(column).isNotNull(), F.col("sign"))), F.sum(unscaled(F.col(column)) * F.col("sign")).cast("decimal(38,0)")]
    sums = [F.sum("sign"), *signed("price"), *signed("rating_rate")]
    changes = _staging_changes(staging, cast_raw(raw)).groupBy("restated", "category", "seen").agg(
        *[total.alias(name) for total, name in zip(sums, _SUMS)])
    at = F.when(F.col("seen").isNull(), 0).otherwise(F.size(F.filter(calendar, lambda d: d < F.col("seen"))))
    changes = changes.withColumn("_at", at).where(F.col("_at") < len(days)).groupBy("restated", "category", "_at").agg(
        *[F.sum(name).cast("decimal(38,0)").alias(name) for name in _SUMS])

    order = Window.partitionBy("restated", "category").orderBy("_at")
    totals = changes.select("restated", "category", "_at", (F.lead("_at", 1, len(days)).over(order) - 1).alias("_until"),
                            *[F.coalesce(F.sum(name).over(order), F.lit(0)).cast("decimal(38,0)").alias(name) for name in _SUMS])
    daily = totals.where("n > 0").withColumn("_at", F.explode(F.sequence("_at", "_until")))
    stats = F.struct(F.col("n").cast("bigint").alias("count"), exact_quotient(F.col("price_sum"), F.col("prices")).alias("price"),
                     exact_quotient(F.col("rating_sum"), F.col("ratings")).alias("rating"))
    both = daily.withColumn("_s", stats).groupBy("category", "_at").agg(
        F.max(F.when(~F.col("restated"), F.col("_s"))).alias("published"), F.max(F.when(F.col("restated"), F.col("_s"))).alias("restated"))
    return both.where(~F.col("published").eqNullSafe(F.col("restated"))).select(
        "category", calendar[F.col("_at")].alias("agg_date"),
        F.col("published.count").alias("published_count"), F.col("restated.count").alias("restated_count"),
        F.col("published.price").alias("published_avg_price"), F.col("restated.price").alias("restated_avg_price"),
        F.col("published.rating").alias("published_avg_rating"), F.col("restated.rating").alias("restated_avg_rating"))


def late_day_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Published daily category statistics that days landed late have changed, with both values."""
    wh = Warehouse(spark, root)
    return restated_statistics(wh.table(CATALOG_CURRENT), wh.table(RAW_PRODUCTS))
