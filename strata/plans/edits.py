"""Jobs that rewrite a stored table by a rule: history versions and category names.

All write their result to a new location; the table they read stays as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from strata.catalog import HISTORY_COLUMNS, KEY, PRODUCT_HISTORY, RAW_PRODUCTS
from strata.functions import normalize_label, same_values
from strata.operators.scd2 import distinct_versions
from strata.plans.common import Warehouse, instant, log, save
from strata.plans.ingest import bulk_upsert_staging
from strata.session import fresh_path
from strata.sources.raw import landed_days
from strata.sources.sinks import write_table


def merged_versions(history: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Neighbouring versions of a key that agree on the tracked columns, as one version.

    It has the values of the first and ends where the last one ends.  One shuffle by key
    serves removing copies and both windows.
    """
    order = Window.partitionBy(key).orderBy("valid_from", "scd_id")
    versions = distinct_versions(history, key)
    same = same_values([F.col(c) for c in tracked], [F.lag(c).over(order) for c in tracked])
    starts = (F.row_number().over(order) == 1) | ~same
    runs = versions.withColumn("_starts", starts).withColumn("_run", F.count_if("_starts").over(order))
    whole = Window.partitionBy(key, "_run").orderBy("valid_from", "scd_id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return runs.withColumn("valid_to", F.last("valid_to").over(whole)).where("_starts").select(*history.columns)


def restate_tracked_columns(spark: SparkSession, root: str, tracked: Sequence[str] | str = ("title", "price", "category"),
                            target: str | None = None) -> DataFrame:
    """The history as it would read if only changes of the ``tracked`` columns opened versions.

    ``tracked`` is a list or a text with commas.  A value that returns later starts its own version.
    """
    names = [c.strip() for c in tracked.split(",")] if isinstance(tracked, str) else list(tracked)
    history = Warehouse(spark, root).table(PRODUCT_HISTORY).select(*HISTORY_COLUMNS)
    return save(spark, merged_versions(history, KEY, names), "history", target)


def close_delisted_versions(spark: SparkSession, root: str, at="2026-04-01 03:00:00", n: int = 7,
                            target: str | None = None) -> DataFrame:
    """Close the open versions of products that none of the ``n`` latest landed days has.

    With fewer landed days no product counts as delisted.  The delisted products are listed
    next to the new history.  Only open versions are joined with the feed.
    """
    wh = Warehouse(spark, root)
    raw = wh.table(RAW_PRODUCTS)
    latest = landed_days(raw)[-n:]
    history = distinct_versions(wh.table(PRODUCT_HISTORY).select(*HISTORY_COLUMNS))
    target = target or fresh_path(spark, "history")
    if len(latest) < n:
        log.warning("close_delisted_versions: only %d days were landed, nothing is delisted", len(latest))
        return save(spark, history, "history", target)
    listed = raw.where(F.col("dt").isin(latest) & F.col("id").isNotNull()).select(F.col("id").alias("_listed")).distinct()
    end = F.lit(instant(at)).cast("timestamp")
    checked = F.when(F.col("valid_from") >= end, F.raise_error(F.concat(
        F.lit("the closing time is not after the open version's start for key "), F.col(KEY).cast("string")))).otherwise(end)
    open_versions = history.where(F.col("valid_to").isNull()).join(listed, F.col(KEY) == F.col("_listed"), "left")
    result = save(spark, history.where(F.col("valid_to").isNotNull()).unionByName(
        open_versions.withColumn("valid_to", F.when(F.col("_listed").isNull(), checked)).select(*HISTORY_COLUMNS)),
        "history", target)
    delisted = result.where(F.col("valid_to") == end).join(listed, F.col(KEY) == F.col("_listed"), "left_anti")
    log.info("close_delisted_versions: %d products have left the feed",
             write_table(delisted.select(KEY).distinct(), f"{target}_delisted"))
    return result


def roll_back_history(spark: SparkSession, root: str, t="2026-02-01 00:00:00", target: str | None = None) -> DataFrame:
    """The history as it stood at ``t``: later versions are gone, versions closed later are open again."""
    at = F.lit(instant(t)).cast("timestamp")
    history = Warehouse(spark, root).table(PRODUCT_HISTORY).select(*HISTORY_COLUMNS)
    kept = distinct_versions(history.where(F.col("valid_from") <= at))
    return save(spark, kept.withColumn("valid_to", F.when(F.col("valid_to") <= at, F.col("valid_to"))), "history", target)


def with_one_spelling(rows: DataFrame, column: str) -> DataFrame:
    """Names that differ only in case or spacing take the spelling that most rows have (ties: the smallest).

    Only spellings that change are joined back, by their exact text, so a common name is no hot key.
    """
    spellings = (rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_old")).agg(F.count(F.lit(1)).alias("_rows"))
                 .withColumn("_form", normalize_label(F.col("_old"))))
    best = spellings.groupBy("_form").agg(F.min(F.struct(F.negative("_rows"), F.col("_old").alias("name"))).alias("_best"))
    changed = spellings.join(best, "_form").select("_old", F.col("_best.name").alias("_new")).where("_old != _new")
    return (rows.join(changed, F.col(column) == F.col("_old"), "left")
            .withColumn(column, F.coalesce("_new", column)).select(*rows.columns))


def unify_category_names(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The staging table brought up to date with all landed days, each category with one spelling."""
    return save(spark, with_one_spelling(bulk_upsert_staging(spark, root), "category"), "staging", target)
