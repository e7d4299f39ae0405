"""Jobs that carry many days through the warehouse or publish its serving tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.catalog import (CATALOG_CURRENT, DAILY_STATS_SCHEMA, FEED_BATCHES, HISTORY_COLUMNS, KEY, PRODUCT_HISTORY,
                            RAW_PRODUCTS, SERVING_HISTORY, STAGING_COLUMNS, STORED_DAILY_STATS, SUMMARY_COLUMNS)
from strata.operators.aggregates import category_summary
from strata.operators.scd2 import distinct_versions
from strata.plans.common import Warehouse, day, instant, log, save
from strata.plans.history import history_changes
from strata.plans.ingest import land_feed_days
from strata.plans.refresh import days_to_replay, replay_start, serving_daily_stats, serving_history
from strata.plans.replay import ReplayLog, replay
from strata.plans.stats import DAILY_STATS_COLUMNS, merge_daily_stats
from strata.plans.steps import summary, utc
from strata.session import fresh_path, path_exists
from strata.sources.published import PublishedTables
from strata.sources.raw import MissingDayError, landed_days, read_raw_layer
from strata.sources.serving import JdbcTable
from strata.sources.sinks import replace_partitions

HISTORY, DAILY_STATS, SUMMARY = "product_history", "daily_stats", "category_summary"


def stored_stats(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(DAILY_STATS_SCHEMA).parquet(table).select(*DAILY_STATS_COLUMNS)


def merge_into_stored_stats(spark: SparkSession, table: str, stats: DataFrame, days: list[str], scratch: str) -> None:
    """Merge the statistics of ``days`` into a table stored as ``agg_date=<day>`` folders.

    Only the folders of these days are read and replaced; rows of other days, repeated ones
    included, are not touched.  The merged rows are written to ``scratch`` first, as the
    folders they replace are also read.
    """
    touched = stored_stats(spark, table).where(F.col("agg_date").isin([date.fromisoformat(d) for d in days]))
    merged = save(spark, merge_daily_stats(touched, stats), "daily_stats", scratch)
    replace_partitions(merged, table, "agg_date")


def _carried_through(spark, run_dir: str, start: tuple[DataFrame, DataFrame], raw: DataFrame, days: list[str],
                     days_per_job: int | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Staging and history after all days, stored in ``run_dir``, and the days' statistics."""
    replay_log = ReplayLog(spark, f"{run_dir}/replay")
    staging, history = replay(spark, replay_log, *start, raw, days, days_per_job)
    return (save(spark, staging.select(*STAGING_COLUMNS), "staging", f"{run_dir}/staging"),
            save(spark, history.select(*HISTORY_COLUMNS), "history", f"{run_dir}/history"),
            replay_log.read("daily_stats", days))


def daily_refresh_backfill(spark: SparkSession, root: str, start="2026-02-15", end="2026-03-31",
                           stats_table: str | None = None, run_dir: str | None = None,
                           days_per_job: int | None = None) -> DataFrame:
    """Run the daily refresh for every landed day from ``start`` to ``end`` and return the statistics table.

    Each day's statistics replace the rows of the same category and day in ``stats_table``, a
    table stored as ``agg_date=<day>`` folders; by default that is a copy of the warehouse's
    stored statistics.  Staging, history and category summary after the last day are written
    to ``run_dir``.  Days never landed are reported; a range without any landed day fails.
    """
    start, end = day(start), day(end)
    wh = Warehouse(spark, root)
    raw = wh.table(RAW_PRODUCTS).where(F.col("dt").between(start, end))
    days = landed_days(raw)
    if not days:
        raise MissingDayError(f"no raw day from {start} to {end} was ever landed")
    length = (date.fromisoformat(end) - date.fromisoformat(start)).days + 1
    missing = {(date.fromisoformat(start) + timedelta(i)).isoformat() for i in range(length)} - set(days)
    if missing:
        log.warning("daily_refresh_backfill: days never landed, skipped: %s", ", ".join(sorted(missing)))
    run_dir = run_dir or fresh_path(spark, "backfill")
    before = (wh.table(CATALOG_CURRENT).select(F.col(KEY).cast("int").alias(KEY), *STAGING_COLUMNS[1:]),
              distinct_versions(wh.table(PRODUCT_HISTORY), KEY).select(*HISTORY_COLUMNS))
    _, history, stats = _carried_through(spark, run_dir, before, raw, days, days_per_job)
    save(spark, summary(history, utc(days[-1], 4)).select(*SUMMARY_COLUMNS), SUMMARY, f"{run_dir}/{SUMMARY}")
    if stats_table is None:
        stats_table = f"{run_dir}/{DAILY_STATS}"
        replace_partitions(wh.table(STORED_DAILY_STATS).select(*DAILY_STATS_COLUMNS), stats_table, "agg_date")
    merge_into_stored_stats(spark, stats_table, stats, days, f"{run_dir}/merged_stats")
    return stored_stats(spark, stats_table)


def feed_to_serving(spark: SparkSession, root: str, serving: str | None = None, run_dir: str | None = None,
                    days_per_job: int | None = None) -> DataFrame:
    """Bring everything up to date from fetched pages and return the new category summary.

    Lands every feed day, replays all landed days in order of their date, whenever they were
    landed, and publishes history, daily statistics and category summary together to the
    ``serving`` folder.  If the job stops before the end, the tables published there earlier
    stay readable.  The raw days already stored are read where they are; landed days, staging,
    history and statistics go to ``run_dir``.
    """
    wh = Warehouse(spark, root)
    run_dir = run_dir or fresh_path(spark, "feed-to-serving")
    landed = land_feed_days(spark, wh.table(FEED_BATCHES), f"{run_dir}/raw")
    fed = [ds for ds, rows in landed.items() if rows]
    if len(fed) < len(landed):
        log.warning("feed_to_serving: feed days that landed nothing: %s", ", ".join(sorted(set(landed) - set(fed))))
    raw = (wh.table(RAW_PRODUCTS).where(~F.col("dt").isin(fed))
           .unionByName(read_raw_layer(spark, f"{run_dir}/raw").where(F.col("dt").isin(fed)), allowMissingColumns=True))
    days = days_to_replay(raw)
    _, history, stats = _carried_through(spark, run_dir, replay_start(wh), raw, days, days_per_job)
    merged = merge_daily_stats(wh.table(STORED_DAILY_STATS), stats)
    tables = PublishedTables(spark, serving or f"{run_dir}/serving")
    rows = tables.publish({
        HISTORY: (serving_history(history), [KEY, "valid_from"]),
        DAILY_STATS: (serving_daily_stats(merged), ["category", "agg_date"]),
        SUMMARY: (summary(history, utc(days[-1], 4)).select(*SUMMARY_COLUMNS), ["category"])})
    log.info("feed_to_serving: rows published: %s", rows)
    return tables.read(SUMMARY)


def _current_copy(spark: SparkSession, root: str, serving: str | None) -> DataFrame:
    """The published history of ``serving``, or the warehouse's serving copy if there is none yet."""
    if serving and path_exists(spark, f"{serving}/published"):
        return PublishedTables(spark, serving).read(HISTORY)
    return Warehouse(spark, root).table(SERVING_HISTORY)


def refreshed_copy(copy: DataFrame, changes: DataFrame) -> DataFrame:
    """A serving copy of the history with the changed versions in place of those with the same id.

    Rows stored twice appear once.  Partitioning by id first lets removing them and leaving
    out the replaced ones share one shuffle.
    """
    once = copy.select(*HISTORY_COLUMNS).repartition("scd_id").dropDuplicates(["scd_id"])
    return once.join(changes.select("scd_id"), "scd_id", "left_anti").select(*HISTORY_COLUMNS).unionByName(changes)


def serving_changes(spark: SparkSession, root: str, since, until) -> DataFrame:
    """Versions opened or closed in (since, until], in serving form; values out of range fail the job."""
    history = Warehouse(spark, root).table(PRODUCT_HISTORY)
    return serving_history(history_changes(history, since, until)).dropDuplicates(["scd_id"])


def serving_history_upsert(spark: SparkSession, root: str, since="2026-01-25 04:30:00", until="2026-02-15 00:00:00",
                           serving: str | None = None, jdbc_url: str | None = None, jdbc_table: str = "products_scd2",
                           jdbc_properties: dict | None = None) -> DataFrame:
    """Refresh the serving copy of the history with the versions opened or closed since it was taken.

    The refreshed copy is published to the ``serving`` folder, or merged into a database table
    in one transaction.  A value outside the serving range fails the job and leaves the copy
    as it was.
    """
    changes = save(spark, serving_changes(spark, root, since, until), "serving_changes")
    if jdbc_url:
        table = JdbcTable(spark, jdbc_url, jdbc_table, jdbc_properties or {}, column_types="scd_id VARCHAR(32)")
        log.info("serving_history_upsert: %d rows merged", table.upsert(changes, "scd_id"))
        return table.read()
    copy = _current_copy(spark, root, serving)
    replaced = changes.join(copy.select("scd_id"), "scd_id", "left_semi").count()
    tables = PublishedTables(spark, serving or fresh_path(spark, "serving"))
    tables.publish({HISTORY: (refreshed_copy(copy, changes), [KEY, "valid_from"])})
    log.info("serving_history_upsert: %d rows replaced, %d added", replaced, changes.count() - replaced)
    return tables.read(HISTORY)


def serving_category_summary(spark: SparkSession, root: str, since="2026-01-25 04:30:00", until="2026-02-15 00:00:00",
                             at="2026-02-15 04:00:00", serving: str | None = None) -> DataFrame:
    """Refresh the serving copy of the history and rebuild the category summary from it.

    Both are published together.  The copy has fill values where the history has NULL, and
    they count: an unrated product enters the mean rating as 0.
    """
    changes = save(spark, serving_changes(spark, root, since, until), "serving_changes")
    copy = refreshed_copy(_current_copy(spark, root, serving), changes)
    result = category_summary(copy.where(F.col("valid_to").isNull()), instant(at)).select(*SUMMARY_COLUMNS)
    tables = PublishedTables(spark, serving or fresh_path(spark, "serving"))
    tables.publish({HISTORY: (copy, [KEY, "valid_from"]), SUMMARY: (result, ["category"])})
    return tables.read(SUMMARY)
