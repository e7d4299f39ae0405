"""Composed jobs: one scheduled day, a resumable catch-up replay, serving export.

State between days is kept in a state folder, never in the input tables; see
:class:`strata.plans.replay.ReplayLog` for its layout.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.catalog import (CATALOG_CURRENT, DAILY_STATS_SCHEMA, HISTORY_COLUMNS, KEY,
                            PRODUCT_HISTORY, RAW_PRODUCTS, STAGING_COLUMNS, SUMMARY_COLUMNS)
from strata.operators.projection import conform_serving
from strata.operators.scd2 import distinct_versions, repair_open_versions
from strata.plans.common import Warehouse, day, log, replace, save
from strata.plans.stats import DAILY_STATS_COLUMNS, merge_daily_stats, version_days
from strata.plans.steps import (daily_stats, raw_day_to_staging as upsert_raw_day, snapshot,
                                summary, utc)
from strata.operators.aggregates import category_stats
from strata.plans.replay import ReplayLog, replay
from strata.session import fresh_path, path_exists, read_text, write_text
from strata.sources.raw import landed_days, read_raw_day
from strata.sources.sinks import write_table


def daily_refresh(spark: SparkSession, root: str, ds="2026-02-15", run_dir: str | None = None,
                  daily_stats_table: str | None = None, staging_table: str | None = None,
                  history_table: str | None = None) -> DataFrame:
    """Run one scheduled day end to end and return the rebuilt category summary.

    Staging = the day's raw rows upserted at ds 02:00 UTC; history = staging
    snapshotted at ds 03:00; the day's statistics are merged into the
    daily statistics table (``daily_stats_table``, empty when not given);
    the summary of the open versions is rebuilt at ds 04:00.  A day never
    landed fails before anything is written; outputs go to ``run_dir``
    (``staging``, ``history``, ``daily_stats``, ``summary``).

    Staging and history come from the warehouse folder unless
    ``staging_table`` and ``history_table`` name the previous run's
    outputs, so runs chain day after day:
    ``daily_refresh(spark, root, ds2, staging_table=f"{run1}/staging",
    history_table=f"{run1}/history", daily_stats_table=f"{run1}/daily_stats")``.
    """
    ds = day(ds)
    wh = Warehouse(spark, root)
    day_rows = read_raw_day(wh.table(RAW_PRODUCTS), ds)
    run_dir = run_dir or fresh_path(spark, f"daily-{ds}")
    start_staging = (spark.read.parquet(staging_table) if staging_table
                     else wh.table(CATALOG_CURRENT))
    start_history = (spark.read.parquet(history_table) if history_table
                     else wh.table(PRODUCT_HISTORY))
    staging = save(spark, upsert_raw_day(start_staging, day_rows, utc(ds, 2))
                   .select(*STAGING_COLUMNS), "staging", f"{run_dir}/staging")
    history = save(spark, snapshot(start_history, staging, utc(ds, 3))
                   .select(*HISTORY_COLUMNS), "history", f"{run_dir}/history")
    existing = (spark.read.parquet(daily_stats_table) if daily_stats_table
                else spark.createDataFrame([], DAILY_STATS_SCHEMA))
    save(spark, merge_daily_stats(existing, daily_stats(staging, ds)), "daily_stats",
         f"{run_dir}/daily_stats")
    return replace(spark, summary(history, utc(ds, 4)).select(*SUMMARY_COLUMNS),
                   f"{run_dir}/summary", sort_by=["category"])


def _calendar_gaps(days: list[str]) -> list[str]:
    from datetime import date, timedelta
    if not days:
        return []
    have, out = set(days), []
    d, last = date.fromisoformat(days[0]), date.fromisoformat(days[-1])
    while d <= last:
        if d.isoformat() not in have:
            out.append(d.isoformat())
        d += timedelta(days=1)
    return out


def days_to_replay(raw: DataFrame) -> list[str]:
    """The landed days in order; gaps between them are reported."""
    days = landed_days(raw)
    missing = _calendar_gaps(days)
    if missing:
        log.warning("replay: days never landed, skipped: %s", ", ".join(missing))
    return days


def replay_start(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Staging and history before the first landed day; versions whose end was lost are closed."""
    staging = wh.table(CATALOG_CURRENT).select(F.col(KEY).cast("int").alias(KEY),
                                               *STAGING_COLUMNS[1:])
    history = repair_open_versions(distinct_versions(wh.table(PRODUCT_HISTORY), KEY), KEY) \
        .select(*HISTORY_COLUMNS)
    return staging, history


def _replay_inputs(spark: SparkSession, root: str):
    wh = Warehouse(spark, root)
    raw = wh.table(RAW_PRODUCTS)
    return wh, raw, days_to_replay(raw), *replay_start(wh)


def catch_up_refresh(spark: SparkSession, root: str, state_dir: str | None = None,
                     days_per_job: int | None = None) -> DataFrame:
    """Replay every landed day in date order; return the accumulated daily statistics.

    Each day's staging, history and statistics are committed on their own,
    and a rerun with the same ``state_dir`` resumes at the first
    uncommitted day, or at a day that has landed late since.  One plan
    computes the remaining days, or ``days_per_job`` of them (see
    :mod:`strata.plans.replay`).  Days never landed are reported and
    skipped.  The final staging, history and summary are written too.
    """
    state_dir = state_dir or fresh_path(spark, "catch-up")
    _, raw, days, staging, history = _replay_inputs(spark, root)
    replay_log = ReplayLog(spark, state_dir)
    staging, history = replay(spark, replay_log, staging, history, raw, days, days_per_job)
    stats = replay_log.read("daily_stats", days)
    if stats is None:
        return spark.createDataFrame([], DAILY_STATS_SCHEMA)
    # The last day's run changes whenever any day was computed anew.
    marker = f"{state_dir}/final-{days[-1]}-{replay_log.committed(days)[days[-1]]}"
    if not path_exists(spark, marker):
        final = f"{state_dir}/final/{uuid.uuid4().hex}"
        write_table(staging, f"{final}/staging")
        write_table(history, f"{final}/history")
        write_table(summary(spark.read.parquet(f"{final}/history"), utc(days[-1], 4))
                    .select(*SUMMARY_COLUMNS), f"{final}/summary")
        write_table(stats.select(*DAILY_STATS_COLUMNS), f"{final}/daily_stats")
        write_text(spark, marker, final)
    return spark.read.parquet(f"{read_text(spark, marker)}/daily_stats")


def rebuild_history_from_raw(spark: SparkSession, root: str, state_dir: str | None = None,
                             days_per_job: int | None = None) -> DataFrame:
    """The type-2 history the daily runs would have built from all landed raw days.

    Shares the resumable replay of :func:`catch_up_refresh`.
    """
    state_dir = state_dir or fresh_path(spark, "rebuild-history")
    _, raw, days, staging, history = _replay_inputs(spark, root)
    _, history = replay(spark, ReplayLog(spark, state_dir), staging, history, raw, days, days_per_job)
    return save(spark, history.select(*HISTORY_COLUMNS), "history",
                f"{state_dir}/rebuilt_history/{uuid.uuid4().hex}")


# Fill values for NULLs in serving tables, whose columns are not nullable.
SERVING_HISTORY_FILL = {"price": 0.0, "rating_rate": 0.0, "rating_count": 0,
                        "title": "", "category": "", "description": ""}
SERVING_STATS_FILL = {"avg_rating": 0.0}


def serving_history(history: DataFrame, fill=None) -> DataFrame:
    """History fitted to serving types: unsigned ids and counts, whole-second
    times, NULLs filled (valid_to stays NULL for open versions)."""
    return conform_serving(history.select(*HISTORY_COLUMNS), unsigned=[KEY, "rating_count"],
                           whole_seconds=["stg_updated_at", "updated_at", "valid_from",
                                          "valid_to"],
                           fill=fill if fill is not None else SERVING_HISTORY_FILL)


def serving_daily_stats(stats: DataFrame, fill=None) -> DataFrame:
    return conform_serving(stats.select(*DAILY_STATS_COLUMNS), unsigned=["product_count"],
                           fill=fill if fill is not None else SERVING_STATS_FILL)


def export_serving_tables(spark: SparkSession, root: str, history_target: str | None = None,
                          stats_target: str | None = None, jdbc_url: str | None = None,
                          jdbc_properties: dict | None = None, daily_stats: DataFrame | None = None,
                          history_fill=None, stats_fill=None) -> DataFrame:
    """Copy history and daily statistics into serving tables and return the history.

    Each target is emptied but keeps its definition, then appended to, so
    running twice leaves one copy.  With ``jdbc_url`` the targets are JDBC
    tables (TRUNCATE then insert); otherwise Parquet folders stored sorted
    by their keys.  The daily statistics default to those recomputed from
    the history (versions valid at each day's end).
    """
    from strata.sources.serving import JdbcTable, ParquetTable
    wh = Warehouse(spark, root)
    history = wh.table(PRODUCT_HISTORY)
    if daily_stats is None:
        bounds = history.agg(F.min(F.to_date("valid_from")).alias("lo"),
                             F.max(F.to_date(F.coalesce("valid_to", "valid_from"))).alias("hi"))
        lo, hi = bounds.first()
        rows = version_days(distinct_versions(history), str(lo), str(hi))
        daily_stats = category_stats(rows, ["category", "agg_date"]).select(*DAILY_STATS_COLUMNS)
    out_history = serving_history(history, history_fill)
    out_stats = serving_daily_stats(daily_stats, stats_fill)
    if jdbc_url:
        props = jdbc_properties or {}
        h_table = JdbcTable(spark, jdbc_url, history_target or "products_scd2", props)
        s_table = JdbcTable(spark, jdbc_url, stats_target or "price_daily_agg", props)
    else:
        h_table = ParquetTable(spark, history_target or fresh_path(spark, "serving_history"))
        s_table = ParquetTable(spark, stats_target or fresh_path(spark, "serving_daily_stats"))
    log.info("export: %d history rows", h_table.refresh(out_history, [KEY, "valid_from"]))
    log.info("export: %d daily statistics rows", s_table.refresh(out_stats, ["category", "agg_date"]))
    return h_table.read()
