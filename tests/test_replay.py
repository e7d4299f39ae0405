"""The one-plan replay against applying the daily steps one day at a time."""

import pytest
from pyspark.sql import functions as F

from strata.catalog import HISTORY_COLUMNS, STAGING_COLUMNS
from strata.operators.scd2 import scd2_init
from strata.plans import replay as replay_module
from strata.plans.refresh import catch_up_refresh, rebuild_history_from_raw
from strata.plans.replay import DAILY, ReplayLog, replay
from strata.plans.stats import merge_daily_stats
from strata.plans.steps import daily_stats, raw_day_to_staging, snapshot, utc
from strata.sources.raw import raw_schema
from tests.compare import same_multiset, spark_rows
from tests.fixtures import empty_daily_stats

# Made-up landed rows over four days, with the usual dirt.
RAW = [
    # id, title, price, category, rate, count, ingested_at, dt
    (1, "Bag", 10.0, "bags", 4.0, 10, "2026-02-01T01:00:00.000000+00:00", "2026-02-01"),
    (1, "Bag", 12.0, "bags", 4.0, 10, "2026-02-01T01:00:00.000000+00:00", "2026-02-01"),
    (2, "Ring", 5.0, "jewelry", None, 3, "2026-02-01T01:00:00.000000+00:00", "2026-02-01"),
    (None, "Lost", 1.0, "misc", 1.0, 1, "2026-02-01T01:00:00.000000+00:00", "2026-02-01"),
    (3000000000, "Huge", 1.0, "misc", 1.0, 1, "2026-02-01T01:00:00.000000+00:00", "2026-02-01"),
    (1, "Bag", 12.0, "bags", 4.0, 11, "2026-02-05T02:00:00.000000+00:00", "2026-02-02"),  # late
    (3, "Desk", 99.0, "office", 3.0, 1, "2026-02-05T02:00:00.000000+00:00", "2026-02-02"),
    (1, "Bag", 10.0, "bags", 4.0, 11, "2026-02-03T01:00:00.000000+00:00", "2026-02-03"),
    (2, "Ring", 5.0, "JEWELRY ", 2.0, 3, "2026-02-03T01:00:00.000000+00:00", "2026-02-03"),
    (3, "Desk", 99.0, "office", 3.0, 1, "2026-02-04T01:00:00.000000+00:00", "2026-02-04"),
    (4, "Lamp", None, "office", None, None, "2026-02-04T01:00:00.000000+00:00", "2026-02-04"),
]
DAYS = ["2026-02-01", "2026-02-02", "2026-02-03", "2026-02-04"]


def inputs(spark):
    raw = spark.createDataFrame(
        [(i, t, p, "d", c, None, None if r is None and n is None else (r, n), ing, dt)
         for i, t, p, c, r, n, ing, dt in RAW], raw_schema())
    staging = spark.createDataFrame(
        [(1, "Bag", 9.0, "bags", "d", 4.0, 10, utc("2026-01-20", 2)),
         (5, "Cup", 2.0, "home", "d", None, None, utc("2026-01-20", 2)),
         (None, "Ghost", 1.0, "misc", "d", None, None, utc("2026-01-20", 2))],
        "product_id int, title string, price double, category string, description string, "
        "rating_rate double, rating_count int, stg_updated_at timestamp")
    # The open version of product 1 predates a hand correction (8.0 -> 9.0).
    history = scd2_init(staging.where("product_id IS NOT NULL")
                        .withColumn("price", F.when(F.col("product_id") == 1, 8.0)
                                    .otherwise(F.col("price"))),
                        "product_id", utc("2026-01-20", 3)).select(*HISTORY_COLUMNS)
    return raw, staging, history


def day_by_day(spark, raw, staging, history):
    stats = empty_daily_stats(spark)
    for d in DAYS:
        staging = raw_day_to_staging(staging, raw.where(F.col("dt") == d), utc(d, 2)).checkpoint()
        history = snapshot(history, staging, utc(d, 3)).checkpoint()
        stats = merge_daily_stats(stats, daily_stats(staging, d)).checkpoint()
    return staging, history, stats


@pytest.fixture(scope="module")
def expected(spark):
    return day_by_day(spark, *inputs(spark))


def rows(df, cols):
    return spark_rows(df.select(*cols))[1]


@pytest.mark.parametrize("days_per_job", [None, 1, 3])
def test_one_plan_replay_equals_daily_steps(spark, expected, tmp_path, days_per_job):
    raw, staging, history = inputs(spark)
    log = ReplayLog(spark, str(tmp_path / "state"))
    got_staging, got_history = replay(spark, log, staging, history, raw, DAYS, days_per_job)
    exp_staging, exp_history, exp_stats = expected
    assert same_multiset(rows(got_staging, STAGING_COLUMNS), rows(exp_staging, STAGING_COLUMNS))
    assert same_multiset(rows(got_history, HISTORY_COLUMNS), rows(exp_history, HISTORY_COLUMNS))
    assert same_multiset(rows(log.read("daily_stats", DAYS), DAILY), rows(exp_stats, DAILY))


def test_restart_after_a_stop_gives_the_uninterrupted_result(spark, expected, tmp_path):
    raw, staging, history = inputs(spark)
    log = ReplayLog(spark, str(tmp_path / "state"))
    replay(spark, log, staging, history, raw, DAYS[:2])          # stopped after two days
    assert list(log.committed(DAYS)) == DAYS[:2]
    got_staging, got_history = replay(spark, log, staging, history, raw, DAYS)
    exp_staging, exp_history, exp_stats = expected
    assert same_multiset(rows(got_history, HISTORY_COLUMNS), rows(exp_history, HISTORY_COLUMNS))
    assert same_multiset(rows(log.read("daily_stats", DAYS), DAILY), rows(exp_stats, DAILY))


def test_a_stop_between_markers_keeps_the_committed_days(spark, expected, tmp_path, monkeypatch):
    raw, staging, history = inputs(spark)
    log = ReplayLog(spark, str(tmp_path / "state"))
    write, written = replay_module.write_text, []

    def failing(session, path, text):
        if len(written) == 2:
            raise OSError("stopped")
        written.append(path)
        write(session, path, text)

    with monkeypatch.context() as patch:
        patch.setattr(replay_module, "write_text", failing)
        with pytest.raises(OSError):
            replay(spark, log, staging, history, raw, DAYS)
    assert list(log.committed(DAYS)) == DAYS[:2]
    _, got_history = replay(spark, log, staging, history, raw, DAYS)
    assert same_multiset(rows(got_history, HISTORY_COLUMNS), rows(expected[1], HISTORY_COLUMNS))
    assert same_multiset(rows(log.read("daily_stats", DAYS), DAILY), rows(expected[2], DAILY))


def test_a_day_that_lands_late_is_applied_in_its_place(spark, expected, tmp_path):
    raw, staging, history = inputs(spark)
    log = ReplayLog(spark, str(tmp_path / "state"))
    replay(spark, log, staging, history, raw, [DAYS[0], *DAYS[2:]])
    assert list(log.committed(DAYS)) == DAYS[:1]
    replay(spark, log, staging, history, raw, DAYS[:2])          # stopped after the late day
    assert list(log.committed(DAYS)) == DAYS[:2]
    _, got_history = replay(spark, log, staging, history, raw, DAYS)
    assert same_multiset(rows(got_history, HISTORY_COLUMNS), rows(expected[1], HISTORY_COLUMNS))
    assert same_multiset(rows(log.read("daily_stats", DAYS), DAILY), rows(expected[2], DAILY))


def test_a_rerun_covers_days_landed_since(spark, tmp_path):
    raw, staging, history = inputs(spark)
    root, state = str(tmp_path), str(tmp_path / "state")
    staging.write.parquet(f"{root}/catalog_current.parquet")
    history.write.parquet(f"{root}/product_history.parquet")
    raw.where(F.col("dt") < DAYS[3]).write.parquet(f"{root}/raw_products.parquet")
    assert {str(r.agg_date) for r in catch_up_refresh(spark, root, state).collect()} == set(DAYS[:3])
    first = rebuild_history_from_raw(spark, root, state).count()
    raw.where(F.col("dt") == DAYS[3]).write.mode("append").parquet(f"{root}/raw_products.parquet")
    assert {str(r.agg_date) for r in catch_up_refresh(spark, root, state).collect()} == set(DAYS)
    assert rebuild_history_from_raw(spark, root, state).count() > first
