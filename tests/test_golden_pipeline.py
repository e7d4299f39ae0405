"""Three days of six products through staging, history, daily stats and summary."""

import pytest
from pyspark.sql import functions as F

from strata.plans.stats import merge_daily_stats
from strata.plans.steps import daily_stats, raw_day_to_staging, snapshot, summary
from tests.fixtures import (ds, empty_daily_stats, empty_history, empty_staging, golden_raw,
                            midnight)

EXPECTED_HISTORY = {
    # product_id, price, category, rate, count, from day, to day
    (1, 100.0, "bags", 4.0, 10, 1, 2),
    (1, 1.23, "bags", 4.0, 10, 2, 3),
    (1, 100.0, "bags", 4.0, 10, 3, None),
    (2, 10.0, "jewelry", 3.0, 20, 1, None),
    (3, 10.25, "jewelry", 5.0, 30, 1, None),
    (4, 50.0, "tech", None, None, 1, 2),
    (4, 50.0, "tech", 4.5, 5, 2, 3),
    (4, 50.0, "office", 4.5, 5, 3, None),
    (5, 200.0, "tech", 2.0, 40, 1, 2),
    (5, 200.0, "office", 2.0, 40, 2, None),
    (6, 300.0, "office", 3.5, 7, 2, None),
}

EXPECTED_DAILY = {
    (1, "bags", 1, 100.0, 100.0, 100.0, 4.0), (1, "jewelry", 2, 10.13, 10.0, 10.25, 4.0),
    (1, "tech", 2, 125.0, 50.0, 200.0, 2.0), (2, "bags", 1, 1.23, 1.23, 1.23, 4.0),
    (2, "jewelry", 2, 10.13, 10.0, 10.25, 4.0), (2, "office", 2, 250.0, 200.0, 300.0, 2.75),
    (2, "tech", 1, 50.0, 50.0, 50.0, 4.5), (3, "bags", 1, 100.0, 100.0, 100.0, 4.0),
    (3, "jewelry", 2, 10.13, 10.0, 10.25, 4.0), (3, "office", 3, 183.33, 50.0, 300.0, 3.33),
}

EXPECTED_SUMMARY = {
    ("bags", 1, 100.0, 100.0, 100.0, 4.0, 10),
    ("jewelry", 2, 10.12, 10.0, 10.25, 4.0, 50),
    ("office", 3, 183.33, 50.0, 300.0, 3.33, 52),
}


def run_days(spark):
    raw = golden_raw(spark)
    staging, history, stats = empty_staging(spark), empty_history(spark), empty_daily_stats(spark)
    counts = []
    for day in (1, 2, 3):
        day_rows = raw.where(F.col("dt") == ds(day))
        staging = raw_day_to_staging(staging, day_rows, midnight(day)).checkpoint()
        history = snapshot(history, staging, midnight(day)).checkpoint()
        stats = merge_daily_stats(stats, daily_stats(staging, ds(day))).checkpoint()
        counts.append((staging.count(), history.count()))
    return staging, history, stats, counts


@pytest.fixture(scope="module")
def golden(spark):
    return run_days(spark)


def test_golden_history_stats_and_summary(golden):
    staging, history, stats, counts = golden
    assert counts == [(5, 5), (6, 9), (6, 11)]

    day_of = {midnight(d).replace(tzinfo=None): d for d in (1, 2, 3)}
    got = {(r.product_id, r.price, r.category, r.rating_rate, r.rating_count,
            day_of[r.valid_from], day_of.get(r.valid_to)) for r in history.collect()}
    assert got == EXPECTED_HISTORY

    # Untracked description change makes no version: history keeps v1.
    assert {r.description for r in history.where("product_id = 2").collect()} == {"v1"}
    assert staging.where("product_id = 2").first().description == "v2"

    first = history.where("product_id = 1").orderBy("valid_from").first()
    assert first.scd_id == "53f6e6a23dae12b0512ebdf6d433712c"
    assert all(r.updated_at == r.valid_from for r in history.collect())

    daily = {(int(str(r.agg_date)[-1]), r.category, r.product_count, r.avg_price, r.min_price,
              r.max_price, r.avg_rating) for r in stats.collect()}
    assert daily == EXPECTED_DAILY

    got_summary = {(r.category, r.product_count, r.avg_price, r.min_price, r.max_price,
                    r.avg_rating, r.total_ratings)
                   for r in summary(history, midnight(3)).collect()}
    assert got_summary == EXPECTED_SUMMARY


def test_reapplying_a_snapshot_adds_no_version(golden):
    staging, history, _, _ = golden
    again = snapshot(history, staging, midnight(4))
    assert again.count() == history.count()


def test_snapshot_time_not_after_open_start_fails(golden):
    staging, history, _, _ = golden
    changed = staging.withColumn("price", F.col("price") + 1)
    with pytest.raises(Exception, match="not after the open version"):
        snapshot(history, changed, midnight(3)).collect()
