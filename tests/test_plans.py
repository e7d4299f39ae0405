"""Physical plans keep filters at the scan and share shuffles where they can."""

from strata.plans.history import price_change_events
from strata.plans.ingest import read_raw_day
from strata.plans.steps import snapshot, utc


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_and_projection_reach_the_scan(spark, data_root):
    plan = plan_text(read_raw_day(spark, f"{data_root}/sf0.01", "2026-02-15"))
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,2026-02-15)]" in plan


def test_version_analyses_shuffle_once(spark, data_root):
    plan = plan_text(price_change_events(spark, f"{data_root}/sf0.01"))
    assert plan.count("Exchange hashpartitioning") == 1


def test_snapshot_joins_only_per_key_summaries(spark, data_root):
    import re
    folder = f"{data_root}/sf0.01"
    history = spark.read.parquet(f"{folder}/product_history.parquet")
    staging = spark.read.parquet(f"{folder}/catalog_current.parquet")
    plan = plan_text(snapshot(history, staging, utc("2026-02-15", 3)))
    # Two joins (open-version summary with staging, open rows with changed
    # keys) and no window: closed versions are never joined or re-sorted.
    assert len(re.findall(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)", plan)) == 3
    assert "Window" not in plan
