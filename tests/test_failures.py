"""Jobs that must fail, and fail before writing anything."""

import os
from datetime import datetime, timezone

import pytest

from strata.plans.ingest import feed_day_to_staging, read_raw_day
from strata.plans.refresh import daily_refresh
from strata.sources.raw import MissingDayError
from tests.test_replay import inputs


@pytest.fixture()
def warehouse(spark, tmp_path):
    raw, staging, history = inputs(spark)
    root = str(tmp_path / "wh")
    raw.write.parquet(f"{root}/raw_products.parquet")
    staging.write.parquet(f"{root}/catalog_current.parquet")
    history.write.parquet(f"{root}/product_history.parquet")
    at = datetime(2026, 4, 1, 0, 30, tzinfo=timezone.utc)
    # Made-up fetches: the day's only successful page is truncated.
    spark.createDataFrame(
        [(1, "2026-04-01", 1, at, 503, '{"error": "rate limited"}'),
         (2, "2026-04-01", 1, at, 200, '[{"id": 1, "ti')],
        "batch_id bigint, ds string, page int, fetched_at timestamp, status int, body string") \
        .write.parquet(f"{root}/feed_batches.parquet")
    return root


def test_read_of_a_day_never_landed_fails(spark, warehouse):
    with pytest.raises(MissingDayError):
        read_raw_day(spark, warehouse, "2026-02-09")


def test_daily_refresh_of_a_missing_day_writes_nothing(spark, warehouse, tmp_path):
    run_dir = str(tmp_path / "run")
    with pytest.raises(MissingDayError):
        daily_refresh(spark, warehouse, "2026-02-09", run_dir=run_dir)
    assert not os.path.exists(run_dir)


def test_feed_day_without_a_parsing_page_fails(spark, warehouse):
    with pytest.raises(MissingDayError):
        feed_day_to_staging(spark, warehouse, "2026-04-01")


def test_daily_refresh_reruns_give_the_same_tables(spark, warehouse, tmp_path):
    from tests.compare import same_multiset, spark_rows
    a = spark_rows(daily_refresh(spark, warehouse, "2026-02-02", run_dir=str(tmp_path / "a")))
    b = spark_rows(daily_refresh(spark, warehouse, "2026-02-02", run_dir=str(tmp_path / "b")))
    assert same_multiset(a[1], b[1])
