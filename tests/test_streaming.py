"""Streaming jobs: restart with new arrivals and agreement with batch results."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from strata.plans.stats import feed_daily_category_stats
from strata.catalog import FEED_BATCHES_SCHEMA, STAGING_SCHEMA
from strata.streaming.jobs import (stream_feed_category_stats, stream_feed_to_summary, stream_land_feed_payloads, stream_price_change_events,
                                   stream_raw_to_staging, stream_snapshot_history)
from tests.compare import same_multiset, spark_rows
from strata.sources.raw import raw_schema
from tests.test_replay import inputs


@pytest.fixture()
def warehouse(spark, tmp_path):
    raw, staging, history = inputs(spark)
    root = str(tmp_path / "wh")
    early = raw.where(F.col("dt") != "2026-02-02")
    late = raw.where(F.col("dt") == "2026-02-02")
    early.write.parquet(f"{root}/raw_products.parquet")
    staging.withColumn("product_id", F.col("product_id").cast("bigint")) \
        .write.parquet(f"{root}/catalog_current.parquet")
    history.write.parquet(f"{root}/product_history.parquet")
    return root, late, raw


def arrive(late, root):
    late.write.mode("append").parquet(f"{root}/raw_products.parquet")


def test_feed_stats_update_for_late_day_and_equal_batch(spark, warehouse, tmp_path):
    root, late, _ = warehouse
    state = str(tmp_path / "state")
    first = stream_feed_category_stats(spark, root, state)
    assert "2026-02-02" not in {r.dt for r in first.collect()}
    arrive(late, root)
    again = stream_feed_category_stats(spark, root, state)
    batch = feed_daily_category_stats(spark, root)
    assert same_multiset(spark_rows(again)[1], spark_rows(batch.select(*again.columns))[1])


def test_staging_follows_landing_order(spark, warehouse, tmp_path):
    root, late, raw = warehouse
    state = str(tmp_path / "state")
    stream_raw_to_staging(spark, root, state)
    arrive(late, root)
    got = {r.product_id: r for r in stream_raw_to_staging(spark, root, state).collect()
           if r.product_id is not None}
    # Day 2026-02-02 landed last (02-05), so it overrides later days landed earlier.
    assert got[1].rating_count == 11 and got[1].price == 12.0
    assert got[3].stg_updated_at.isoformat().startswith("2026-02-05T02:00")
    assert got[5].title == "Cup"            # never in the feed: unchanged


def test_price_events_across_restart_equal_one_pass(spark, warehouse, tmp_path):
    root, late, _ = warehouse
    state = str(tmp_path / "state")
    stream_price_change_events(spark, root, state)
    arrive(late, root)
    resumed = spark_rows(stream_price_change_events(spark, root, state))[1]
    once = spark_rows(stream_price_change_events(spark, root, str(tmp_path / "fresh")))[1]
    assert same_multiset(resumed, once)


def test_snapshot_stream_keeps_history_invariants(spark, warehouse, tmp_path):
    root, late, _ = warehouse
    state = str(tmp_path / "state")
    stream_snapshot_history(spark, root, state)
    arrive(late, root)
    rows = stream_snapshot_history(spark, root, state).collect()
    assert len({r.scd_id for r in rows}) == len(rows)
    by_key = {}
    for r in rows:
        by_key.setdefault(r.product_id, []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r.valid_from)
        assert sum(r.valid_to is None for r in versions) == 1
        assert all(a.valid_to == b.valid_from for a, b in zip(versions, versions[1:]))


def test_snapshot_stream_keeps_every_landing_of_a_batch(spark, warehouse, tmp_path):
    root, _, raw = warehouse
    row = raw.where("id IS NOT NULL").limit(1).withColumn("id", F.lit(77).cast(raw.schema["id"].dataType))
    for day, price in ((10, 5), (11, 6), (12, 5), (13, 5)):
        arrive(row.withColumn("price", F.lit(price).cast(raw.schema["price"].dataType))
               .withColumn("ingested_at", F.lit(f"2026-03-{day}T02:00:00+00:00"))
               .withColumn("dt", F.lit(f"2026-03-{day}")).coalesce(1), root)
    rows = stream_snapshot_history(spark, root, str(tmp_path / "state")).where("product_id = 77").orderBy("valid_from")
    assert [(r.valid_from.day, r.price, r.valid_to and r.valid_to.day) for r in rows.collect()] == [
        (10, 5, 11), (11, 6, 12), (12, 5, None)]


def test_stream_left_running_then_read_back(spark, warehouse, tmp_path):
    root, late, raw = warehouse
    state = str(tmp_path / "state")
    query = stream_feed_category_stats(spark, root, state, trigger_interval="1 second")
    try:
        arrive(late, root)
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    result = stream_feed_category_stats(spark, root, state)
    batch = feed_daily_category_stats(spark, root)
    assert same_multiset(spark_rows(result)[1], spark_rows(batch.select(*result.columns))[1])


def test_streams_with_nothing_arrived_keep_their_columns(spark, tmp_path):
    root = str(tmp_path / "empty")
    spark.createDataFrame([], "batch_id bigint, ds string, page int, fetched_at timestamp, "
                              "status int, body string").write.parquet(f"{root}/feed_batches.parquet")
    spark.createDataFrame([], raw_schema()).drop("badge") \
        .write.parquet(f"{root}/raw_products.parquet")
    landed = stream_land_feed_payloads(spark, root)
    assert landed.count() == 0 and landed.columns[-2:] == ["ingested_at", "dt"]
    stats = stream_feed_category_stats(spark, root)
    assert stats.count() == 0 and stats.columns[:2] == ["dt", "category"]
    events = stream_price_change_events(spark, root)
    assert events.count() == 0 and events.columns[-1] == "new_price"


def test_pages_landed_in_several_batches_keep_every_member(spark, tmp_path):
    """Made-up pages: a page fetched twice, and a member that only the second arrival has."""
    at = [datetime(2026, 4, 1, hour, tzinfo=timezone.utc) for hour in range(4)]
    pages = [(0, "2026-04-01", 1, at[0], 200, '[{"id": 1}]'), (1, "2026-04-02", 1, at[1], 200, '[{"id": 2, "colour": "red"}]'),
             (2, "2026-04-01", 1, at[2], 200, '[{"id": 3}]'), (3, "2026-04-01", 2, at[3], 200, '[{"id": 4, "badge": "new"}]')]
    expected = [(1, None, None, "2026-04-01"), (2, None, "red", "2026-04-02"), (4, "new", None, "2026-04-01")]
    for step in (1, 2, 4):
        root, state = f"{tmp_path}/{step}", f"{tmp_path}/{step}/state"
        for i in range(0, 4, step):
            spark.createDataFrame(pages[i:i + step], FEED_BATCHES_SCHEMA).coalesce(1).write.mode("append") \
                .parquet(f"{root}/feed_batches.parquet")
            landed = stream_land_feed_payloads(spark, root, state)
        assert [tuple(r) for r in landed.select("id", "badge", "colour", "dt").orderBy("id").collect()] == expected


@pytest.mark.parametrize("job", [stream_price_change_events, stream_snapshot_history, stream_feed_category_stats])
def test_a_landing_split_over_batches_gives_the_same_rows(spark, warehouse, tmp_path, job):
    """The last day arrives in two files: the second has another row of a product that the first has too."""
    root, _, raw = warehouse
    landing = [("2026-02-06T01:00:00.000000+00:00", "2026-02-06", i, p) for i, p in ((1, 9.0), (2, 5.5), (1, 12.0), (3, 1.0))]
    parts = [raw.limit(1).crossJoin(spark.createDataFrame(landing[i:i + 2], "_at string, _dt string, _id long, _p double"))
             .withColumns({"ingested_at": F.col("_at"), "dt": F.col("_dt"), "id": F.col("_id"), "price": F.col("_p")})
             .select(*raw.columns).coalesce(1) for i in (0, 2)]
    job(spark, root, str(tmp_path / "split"))
    for part in parts:
        arrive(part, root)
        split = job(spark, root, str(tmp_path / "split"))
    once = job(spark, root, str(tmp_path / "once"))
    assert same_multiset(spark_rows(split)[1], spark_rows(once)[1])
    if job is stream_price_change_events:
        assert [(r.old_price, r.new_price) for r in split.where("product_id = 1 AND dt = '2026-02-06'").collect()] == [(10.0, 12.0)]


def test_summary_follows_pages_however_they_arrive(spark, tmp_path):
    """Made-up pages: product 1 moves and comes back cheaper, product 2 empties its category, one body is cut off."""
    at = [datetime(2026, 4, 1, hour, 0, 0, 250_000, tzinfo=timezone.utc) for hour in range(5)]
    pages = [(0, "2026-04-01", 1, at[0], 200, '[{"id": 1, "price": 4, "category": "b", "rating": {"rate": 3, "count": 2}}]'),
             (1, "2026-04-01", 2, at[1], 200, '[{"id": 2, "price": 10.125, "category": "b"}, {"price": 9, "category": "b"}]'),
             (2, "2026-04-02", 1, at[3], 200, '[{"id": 1, "price": 2, "category": "b", "rating": {"rate": 4, "count": 3}}]'),
             (3, "2026-04-01", 1, at[2], 200, '[{"id": 1, "price": 99, "category": "c"}]'),
             (4, "2026-04-02", 2, at[4], 200, '[{"id": 3, "pri')]
    loaded = datetime(2026, 2, 14, tzinfo=timezone.utc)
    staging = [(1, "t", 1.0, "a", "d", 5.0, 1, loaded), (2, "t", 1.0, "gone", "d", 5.0, 1, loaded),
               (4, "t", 7.0, "a", "d", 5.0, 1, loaded), (None, "t", 8.0, "a", "d", 5.0, 1, loaded)]
    expected = [("a", 1, 7.0, 7.0, 7.0, 5.0, 1, 3), ("b", 2, 6.06, 2.0, 10.125, 4.0, 3, 3)]
    for step in (1, 2, 5):
        root = f"{tmp_path}/{step}"
        spark.createDataFrame(staging, STAGING_SCHEMA).write.parquet(f"{root}/catalog_current.parquet")
        for i in range(0, 5, step):
            spark.createDataFrame(pages[i:i + step], FEED_BATCHES_SCHEMA).coalesce(1).write.mode("append") \
                .parquet(f"{root}/feed_batches.parquet")
            summary = stream_feed_to_summary(spark, root, f"{root}/state")
        rows = summary.withColumn("computed_at", F.hour("computed_at")).orderBy("category").collect()
        assert [tuple(r) for r in rows] == expected
        assert summary.where("computed_at != date_trunc('second', computed_at)").count() == 0
