"""Parsing fetched feed pages, including dirty bodies (all made up for the test)."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from strata import ensure_utc
from strata.catalog import FEED_EXTRA_MEMBERS
from strata.plans.ingest import payload_rows
from strata.sources import feed
from strata.sources.raw import extra_fields, raw_schema, read_raw_layer
from strata.sources.sinks import write_raw_partition

T0 = datetime(2026, 4, 1, 0, 30, tzinfo=timezone.utc)

GOOD = ('[{"id": 7, "title": "Caf\\u00e9 \\u624b\\u4f5c\\u308a", "price": 28.19, "description": "d",'
        ' "category": "home", "image": "i", "rating": {"rate": 3.3, "count": 627}, "badge": "new"},'
        ' {"id": "8", "price": "14.01", "rating": null},'
        ' {"id": 9, "price": true, "rating": "x"},'
        ' {"id": 10, "rating": {"rate": null, "count": "5"}}]')

PAGES = [
    (1, "2026-04-01", 1, T0, 200, GOOD),
    (2, "2026-04-01", 2, T0, 200, '{"error": "rate limited"}'),
    (3, "2026-04-01", 3, T0, 200, '[{"id": 1, "title": "trunc'),
    (4, "2026-04-01", 4, T0, 200, '[{"id": 1}, 3]'),
    (5, "2026-04-01", 5, T0, 503, '[{"id": 99}]'),
    (6, "2026-04-01", 6, T0, 200, ''),
    (7, "2026-04-01", 7, T0, 200, None),
]
BADGE = extra_fields(raw_schema(FEED_EXTRA_MEMBERS))
SCHEMA = "batch_id bigint, ds string, page int, fetched_at timestamp, status int, body string"


def test_parse_reads_numbers_sent_as_text_and_nulls_mismatches(spark):
    batches = spark.createDataFrame(PAGES, SCHEMA)
    rows = {r.id: r for r in feed.parse_feed_payloads(batches).collect()}
    assert set(rows) == {7, 8, 9, 10}
    assert rows[7].title == "Café 手作り" and rows[7].price == 28.19
    assert rows[7].rating.rate == 3.3 and rows[7].rating["count"] == 627
    assert rows[8].price == 14.01 and rows[8].rating is None
    assert rows[9].price is None and rows[9].rating is None
    assert rows[10].rating.rate is None and rows[10].rating["count"] == 5


def test_unparseable_bodies_are_quarantined(spark):
    batches = spark.createDataFrame(PAGES, SCHEMA)
    bad = {r.batch_id for r in feed.unparseable_pages(batches).collect()}
    assert bad == {2, 3, 4, 6, 7}


def test_landing_keeps_extra_members_and_latest_fetch(spark, tmp_path):
    later = datetime(2026, 4, 1, 1, 0, tzinfo=timezone.utc)
    pages = PAGES + [(8, "2026-04-01", 1, later, 200, '[{"id": 70, "price": 1.0}]')]
    batches = spark.createDataFrame(pages, SCHEMA)
    rows = payload_rows(batches, BADGE, datetime(2026, 4, 1, 1, tzinfo=timezone.utc))
    got = rows.collect()
    assert [r.id for r in got] == [70]
    assert got[0].ingested_at == "2026-04-01T01:00:00.000000+00:00"
    assert "badge" in rows.columns


def test_relanding_replaces_only_that_day_and_empty_day_empties_it(spark, tmp_path):
    root = str(tmp_path / "raw")
    batches = spark.createDataFrame(PAGES, SCHEMA)
    at = datetime(2026, 4, 1, 1, tzinfo=timezone.utc)
    day1 = payload_rows(batches, BADGE, at)
    write_raw_partition(day1, root, "2026-04-01")
    write_raw_partition(day1.withColumn("dt", F.lit("2026-04-02")), root, "2026-04-02")
    write_raw_partition(day1.limit(0), root, "2026-04-02")
    layer = read_raw_layer(spark, root)
    counts = {r.dt: r["count"] for r in layer.groupBy("dt").count().collect()}
    assert counts == {"2026-04-01": 4}


def test_extra_members_are_discovered(spark):
    batches = spark.createDataFrame(PAGES, SCHEMA)
    assert feed.extra_members(feed.with_parsed_body(batches)) == ["badge"]


MISMATCHES = ('[{"id": 1, "title": 5, "category": true, "description": {"a": 1}, "image": ["x"], "price": "n/a"},'
              ' {"id": 2.0, "title": "5", "price": "2.50", "rating": "{}"}, {"id": true, "title": null, "price": {"v": 1}},'
              ' {"id": 4, "id": 5, "rating": {"rate": "3.5", "count": "many"}}]')


def test_only_texts_are_texts_and_repeated_members_keep_the_last(spark):
    batches = spark.createDataFrame([(1, "2026-04-01", 1, T0, 200, MISMATCHES)], SCHEMA)
    ensure_utc(spark)
    rows = feed.parse_feed_payloads(batches).select("id", "title", "price", "description", "category", "image", "rating")
    assert [tuple(r) for r in rows.collect()] == [
        (1, None, None, None, None, None, None), (2, "5", 2.5, None, None, None, None),
        (None, None, None, None, None, None, None), (5, None, None, None, None, None, (3.5, None))]


@pytest.mark.parametrize("body", ['[{"id": 1}] [{"id": 2}]', '[{"id": 1}], [{"id": 2}]', '[[{"id": 1}]]', ' ', '[{"id": 01}]'])
def test_a_body_is_one_array_of_objects(spark, body):
    batches = spark.createDataFrame([(1, "2026-04-01", 1, T0, 200, body)], SCHEMA)
    assert feed.parse_feed_payloads(batches).count() == 0
    assert feed.unparseable_pages(batches).count() == 1
