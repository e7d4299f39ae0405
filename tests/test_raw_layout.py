"""Members, day folders and table replacement that a flat, fixed raw layer doesn't show."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.catalog import FEED_BATCHES_SCHEMA
from strata.plans.ingest import land_feed_payloads, read_raw_day
from strata.sources.feed import parse_feed_payloads
from strata.sources.sinks import replace_table
from strata.sources.tables import scan_table


def page(spark, *bodies):
    at = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, "2026-04-01", i, at, 200, body) for i, body in enumerate(bodies)], FEED_BATCHES_SCHEMA)


def test_new_members_are_landed_and_read(spark, tmp_path):
    page(spark, '[{"id": 1, "colour": "red"}]').write.parquet(f"{tmp_path}/feed_batches.parquet")
    landed = land_feed_payloads(spark, str(tmp_path), raw_root=f"{tmp_path}/raw_products.parquet")
    assert [(r.id, r.badge, r.colour) for r in landed.collect()] == [(1, None, "red")]
    raw = read_raw_day(spark, str(tmp_path), ds="2026-04-01")  # stored as dt=<day> folders
    assert [(r.id, r.colour, r.dt) for r in raw.collect()] == [(1, "red", "2026-04-01")]
    assert dict(scan_table(spark, str(tmp_path), "raw_products").dtypes)["dt"] == "string"


@pytest.mark.parametrize("body", ['[{"id": 1}] trailing', '[{"id": 4}, null]', '{"id": 1}', '[{"id": 1}'])
def test_other_bodies_give_no_rows(spark, body):
    assert parse_feed_payloads(page(spark, body)).count() == 0


def test_only_numbers_are_numbers(spark):
    rows = parse_feed_payloads(page(spark, '[{"id": 1, "price": "NaN"}, {"id": "2", "price": "1d"}, {"id": 3, "price": "1.5"}]'))
    assert sorted((r.id, r.price) for r in rows.select("id", F.coalesce("price", F.lit(-1.0)).alias("price")).collect()) == \
        [(1, -1.0), (2, -1.0), (3, 1.5)]


def test_replacing_a_table_from_one_with_a_longer_name(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/t_old")
    assert replace_table(spark.read.parquet(f"{tmp_path}/t_old"), f"{tmp_path}/t") == 3
    with pytest.raises(ValueError):
        replace_table(spark.read.parquet(f"{tmp_path}/t"), f"{tmp_path}/t")
