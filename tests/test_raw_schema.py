"""A raw layer whose later days have members that earlier ones lack (all pages made up)."""

import datetime as dt

from pyspark.sql import functions as F

from strata.catalog import FEED_BATCHES_SCHEMA
from strata.plans.ingest import extend_raw_layer, land_feed_payloads, read_raw_day
from strata.sources.layer import member_name, with_members
from strata.sources.raw import raw_schema
from strata.sources.tables import scan_table

AT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def warehouse(spark, root, pages):
    rows = [(i, ds, i, AT, 200, body) for i, (ds, body) in enumerate(pages)]
    spark.createDataFrame(rows, FEED_BATCHES_SCHEMA).write.mode("overwrite").parquet(f"{root}/feed_batches.parquet")


def test_a_later_day_brings_a_new_member(spark, tmp_path):
    raw = f"{tmp_path}/raw_products.parquet"
    warehouse(spark, tmp_path, [("2026-04-01", '[{"id": 1}]'), ("2026-04-02", '[{"id": 2, "colour": "red", "size": {"w": 1}}]')])
    land_feed_payloads(spark, str(tmp_path), ds="2026-04-02", raw_root=raw)
    land_feed_payloads(spark, str(tmp_path), ds="2026-04-01", raw_root=raw)
    rows = scan_table(spark, str(tmp_path), "raw_products").select("id", "colour", "size", "badge", "dt").orderBy("id")
    assert [tuple(r) for r in rows.collect()] == [(1, None, None, None, "2026-04-01"), (2, "red", '{"w":1}', None, "2026-04-02")]
    one = read_raw_day(spark, str(tmp_path), ds="2026-04-01")
    assert [(r.id, r.colour) for r in one.collect()] == [(1, None)]


def test_members_whose_names_clash_get_columns_of_their_own(spark, tmp_path):
    warehouse(spark, tmp_path, [("2026-04-01", '[{"id": 1, "title": "a", "Title": "b", "dt": "c", "ingested_at": 5, "": "d", "x`y": 6}]')])
    row = land_feed_payloads(spark, str(tmp_path), ds="2026-04-01").collect()[0]
    schema = with_members(raw_schema(), ["Title", "dt", "ingested_at", "", "x`y"])
    held = {member_name(f): row[f.name] for f in schema.fields if f.metadata}
    assert held == {"Title": "b", "dt": "c", "ingested_at": "5", "": "d", "x`y": "6"}
    assert (row.title, row.dt) == ("a", "2026-04-01")


def test_a_column_keeps_its_member_whichever_comes_later():
    first = with_members(raw_schema(), ["colour"])
    both = with_members(first, ["Colour", "colour"])
    assert both.fields[:-1] == first.fields and member_name(both.fields[-1]) == "Colour"
    assert with_members(both, ["Colour", "colour"]) == both


def test_feed_days_land_beside_stored_days_and_rerun_changes_nothing(spark, tmp_path):
    stored = [(9, " Mug ", 1.5, None, "home", None, None, "2026-03-31T01:00:00.000000+00:00", "2026-03-31")] * 2
    spark.createDataFrame(stored, raw_schema()).write.parquet(f"{tmp_path}/raw_products.parquet")
    warehouse(spark, tmp_path, [("2026-04-01", '[{"id": 1, "badge": "new"}]'), ("2026-04-02", "[]"), ("2026-04-03", "<html>")])
    layer = f"{tmp_path}/layer"
    for _ in range(2):
        rows = extend_raw_layer(spark, str(tmp_path), layer)
        assert sorted((r.dt, r.id, r.title, r.badge) for r in rows.collect()) == [
            ("2026-03-31", 9, " Mug ", None), ("2026-03-31", 9, " Mug ", None), ("2026-04-01", 1, None, "new")]
    # A day that had rows and has none any more becomes empty; the others stay.
    warehouse(spark, tmp_path, [("2026-04-01", "[]")])
    assert extend_raw_layer(spark, str(tmp_path), layer).where(F.col("dt") != "2026-03-31").count() == 0
