"""Operators on small built rows: flattening, storage round trips, the
manual price correction walkthrough and history invariants."""

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from strata.catalog import STAGING_COLUMNS, STAGING_SCHEMA, TRACKED
from strata.operators.merge import update_where
from strata.operators.projection import flatten_structs, staging_view
from strata.operators.scd2 import scd2_apply, version_history
from strata.plans.steps import snapshot
from strata.sources.feed import read_json_feed
from strata.sources.sinks import append_rows, ensure_table
from tests.fixtures import empty_history


def test_flatten_structs_names_nested_fields_with_dots(spark):
    df = spark.createDataFrame([(1, (4.5, 7), [1, 2])],
                               "id int, rating struct<rate:double,count:int>, tags array<int>")
    flat = flatten_structs(df)
    assert flat.columns == ["id", "rating.rate", "rating.count", "tags"]
    assert tuple(flat.first()) == (1, 4.5, 7, [1, 2])


def test_json_payload_files_and_malformed_ones(spark, tmp_path):
    # Made-up payloads: one good file and one truncated file.
    good = tmp_path / "good.json"
    good.write_text('[{"id": 1, "title": "A", "price": "2.50", "rating": {"rate": 4, "count": 3},'
                    ' "badge": "new"}, {"id": 2}]')
    rows = read_json_feed(spark, [str(good)], extra_members=["badge"]).collect()
    assert sorted(r.id for r in rows) == [1, 2]
    assert [r.price for r in rows if r.id == 1] == [2.5]
    bad = tmp_path / "bad.json"
    bad.write_text('[{"id": 1, "ti')
    with pytest.raises(Exception, match="malformed feed payload"):
        read_json_feed(spark, [str(good), str(bad)]).collect()
    assert read_json_feed(spark, [str(bad)], fail_fast=False).count() == 0


def test_create_insert_read_round_trip(spark, tmp_path):
    path = str(tmp_path / "smoke")
    empty = ensure_table(spark, path, "id int, msg string")
    assert empty.count() == 0
    append_rows(spark.createDataFrame([(1, "hello")], "id int, msg string"), path)
    back = spark.read.parquet(path).collect()
    assert [(r.id, r.msg) for r in back] == [(1, "hello")]


def test_manual_price_change_makes_two_versions(spark):
    # Made-up staging: one product snapshotted, repriced by hand, snapshotted again.
    t0 = datetime(2026, 1, 1, 3, tzinfo=timezone.utc)
    staging = spark.createDataFrame(
        [(1, "Bag", 100.0, "bags", "d", 4.0, 10, t0)], STAGING_SCHEMA)
    history = snapshot(empty_history(spark), staging, t0).checkpoint()
    fixed = update_where(staging, F.col("product_id") == 1, {"price": F.lit(1.23)})
    assert fixed.first().stg_updated_at == staging.first().stg_updated_at
    history = snapshot(history, fixed, t0 + timedelta(days=1))
    versions = version_history(history, "product_id", 1,
                               ["product_id", "version", "price", "valid_from", "valid_to"])
    got = [(r.version, r.price, r.valid_to is None) for r in versions.collect()]
    assert got == [(1, 100.0, False), (2, 1.23, True)]


def test_staging_view_is_registered_for_sql(spark):
    df = spark.createDataFrame([], STAGING_SCHEMA)
    staging_view(df, STAGING_COLUMNS, "stg_products")
    assert spark.sql("SELECT count(*) FROM stg_products").first()[0] == 0


# History invariants under random snapshot sequences (values are made up).
values = st.sampled_from([None, 1.0, 2.0])
day_states = st.dictionaries(st.integers(1, 4), st.tuples(values, st.sampled_from(["a", "b"])),
                             max_size=4)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(day_states, min_size=1, max_size=4))
def test_history_invariants(spark, days):
    history = empty_history(spark)
    start = datetime(2026, 1, 1, 3, tzinfo=timezone.utc)
    for i, products in enumerate(days):
        at = start + timedelta(days=i)
        rows = [(k, "t", p, c, "d", None, None, at) for k, (p, c) in products.items()]
        staging = spark.createDataFrame(rows, STAGING_SCHEMA)
        before = history.where("valid_to IS NOT NULL").collect()
        history = scd2_apply(history, staging, "product_id", TRACKED, at).checkpoint()
        after = history.collect()
        # closed rows never change
        assert set(before) <= set(after)
        # reapplying the same snapshot adds no version
        assert scd2_apply(history, staging, "product_id", TRACKED, at).count() == len(after)
    rows = history.collect()
    assert len({r.scd_id for r in rows}) == len(rows)
    by_key = {}
    for r in rows:
        by_key.setdefault(r.product_id, []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r.valid_from)
        assert sum(r.valid_to is None for r in versions) == 1
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from
