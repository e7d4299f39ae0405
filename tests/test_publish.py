"""Jobs over many days and the publication of serving tables, on the made-up days of the replay tests."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from strata.catalog import DAILY_STATS_SCHEMA, FEED_BATCHES_SCHEMA
from strata.plans import publish
from strata.plans.steps import raw_day_to_staging, snapshot, summary, utc
from strata.sources.published import PublishedTables
from strata.sources.serving import JdbcTable
from tests.compare import same_multiset, spark_rows
from tests.history_rows import history
from tests.test_replay import day_by_day, inputs

OLD_STATS = [("bags", datetime(2026, 2, 1).date(), 99, 1.0, 1.0, 1.0, 1.0), ("gone", datetime(2026, 2, 1).date(), 1, 1.0, 1.0, 1.0, None),
             (None, datetime(2025, 12, 31).date(), 2, 1.0, 1.0, 1.0, None), (None, datetime(2025, 12, 31).date(), 2, 1.0, 1.0, 1.0, None)]
# One more feed day after the landed ones, with a body that doesn't parse and a day that lands nothing.
PAGES = [("2026-02-05", '[{"id": 2, "price": 7.5, "category": "jewelry", "badge": "new"}, {"id": 9, "price": "1.25", "category": "home"}]'),
         ("2026-02-05", "<html>"), ("2026-02-06", "[]")]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    raw, staging, versions = inputs(spark)
    pages = [(i, ds, i, datetime(2026, 2, 5, tzinfo=timezone.utc), 200, body) for i, (ds, body) in enumerate(PAGES)]
    for name, df in {"raw_products": raw, "catalog_current": staging, "product_history": versions,
                     "stored_daily_stats": spark.createDataFrame(OLD_STATS, DAILY_STATS_SCHEMA),
                     "feed_batches": spark.createDataFrame(pages, FEED_BATCHES_SCHEMA)}.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def daily(spark):
    return day_by_day(spark, *inputs(spark))


def files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_backfill_replaces_only_the_days_rows(spark, root, daily, tmp_path):
    first = publish.daily_refresh_backfill(spark, root, "2026-01-31", "2026-02-04", run_dir=f"{tmp_path}/one")
    kept = spark.createDataFrame(OLD_STATS[1:], DAILY_STATS_SCHEMA)
    assert same_multiset(spark_rows(first)[1], spark_rows(daily[2].unionByName(kept))[1])
    table = f"{tmp_path}/one/daily_stats"
    before = files(f"{table}/agg_date=2025-12-31")
    again = publish.daily_refresh_backfill(spark, root, "2026-02-01", "2026-02-04", stats_table=table, days_per_job=1)
    assert same_multiset(spark_rows(again)[1], spark_rows(daily[2].unionByName(kept))[1])
    assert files(f"{table}/agg_date=2025-12-31") == before != set()
    with pytest.raises(publish.MissingDayError):
        publish.daily_refresh_backfill(spark, root, "2026-02-05", "2026-02-09")


def test_pages_reach_the_serving_tables(spark, root, daily, tmp_path):
    staging, versions, _ = daily
    fed = spark.createDataFrame([(2, None, 7.5, "jewelry", None, None, None), (9, None, 1.25, "home", None, None, None)],
                                "id bigint, title string, price double, category string, description string, "
                                "rating struct<rate:double,count:bigint>, image string")
    fed = fed.withColumns({"ingested_at": F.lit("2026-02-05T01:00:00.000000+00:00"), "dt": F.lit("2026-02-05")})
    last = snapshot(versions, raw_day_to_staging(staging, fed, utc("2026-02-05", 2)), utc("2026-02-05", 3))
    expected = spark_rows(summary(last, utc("2026-02-05", 4)))[1]
    for _ in range(2):
        result = publish.feed_to_serving(spark, root, serving=f"{tmp_path}/serving")
        assert same_multiset(spark_rows(result)[1], expected)
    tables = PublishedTables(spark, f"{tmp_path}/serving")
    assert tables.names() == ["category_summary", "daily_stats", "product_history"]
    assert tables.read("product_history").count() == last.count()


def test_a_stop_before_the_switch_leaves_the_old_tables(spark, tmp_path, monkeypatch):
    tables = PublishedTables(spark, str(tmp_path))
    one, two = spark.range(50).repartition(4), spark.range(5)
    assert tables.publish({"a": (one, ["id"]), "b": (one, ["id"])}) == {"a": 50, "b": 50}
    ordered = [r.id for r in tables.read("a").withColumn("f", F.input_file_name()).orderBy("f", F.monotonically_increasing_id()).collect()]
    assert ordered == list(range(50))
    with pytest.raises(ValueError):
        tables.publish({"a": (two, ["id"]), "b": (two.select(F.col("id").cast("string")), ["id"])})
    with monkeypatch.context() as stopped:
        stopped.setattr("strata.sources.published.create_text", lambda *_: False)
        with pytest.raises(RuntimeError):
            tables.publish({"a": (two, ["id"])})
    assert tables.read("a").count() == 50
    tables.publish({"a": (two, ["id"])})
    assert (tables.read("a").count(), tables.read("b").count()) == (5, 50)


@pytest.fixture()
def serving_root(spark, tmp_path):
    """A copy taken on the 3rd: since then one version closed, one opened; one product is only in the copy."""
    history(spark, [(1, 1, 4, "a", None, 1), (1, 4, None, "a", 2.0, None), (2, 1, 2, "b", 1.0, 1)] * 2).write.parquet(
        f"{tmp_path}/product_history.parquet")
    copy = publish.serving_history(history(spark, [(1, 1, None, "a", None, 1), (2, 1, 2, "b", 1.0, 1), (3, 1, None, "a", 5.0, 3)] * 2))
    copy.write.parquet(f"{tmp_path}/serving_history.parquet")
    return str(tmp_path)


REFRESHED = [("1-1", 0.0, 1, 4), ("1-4", 2.0, 0, None), ("2-1", 1.0, 1, 2), ("3-1", 5.0, 3, None)]


def short(df):
    return sorted((r.scd_id, float(r.price), r.rating_count, r.valid_to and r.valid_to.day) for r in df.collect())


def test_changed_versions_refresh_the_serving_copy(spark, serving_root):
    for _ in range(2):
        copy = publish.serving_history_upsert(spark, serving_root, "2026-01-03", "2026-01-10", serving=f"{serving_root}/serving")
        assert short(copy) == REFRESHED
    found = publish.serving_category_summary(spark, serving_root, "2026-01-03", "2026-01-10", serving=f"{serving_root}/serving")
    assert [tuple(r)[:7] for r in found.collect()] == [("a", 2, 3.5, 2.0, 5.0, 4.0, 3)]


def test_a_database_copy_is_refreshed_whole_or_not_at_all(spark, serving_root):
    url, driver = "jdbc:derby:memory:upsert_test;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    table = JdbcTable(spark, url, "products", driver, "scd_id VARCHAR(32), price DECIMAL(6,2)")
    assert not table.exists()
    table.refresh(spark.read.parquet(f"{serving_root}/serving_history.parquet").dropDuplicates(["scd_id"]), ["product_id"])
    assert table.exists()
    changes = publish.serving_changes(spark, serving_root, "2026-01-03", "2026-01-10")
    for _ in range(2):
        table.upsert(changes, "scd_id")
        assert short(table.read()) == REFRESHED
    with pytest.raises(Exception):
        loading = JdbcTable(spark, url, "products_loading", driver)
        loading._run("DROP TABLE products_loading")
        JdbcTable(spark, url, "products", driver, "scd_id VARCHAR(32)").upsert(changes.withColumn("price", F.lit(1e9)), "scd_id")
    assert short(table.read()) == REFRESHED


def test_a_refused_truncate_fails_the_export(spark):
    url, driver = "jdbc:derby:memory:truncate_test;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    table = JdbcTable(spark, url, "t", driver)
    assert table.refresh(spark.range(3), ["id"]) == 3
    table._run("CREATE VIEW v AS SELECT * FROM t")
    with pytest.raises(Exception):
        JdbcTable(spark, url, "v", driver).refresh(spark.range(3), ["id"])
    assert table.read().count() == 3
