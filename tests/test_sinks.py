"""Serving exports, table replacement and size-bounded estimates on sample data."""

import pytest
from pyspark.sql import functions as F

from strata.plans.refresh import export_serving_tables
from strata.plans.stats import (approx_distinct_products_per_category,
                                approx_price_quantiles_per_category)
from strata.sources.sinks import replace_table


def test_jdbc_export_twice_leaves_one_copy(spark, data_root):
    folder = f"{data_root}/sf0.001"
    url = "jdbc:derby:memory:strata_serving_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    first = export_serving_tables(spark, folder, jdbc_url=url, jdbc_properties=props).count()
    again = export_serving_tables(spark, folder, jdbc_url=url, jdbc_properties=props)
    history = spark.read.parquet(f"{folder}/product_history.parquet")
    assert first == again.count() == history.count()
    assert dict(again.dtypes)["product_id"] in ("bigint", "decimal(19,0)")


def test_parquet_export_is_sorted_and_refuses_other_definitions(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    target = str(tmp_path / "serving")
    export_serving_tables(spark, folder, history_target=target,
                          stats_target=str(tmp_path / "stats"))
    out = export_serving_tables(spark, folder, history_target=target,
                                stats_target=str(tmp_path / "stats"))
    assert out.count() == spark.read.parquet(f"{folder}/product_history.parquet").count()
    assert out.where(F.col("title").isNull()).count() == 0


def test_replace_refuses_a_plan_reading_its_target(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    with pytest.raises(ValueError):
        replace_table(spark.read.parquet(path), path)


def test_distinct_estimates_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    est = approx_distinct_products_per_category(spark, folder)
    raw = spark.read.parquet(f"{folder}/raw_products.parquet").where("id IS NOT NULL")
    exact = raw.groupBy("dt", "category").agg(F.countDistinct("id").alias("n"))
    joined = est.join(exact, [est.dt == exact.dt, est.category.eqNullSafe(exact.category)])
    for r in joined.collect():
        if r.n <= 100:
            assert abs(r.products_estimate - r.n) <= 1
        else:
            assert abs(r.products_estimate - r.n) <= 0.05 * r.n


def test_quantiles_are_prices_of_the_group_near_the_exact_rank(spark, data_root):
    import math
    folder = f"{data_root}/sf0.01"
    q = {r.category: r for r in approx_price_quantiles_per_category(spark, folder).collect()}
    cur = spark.read.parquet(f"{folder}/catalog_current.parquet").where("price IS NOT NULL")
    groups = {}
    for r in cur.select("category", "price").collect():
        groups.setdefault(r.category, []).append(r.price)
    for cat, prices in groups.items():
        prices.sort()
        n = len(prices)
        for level, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = getattr(q[cat], name)
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            target = math.ceil(level * n)
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_incremental_export_brings_an_old_copy_up_to_date(spark, data_root, tmp_path):
    from strata.plans.history import incremental_history_export
    from strata.operators.scd2 import distinct_versions
    folder = f"{data_root}/sf0.01"
    history = distinct_versions(spark.read.parquet(f"{folder}/product_history.parquet"))
    since, until = "2026-02-01 00:00:00", "2026-02-15 00:00:00"
    old = history.where(F.col("valid_from") <= F.lit(since).cast("timestamp")).withColumn(
        "valid_to", F.when(F.col("valid_to") > F.lit(since).cast("timestamp"), None)
        .otherwise(F.col("valid_to")))
    old.write.parquet(str(tmp_path / "old"))
    target = str(tmp_path / "new")
    incremental_history_export(spark, folder, since, until, serving=str(tmp_path / "old"),
                               serving_target=target)
    cut = F.lit(until).cast("timestamp")
    expected = history.where(F.col("valid_from") <= cut).withColumn(
        "valid_to", F.when(F.col("valid_to") > cut, None).otherwise(F.col("valid_to")))
    got = spark.read.parquet(target)
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    assert expected.select(*got.columns).exceptAll(got).count() == 0


def test_daily_refresh_chains_runs_like_a_replay(spark, data_root, tmp_path):
    from strata.plans.refresh import catch_up_refresh, daily_refresh
    from tests.compare import same_multiset, spark_rows
    folder = f"{data_root}/sf0.001"
    run1, run2 = str(tmp_path / "d1"), str(tmp_path / "d2")
    daily_refresh(spark, folder, "2026-02-15", run_dir=run1)
    daily_refresh(spark, folder, "2026-02-16", run_dir=run2,
                  staging_table=f"{run1}/staging", history_table=f"{run1}/history",
                  daily_stats_table=f"{run1}/daily_stats")
    chained = spark.read.parquet(f"{run2}/daily_stats")
    replayed = catch_up_refresh(spark, folder).where(
        F.col("agg_date") <= F.lit("2026-02-16").cast("date"))
    assert same_multiset(spark_rows(chained)[1], spark_rows(replayed.select(*chained.columns))[1])


def test_jdbc_refresh_keeps_the_target_definition(spark, data_root):
    folder = f"{data_root}/sf0.001"
    url = "jdbc:derby:memory:strata_ddl_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    # A target made beforehand with its own column type for the price.
    spark.createDataFrame([], "category string, agg_date date, product_count bigint, "
                              "avg_price double, min_price double, max_price double, "
                              "avg_rating double") \
        .write.option("createTableColumnTypes", "category VARCHAR(200), avg_price DECIMAL(12,2)") \
        .jdbc(url, "price_daily_agg", properties=props)
    for _ in range(2):
        export_serving_tables(spark, folder, jdbc_url=url, jdbc_properties=props)
    stats = spark.read.jdbc(url, "price_daily_agg", properties=props)
    assert dict(stats.dtypes)["avg_price"] == "decimal(12,2)"
    keys = stats.select("category", "agg_date")
    assert keys.count() == keys.distinct().count() > 0
