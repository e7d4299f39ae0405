"""Rewriting histories and names; all products are made up and expected rows are written by hand."""

import pytest

from strata.plans.edits import (close_delisted_versions, merged_versions, restate_tracked_columns, roll_back_history,
                                with_one_spelling)
from tests.history_rows import history, spans


def folder(spark, tmp_path, versions, listed=()):
    """A warehouse with a history and raw days given as (day of March, product id)."""
    history(spark, versions).write.parquet(f"{tmp_path}/product_history.parquet")
    spark.createDataFrame([(i, f"2026-03-{d:02}") for d, i in listed], "id bigint, dt string").write.parquet(
        f"{tmp_path}/raw_products.parquet")
    return str(tmp_path)


def test_versions_that_differ_elsewhere_only_become_one(spark, tmp_path):
    root = folder(spark, tmp_path, [(1, 1, 2, "a", 5.0, 1), (1, 2, 3, "a", 5.0, 2), (1, 2, 3, "a", 5.0, 2), (1, 3, 4, "a", 6.0, 2),
                                    (1, 4, None, "a", 5.0, 2), (2, 1, 2, None, None, 1), (2, 3, None, None, None, 9)])
    once = restate_tracked_columns(spark, root)
    assert spans(once) == [(1, 1, 3, 5.0, 1), (1, 3, 4, 6.0, 2), (1, 4, None, 5.0, 2), (2, 1, None, None, 1)]
    assert spans(merged_versions(once, "product_id", ["title", "price", "category"])) == spans(once)
    assert len(spans(restate_tracked_columns(spark, root, "price, rating_count"))) == 6


def test_products_that_left_the_feed_are_closed(spark, tmp_path):
    root = folder(spark, tmp_path, [(1, 1, None, "a", 1.0, 1), (2, 1, 2, "a", 1.0, 1), (2, 2, None, "a", 2.0, 1), (2, 2, None, "a", 2.0, 1)],
                  [(3, 2), (4, 1), (5, 1), (5, None)])
    assert spans(close_delisted_versions(spark, root, "2026-01-09", n=2)) == [
        (1, 1, None, 1.0, 1), (2, 1, 2, 1.0, 1), (2, 2, 9, 2.0, 1)]
    assert len([s for s in spans(close_delisted_versions(spark, root, "2026-01-09", n=3)) if s[2] is None]) == 2
    assert len([s for s in spans(close_delisted_versions(spark, root, "2026-01-09", n=4)) if s[2] is None]) == 2
    with pytest.raises(Exception, match="not after"):
        close_delisted_versions(spark, root, "2026-01-02", n=2)


def test_rolling_back_reopens_versions(spark, tmp_path):
    root = folder(spark, tmp_path, [(1, 1, 3, "a", 1.0, 1), (1, 3, 5, "a", 2.0, 1), (1, 5, None, "a", 3.0, 1), (2, 4, None, "b", 1.0, 1)])
    assert spans(roll_back_history(spark, root, "2026-01-03")) == [(1, 1, 3, 1.0, 1), (1, 3, None, 2.0, 1)]


def test_the_most_frequent_spelling_stays(spark):
    names = ["Toys", "toys ", "toys ", " TOYS", "home  & garden", "Home & Garden", None, None, " solo "]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, name string")
    assert [r.name for r in with_one_spelling(rows, "name").orderBy("i").collect()] == \
        ["toys "] * 4 + ["Home & Garden"] * 2 + [None, None, " solo "]
