"""Published statistics that late landings changed, on made-up feed days."""

from datetime import date

from strata.catalog import STAGING_SCHEMA
from strata.plans.restatements import restated_statistics
from strata.sources.raw import raw_schema
from tests.fixtures import ds, midnight


def raw_rows(spark, rows):
    return spark.createDataFrame([(p, "t", price, "d", category, None, None, f"{ds(landed)}T23:59:59+00:00", ds(day))
                                  for day, landed, p, price, category in rows], raw_schema())


def restated(spark, rows):
    staging = spark.createDataFrame([(1, "t", 1.0, "a", "d", 4.0, 1, midnight(1)), (1, "t", 3.0, "a", "d", 4.0, 1, midnight(1)),
                                     (2, "t", 8.0, "a", "d", None, 1, midnight(1)), (None, "t", 6.0, "x", "d", 4.0, 1, midnight(1))], STAGING_SCHEMA)
    return {tuple(r) for r in restated_statistics(staging, raw_rows(spark, rows)).collect()}


def test_a_late_day_changes_the_days_until_it_landed_or_was_replaced(spark):
    rows = [(2, 2, 2, 8.0, "a"), (3, 5, 1, 10.0, "b"), (3, 5, 2, 20.0, "a"), (4, 4, 2, 9.0, "a"), (5, 5, 2, 9.0, "a")]
    expected = {("a", date(2026, 1, 3), 3, 1, 4.0, 20.0, 4.0, None), ("b", date(2026, 1, 3), None, 1, None, 10.0, None, None),
                ("a", date(2026, 1, 4), 3, 1, 4.33, 9.0, 4.0, None), ("b", date(2026, 1, 4), None, 1, None, 10.0, None, None)}
    assert restated(spark, rows) == expected
    assert restated(spark, rows + rows) == expected


def test_days_landed_in_time_and_no_days_give_no_rows(spark):
    assert restated(spark, [(2, 2, 1, 5.0, "b"), (3, 3, 1, 6.0, None), (3, 3, 2, 7.0, "a")]) == set()
    assert restated(spark, []) == set()


def test_a_day_landed_again_later_restates_its_price(spark):
    assert restated(spark, [(2, 2, 2, 5.0, "b"), (2, 3, 2, 6.0, "b"), (3, 3, 1, 1.0, "a")]) == {
        ("b", date(2026, 1, 2), 1, 1, 5.0, 6.0, None, None)}
