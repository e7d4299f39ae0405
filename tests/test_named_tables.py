"""Tables by name, with a leftover of a stopped run and a neighbour that has to survive."""

import pytest

from strata.catalog import STAGING_SCHEMA
from strata.plans import checks
from strata.sources.named import append_named, contents, drop_named, ensure_named_table
from tests.history_rows import january


@pytest.fixture()
def root(spark, tmp_path):
    rows = [(1, " Café ", 1.5, "a", None, None, None, january(1).replace(microsecond=7)), (None, None, None, None, "d", 1.0, 2, january(2))]
    spark.createDataFrame(rows + rows[1:], STAGING_SCHEMA).write.parquet(f"{tmp_path}/catalog_current.parquet")
    return str(tmp_path)


def test_round_trip_ignores_leftovers_and_keeps_neighbours(spark, root):
    one = spark.createDataFrame([(1, "hello")], "id int, msg string")
    for table in ("trip", "neighbour"):
        append_named(one, ensure_named_table(spark, "checks_test", table, one.schema))
    for _ in range(2):
        back = checks.named_table_round_trip(spark, root, "checks_test", "trip")
        assert contents(back) == contents(spark.read.parquet(f"{root}/catalog_current.parquet")) and back.count() == 3
    assert not spark.catalog.tableExists("checks_test.trip")
    assert [tuple(r) for r in spark.table("checks_test.neighbour").collect()] == [(1, "hello")]
    drop_named(spark, "checks_test.neighbour")


def test_other_rows_fail_the_check_and_leave_no_table(spark, root, monkeypatch):
    monkeypatch.setattr(checks, "append_named", lambda rows, name: append_named(rows.limit(2), name))
    with pytest.raises(checks.RoundTripError):
        checks.named_table_round_trip(spark, root, "checks_test", "trip")
    assert not spark.catalog.tableExists("checks_test.trip")
