"""History reports give one row per product when versions overlap because an end was lost."""

from strata.plans import history
from strata.plans.steps import utc

COLUMNS = ("product_id long, title string, price double, category string, description string, rating_rate double, "
           "rating_count int, stg_updated_at timestamp")


def test_the_version_that_started_last_counts(spark, tmp_path):
    def version(product, price, start, end=None):
        at = utc(start, 3)
        return (product, "Bag", price, "bags", "d", 4.0, 1, at, f"{product}-{start}", at, at, end and utc(end, 3))

    # Made-up versions: product 1 lost the end of its first one, and its second is stored twice.
    rows = [version(1, 9.0, "2026-01-02"), version(1, 8.0, "2026-01-04"), version(1, 8.0, "2026-01-04"),
            version(2, 5.0, "2026-01-02", "2026-01-03"), version(2, 6.0, "2026-01-03")]
    spark.createDataFrame(rows, COLUMNS + ", scd_id string, updated_at timestamp, valid_from timestamp, "
                          "valid_to timestamp").write.parquet(f"{tmp_path}/product_history.parquet")
    staging = [(i, "Bag", price, "bags", "d", 4.0, 1, utc("2026-01-05")) for i, price in ((1, 8.0), (2, 7.0), (3, 1.0))]
    spark.createDataFrame(staging, COLUMNS).write.parquet(f"{tmp_path}/catalog_current.parquet")
    root = str(tmp_path)

    labels = {(r.product_id, r.change, *r.changed_columns) for r in history.scd2_change_set(spark, root).collect()}
    assert labels == {(1, "unchanged"), (2, "changed", "price"), (3, "new")}
    issues = [(r.product_id, r.issue) for r in history.staging_history_reconciliation(spark, root).collect()]
    assert sorted(issues) == [(2, "tracked_mismatch"), (3, "missing_in_history")]
    valid = history.catalog_as_of(spark, root, "2026-01-05 00:00:00").collect()
    assert sorted((r.product_id, r.price) for r in valid) == [(1, 8.0), (2, 6.0)]
    daily = history.price_history_daily(spark, root, "2026-01-02", "2026-01-04").collect()
    assert sorted((r.product_id, r.day.day, r.price) for r in daily) == [
        (1, 2, 9.0), (1, 3, 9.0), (1, 4, 8.0), (2, 2, 5.0), (2, 3, 6.0), (2, 4, 6.0)]
