"""Results do not depend on how many shuffle partitions a session uses."""

import pytest

from strata.plans.feed_reports import daily_feed_diff
from strata.plans.history import snapshot_product_history
from strata.plans.stats import feed_daily_category_stats
from tests.compare import same_multiset, spark_rows


@pytest.mark.parametrize("job", [feed_daily_category_stats, daily_feed_diff,
                                 snapshot_product_history])
def test_same_result_for_any_partition_count(spark, data_root, job):
    folder = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(spark_rows(job(spark, folder))[1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert same_multiset(results[0], results[1])
