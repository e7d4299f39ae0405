"""Each job with reference SQL returns what its SQL states, at sf0.01."""

import pytest

from strata.plans import find_job
from strata.plans.reference import reference_names, reference_sql
from tests.compare import diff, duckdb_rows, same_multiset, spark_rows


@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, data_root, name):
    folder = f"{data_root}/sf0.01"
    s_cols, s_rows = spark_rows(find_job(name)(spark, folder))
    d_cols, d_rows = duckdb_rows(folder, reference_sql(name))
    assert s_cols == d_cols
    assert len(s_rows) == len(d_rows), diff(s_rows, d_rows)
    assert same_multiset(s_rows, d_rows), diff(s_rows, d_rows)


ZONE_SENSITIVE = ["scd_id_audit", "history_integrity_check", "late_landed_days",
                  "backfill_daily_stats_from_history", "price_history_daily",
                  "stream_landing_volume", "stream_payload_error_counts",
                  "stream_land_feed_payloads", "catalog_as_of", "daily_refresh"]
