"""strata: a layered product-catalogue warehouse on Spark.

JSON feed pages are landed as a date-partitioned raw layer, cast and
deduplicated into a current-state staging table, tracked as type-2
(SCD2) version history, and summarised into daily and per-category
statistics.  Every operator is a function from DataFrames to DataFrames
built on Spark's DataFrame API; the composed jobs in ``strata.plans``
read a warehouse folder and return the result of one named job.
"""

from strata.session import build_session, ensure_utc, work_root

__all__ = ["build_session", "ensure_utc", "work_root"]
