"""Small hand-built warehouse inputs shared by the tests (all rows made up)."""

from __future__ import annotations

from datetime import datetime, timezone

from strata.catalog import DAILY_STATS_SCHEMA, HISTORY_SCHEMA, STAGING_SCHEMA
from strata.sources.raw import raw_schema

# Three feed days of six products; each line notes what it exercises.
GOLDEN_FEED = [
    # day, id, title, price, category, description, rate, count
    (1, 1, "Canvas bag", 100.00, "bags", "v1", 4.0, 10),
    (1, 1, "Canvas bag", 100.00, "bags", "v1", 4.0, 10),      # duplicate
    (1, 2, "Steel ring", 10.00, "jewelry", "v1", 3.0, 20),
    (1, 3, "Gold ring", 10.25, "jewelry", "v1", 5.0, 30),     # leaves the feed; tie
    (1, 4, "USB drive", 50.00, "tech", "v1", None, None),     # missing rating
    (1, 5, "Monitor", 200.00, "tech", "v1", 2.0, 40),
    (2, 1, "Canvas bag", 1.23, "bags", "v1", 4.0, 10),        # price change
    (2, 2, "Steel ring", 10.00, "jewelry", "v2", 3.0, 20),    # untracked change
    (2, 4, "USB drive", 50.00, "tech", "v1", 4.5, 5),         # NULL to value
    (2, 5, "Monitor", 200.00, "office", "v1", 2.0, 40),       # category move
    (2, 6, "Desk", 300.00, "office", "v1", 3.5, 7),           # new key
    (3, 1, "Canvas bag", 100.00, "bags", "v1", 4.0, 10),      # back to the first price
    (3, 2, "Steel ring", 10.00, "jewelry", "v2", 3.0, 20),
    (3, 4, "USB drive", 50.00, "office", "v1", 4.5, 5),       # empties a category
    (3, 5, "Monitor", 200.00, "office", "v1", 2.0, 40),
    (3, 6, "Desk", 300.00, "office", "v1", 3.5, 7),
]


def ds(day: int) -> str:
    return f"2026-01-0{day}"


def midnight(day: int) -> datetime:
    return datetime(2026, 1, day, tzinfo=timezone.utc)


def golden_raw(spark):
    rows = []
    for day, pid, title, price, cat, desc, rate, count in GOLDEN_FEED:
        rating = None if rate is None and count is None else (rate, count)
        rows.append((pid, title, price, desc, cat, None, rating,
                     f"{ds(day)}T00:00:00.000000+00:00", ds(day)))
    return spark.createDataFrame(rows, raw_schema())


def empty_staging(spark):
    return spark.createDataFrame([], STAGING_SCHEMA)


def empty_history(spark):
    return spark.createDataFrame([], HISTORY_SCHEMA)


def empty_daily_stats(spark):
    return spark.createDataFrame([], DAILY_STATS_SCHEMA)
