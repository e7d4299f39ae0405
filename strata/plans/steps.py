"""The catalogue's daily steps as DataFrame transformations.

Each step takes and returns DataFrames and never touches storage; the jobs
in :mod:`strata.plans.jobs` read tables, call these and write results.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, functions as F

from strata.catalog import KEY, STAGING_COLUMNS, TRACKED
from strata.functions import parse_instant
from strata.operators.aggregates import category_summary, daily_category_stats
from strata.operators.dedupe import dedupe_by_key
from strata.operators.merge import upsert
from strata.operators.projection import cast_and_rename, stamp_batch
from strata.operators.scd2 import distinct_versions, scd2_apply

# Raw feed column -> staging column, with the staging type.
RAW_TO_STAGING = [
    ("id", "product_id", "int"),
    ("title", "title", "string"),
    ("price", "price", "double"),
    ("category", "category", "string"),
    ("description", "description", "string"),
    ("rating.rate", "rating_rate", "double"),
    ("rating.count", "rating_count", "int"),
]


def utc(day: str | date, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    """``day`` at the given UTC time of day."""
    d = day if isinstance(day, date) else date.fromisoformat(str(day))
    return datetime(d.year, d.month, d.day, hour, minute, second, tzinfo=timezone.utc)


def cast_raw(raw: DataFrame) -> DataFrame:
    """Raw rows in staging names and types, with ``ingested_at`` and ``dt``.

    No cleaning: ids and rating counts outside the 32-bit range become
    NULL, text is kept as sent, negative prices stay.
    """
    return cast_and_rename(raw, RAW_TO_STAGING, carry=["ingested_at", "dt"])


def survivor_order() -> list[Column | str]:
    """Which of a product's rows in one day wins: latest landing, then
    highest price, greatest title, greatest description (NULL lowest; text
    by code point), then the remaining columns so reruns always agree."""
    return [parse_instant(F.col("ingested_at")), "ingested_at", "price", "title",
            "description", "category", "rating_rate", "rating_count"]


def day_survivors(cast_rows: DataFrame) -> DataFrame:
    """One cast row per (dt, product_id); NULL ids are left out."""
    rows = cast_rows.where(F.col(KEY).isNotNull())
    return dedupe_by_key(rows, ["dt", KEY], survivor_order())


def upsert_day(staging: DataFrame, survivors: DataFrame, at) -> DataFrame:
    """Staging after one day: survivors replace or join, stamped with ``at``."""
    stamped = stamp_batch(survivors.select(*STAGING_COLUMNS[:-1]), "stg_updated_at", at)
    current = staging.select(F.col(KEY).cast("int").alias(KEY), *STAGING_COLUMNS[1:])
    return upsert(current, stamped, [KEY])


def raw_day_to_staging(staging: DataFrame, day_raw: DataFrame, at) -> DataFrame:
    """Cast, deduplicate and upsert one landed day into staging."""
    return upsert_day(staging, day_survivors(cast_raw(day_raw)), at)


# Which staging row a snapshot reads when staging repeats a product id:
# latest load, then highest price, greatest title, description, category,
# rating rate and rating count (NULL lowest).
SOURCE_ORDER = ["stg_updated_at", "price", "title", "description", "category", "rating_rate",
                "rating_count"]


def snapshot_source(staging: DataFrame) -> DataFrame:
    """Staging rows a history snapshot reads: one per non-NULL product id.

    Grouping by the product id partitions the rows by it, so the
    snapshot's join on the id reuses this shuffle.
    """
    rows = staging.where(F.col(KEY).isNotNull())
    return dedupe_by_key(rows, [KEY], SOURCE_ORDER)


def snapshot(history: DataFrame, staging: DataFrame, at) -> DataFrame:
    """History after snapshotting staging at ``at`` (copies taken once)."""
    return scd2_apply(distinct_versions(history, KEY), snapshot_source(staging), KEY, TRACKED, at)


def daily_stats(staging: DataFrame, agg_date) -> DataFrame:
    return daily_category_stats(staging, agg_date)


def summary(history: DataFrame, at) -> DataFrame:
    """Category summary of the open versions, copies counted once.

    Copies share their scd_id, so only the columns of the summary are compared and shuffled.
    """
    open_versions = history.where(F.col("valid_to").isNull()).select("scd_id", "category", "price", "rating_rate", "rating_count")
    return category_summary(distinct_versions(open_versions), at)
