"""Helpers shared by the jobs: parameters, table reads and result writes."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from strata.session import ensure_utc, fresh_path
from strata.sources.sinks import replace_table, write_sorted, write_table
from strata.sources.tables import scan_table

log = logging.getLogger("strata")


def instant(value: datetime | str) -> datetime:
    """A UTC instant from a datetime or ``yyyy-MM-dd[ HH:mm:ss]`` text."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    text = str(value).strip().replace("T", " ")
    if text.endswith(" UTC"):
        text = text[:-4]
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def day(value: date | str) -> str:
    return value.isoformat() if isinstance(value, date) else str(value)


class Warehouse:
    """The tables of one warehouse folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.root, name)


def save(spark: SparkSession, df: DataFrame, name: str, path: str | None = None,
         sort_by: Sequence[str] = ()) -> DataFrame:
    """Write a job's output to a fresh (or given) location and read it back.

    The returned DataFrame scans the stored result, so callers never
    recompute the job's plan.
    """
    path = path or fresh_path(spark, name)
    if sort_by:
        rows = write_sorted(df, path, sort_by, mode="errorifexists")
    else:
        rows = write_table(df, path)
    log.info("%s: %d rows written to %s", name, rows, path)
    return spark.read.parquet(path)


def replace(spark: SparkSession, df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> DataFrame:
    rows = replace_table(df, path, sort_by)
    log.info("replaced %s with %d rows", path, rows)
    return spark.read.parquet(path)
