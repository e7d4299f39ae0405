"""The raw layer: product rows landed once per feed day under ``dt=<ds>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from strata.catalog import FEED_EXTRA_MEMBERS, FEED_FIELDS
from strata.sources.layer import OWN_COLUMNS, extend_schema, member_name, quoted, stored_schema


class MissingDayError(RuntimeError):
    """A feed day that was never landed was asked for."""


def raw_schema(extra_members=()) -> T.StructType:
    """Columns of the raw layer; members beyond the fixed ones are text."""
    names = [*FEED_FIELDS, *((m, T.StringType()) for m in extra_members),
             *((c, T.StringType()) for c in OWN_COLUMNS)]
    return T.StructType([T.StructField(n, t) for n, t in names])


def raw_columns(schema: T.StructType) -> list[str]:
    """Column names in reading order: fixed members, further ones, landing time and day."""
    return [f.name for f in schema.fields if f.name not in OWN_COLUMNS] + list(OWN_COLUMNS)


def extra_fields(schema: T.StructType) -> list[T.StructField]:
    """The columns that keep members beyond the fixed ones."""
    fixed = {name for name, _ in FEED_FIELDS} | set(OWN_COLUMNS)
    return [f for f in schema.fields if f.name not in fixed]


def read_raw_layer(spark: SparkSession, root: str) -> DataFrame:
    """A raw folder laid out as ``<root>/dt=<ds>/``, with the members of all its days."""
    schema = stored_schema(spark, root) or raw_schema(FEED_EXTRA_MEMBERS)
    return spark.read.schema(schema).parquet(root).select(*[quoted(c) for c in raw_columns(schema)])


def start_raw_layer(raw: DataFrame, root: str) -> None:
    """Begin a raw layer with the rows of another one: its days become ``dt=<ds>`` folders.

    Nothing is shuffled: a task writes the days that it reads.
    """
    fixed = {name for name, _ in FEED_FIELDS} | set(OWN_COLUMNS)
    others = [member_name(f) for f in raw.schema.fields if f.name not in fixed]
    raw.write.partitionBy("dt").parquet(root)
    extend_schema(raw.sparkSession, root, raw_schema(FEED_EXTRA_MEMBERS), others)


def read_raw_day(raw: DataFrame, ds: str) -> DataFrame:
    """Exactly the rows landed for day ``ds``; raises when there are none.

    The filter on ``dt`` reaches the scan (partition pruning on a
    ``dt=`` layout, row-group statistics on a flat file); the emptiness
    check reads at most one row.
    """
    day = raw.where(F.col("dt") == F.lit(ds))
    if day.limit(1).count() == 0:
        raise MissingDayError(f"raw day {ds} was never landed")
    return day


def landed_days(raw: DataFrame) -> list[str]:
    """Sorted distinct landed days.  One per calendar day, so small."""
    return sorted(r[0] for r in raw.select("dt").distinct().collect() if r[0] is not None)
