"""Checks of the platform that the jobs run on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.catalog import CATALOG_CURRENT, STAGING_COLUMNS
from strata.plans.common import Warehouse, save
from strata.sources.named import append_named, contents, drop_named, ensure_named_table, table_name


class RoundTripError(RuntimeError):
    """A table did not give back the rows that were put into it."""


def named_table_round_trip(spark: SparkSession, root: str, namespace: str = "strata_checks",
                           table: str = "staging_round_trip") -> DataFrame:
    """Create a table by name, fill it with the whole staging table, read it back and drop it.

    A table that a stopped run left under that name is dropped first; other tables of the
    namespace are not touched.  Returns the rows read back, which have to equal those inserted.
    """
    rows = Warehouse(spark, root).table(CATALOG_CURRENT).select(*STAGING_COLUMNS)
    drop_named(spark, table_name(namespace, table))
    name = ensure_named_table(spark, namespace, table, rows.schema)
    try:
        append_named(rows, name)
        result = save(spark, spark.table(name), "round_trip")
    finally:
        drop_named(spark, name)
    if contents(result) != contents(rows):
        raise RoundTripError(f"{name} gave back other rows than were inserted")
    return result
