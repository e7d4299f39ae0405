"""Reading the warehouse's tables by name from a folder or URI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from strata.catalog import RAW_PRODUCTS
from strata.session import ensure_utc
from strata.sources.layer import stored_schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The whole of table ``name`` stored as ``<root>/<name>.parquet``.

    The day of ``dt=<day>`` folders is text, as in a flat file; filters on it
    still choose folders.  A table with a stored schema has all its columns; a raw
    layer without one gets the columns of all its files.
    """
    ensure_utc(spark)
    path = table_path(root, name)
    schema = stored_schema(spark, path)
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    table = spark.read.option("mergeSchema", name == RAW_PRODUCTS).parquet(path)
    if "dt" in table.columns and isinstance(table.schema["dt"].dataType, T.DateType):
        table = table.withColumn("dt", F.col("dt").cast("string"))
    return table
