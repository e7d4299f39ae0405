"""Tables known to the session's catalog by name, as ``<namespace>.<table>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from strata.session import ensure_utc, fresh_path
from strata.sources.layer import quoted


def table_name(namespace: str, table: str) -> str:
    return f"{quoted(namespace)}.{quoted(table)}"


def ensure_named_table(spark: SparkSession, namespace: str, table: str, schema: T.StructType) -> str:
    """The table's full name; it is created empty, and its namespace too, when absent.

    The rows go to a location of their own, so files that another run left behind never
    become part of a table created anew.
    """
    ensure_utc(spark)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)}")
    name = table_name(namespace, table)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=fresh_path(spark, "named"), source="parquet", schema=schema)
    return name


def append_named(df: DataFrame, name: str) -> None:
    """Append rows to a named table; columns are matched by name."""
    df.select(*[quoted(c) for c in df.sparkSession.table(name).columns]).write.insertInto(name)


def drop_named(spark: SparkSession, name: str) -> None:
    """Forget a table if the catalog has it; its files stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def contents(df: DataFrame) -> tuple:
    """The number of rows and a checksum that doesn't depend on their order.

    Two tables with the same columns and contents hold the same rows, equally often.
    """
    row = F.xxhash64(*[F.struct(F.col(quoted(c)).isNull(), F.col(quoted(c))) for c in df.columns])
    return tuple(df.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(20,0)"))).first())
