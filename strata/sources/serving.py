"""Serving tables: emptied but kept, then appended to.

A serving table has a fixed definition made once; a refresh replaces its
rows and never its definition, so running an export twice leaves one copy.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from strata.session import path_exists
from strata.sources.sinks import write_sorted


class ParquetTable:
    """A serving table stored as a Parquet folder, rows sorted by key."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def refresh(self, df: DataFrame, sort_keys: Sequence[str]) -> int:
        if path_exists(self.spark, self.path):
            current = self.spark.read.parquet(self.path).schema
            if [(f.name, f.dataType) for f in current.fields] != \
                    [(f.name, f.dataType) for f in df.schema.fields]:
                raise ValueError(f"rows do not fit the definition of {self.path}")
        return write_sorted(df, self.path, sort_keys, mode="overwrite")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)


class JdbcTable:
    """A serving table in a database reached through JDBC.

    A refresh empties the table with an explicit ``TRUNCATE TABLE`` (one
    statement from the driver), keeping the table's own DDL on any
    database, then appends the rows in key order from the tasks.  A table
    that does not exist yet, which the database's metadata tells, is created
    from the rows' schema by the first append; ``column_types`` names types
    other than Spark's own, such as ``scd_id VARCHAR(32)``.  Truncate and
    insert are not atomic: a failed insert leaves the table empty or partial
    until the next refresh.  :meth:`upsert` is atomic.
    """

    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict, column_types: str | None = None):
        self.spark, self.url, self.table, self.properties = spark, url, table, dict(properties)
        self.options = {"createTableColumnTypes": column_types} if column_types else {}

    @contextmanager
    def _connection(self):
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for key, value in self.properties.items():
            props.setProperty(key, str(value))
        if self.properties.get("driver"):
            jvm.java.lang.Class.forName(self.properties["driver"])
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            yield conn
        finally:
            conn.close()

    def exists(self) -> bool:
        schema, _, name = self.table.rpartition(".")
        with self._connection() as conn:
            about = conn.getMetaData()

            def stored(identifier: str) -> str:  # how the database keeps names that are not quoted
                return (identifier.upper() if about.storesUpperCaseIdentifiers() else
                        identifier.lower() if about.storesLowerCaseIdentifiers() else identifier)
            return bool(about.getTables(None, stored(schema) or None, stored(name), None).next())

    def _run(self, *statements: str) -> None:
        """Run statements in one transaction: all of them take effect or none."""
        with self._connection() as conn:
            conn.setAutoCommit(False)
            try:
                for text in statements:
                    statement = conn.createStatement()
                    statement.execute(text)
                    statement.close()
                conn.commit()
            except Exception:
                conn.rollback()
                raise

    def refresh(self, df: DataFrame, sort_keys: Sequence[str]) -> int:
        if self.exists():
            self._run(f"TRUNCATE TABLE {self.table}")
        return self._append(df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys), self.table)

    def _append(self, df: DataFrame, table: str) -> int:
        counted = Observation("jdbc rows")
        rows = df.observe(counted, F.count(F.lit(1)).alias("rows"))
        rows.write.mode("append").options(**self.options).jdbc(self.url, table, properties=self.properties)
        return int(counted.get["rows"])

    def upsert(self, changes: DataFrame, key: str) -> int:
        """Replace the rows that share a key with a changed row and add the others.

        The tasks write the changes to ``<table>_loading``.  One transaction then moves
        them into the table, so readers see all of them or, if one is refused, none.
        """
        loading = JdbcTable(self.spark, self.url, f"{self.table}_loading", self.properties)
        loading.options = self.options
        rows = loading.refresh(changes, [key])
        quote = self.spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).quoteIdentifier
        columns = ", ".join(quote(c) for c in changes.columns)
        self._run(f"DELETE FROM {self.table} WHERE {quote(key)} IN (SELECT {quote(key)} FROM {loading.table})",
                  f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {loading.table}")
        return rows

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.properties)


__all__ = ["ParquetTable", "JdbcTable"]
