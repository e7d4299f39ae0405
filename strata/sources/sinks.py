"""Writing tables: fresh locations, day partitions, sorted and serving copies.

Parquet has no transactions here, so new state always goes to a location
that the plan producing it does not read; :func:`replace_table` refuses a
plan that reads its own target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F


def _count_while_writing(df: DataFrame, name: str):
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: Sequence[str] = ()) -> int:
    """Write Parquet and return the number of rows written (counted in-flight)."""
    observed, obs = _count_while_writing(df, "write_table")
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def _reads_path(df: DataFrame, path: str) -> bool:
    target = path.rstrip("/").split(":", 1)[-1].lstrip("/")
    files = (f.split(":", 1)[-1].lstrip("/") for f in df.inputFiles())
    return any(f == target or f.startswith(f"{target}/") for f in files)


def replace_table(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> int:
    """Replace a table whole (truncate-then-insert), optionally stored sorted.

    Groups that no longer exist disappear.  Not atomic: a failed write
    leaves the location empty or partial, as with truncate and insert.
    """
    if _reads_path(df, path):
        raise ValueError(f"{path} is read by the plan that would replace it")
    if sort_by:
        return write_sorted(df, path, sort_by, mode="overwrite")
    return write_table(df, path, mode="overwrite")


def write_sorted(df: DataFrame, path: str, keys: Sequence[str], mode: str = "overwrite") -> int:
    """Store rows in key order: range-partitioned, sorted within each file.

    Parquet min/max statistics on the keys then let readers skip files.
    Range partitioning samples its input in a separate pass, so the input
    is persisted (memory, spilling to disk) for the sample and the write to
    share instead of computing it twice; a lost executor's blocks are
    recomputed from the plan.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ordered = kept.repartitionByRange(*keys).sortWithinPartitions(*keys)
        return write_table(ordered, path, mode=mode)
    finally:
        kept.unpersist()


def write_raw_partition(df: DataFrame, root: str, ds: str) -> int:
    """Land one day as ``<root>/dt=<ds>``, replacing that day only.

    An empty batch leaves the day present but empty; other days are not
    touched because only the day's own folder is overwritten.
    """
    return write_table(df.drop("dt"), f"{root.rstrip('/')}/dt={ds}", mode="overwrite")


def replace_partitions(df: DataFrame, root: str, column: str) -> None:
    """Write rows to ``<root>/<column>=<value>`` folders, replacing only the folders that get rows."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(root)


def replace_days(df: DataFrame, root: str, days: Sequence[str]) -> None:
    """Replace the given days of a table stored as ``<root>/dt=<day>`` folders; other days stay.

    All days are written by one job, which also tells which of them have rows.  A day
    without rows becomes an empty folder.
    """
    seen = Observation("replace_days")
    rows = df.where(F.col("dt").isin(list(days))).observe(seen, F.collect_set("dt").alias("days"))
    replace_partitions(rows, root, "dt")
    for day in sorted(set(days) - set(seen.get["days"])):
        write_raw_partition(df.limit(0), root, day)


def append_rows(df: DataFrame, path: str) -> int:
    """Append rows to a Parquet table."""
    return write_table(df, path, mode="append")


def ensure_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``; an empty typed table is created when absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # absent path
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)
