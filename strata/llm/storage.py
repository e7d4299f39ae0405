"""Stored intermediates and table reads of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import fresh_path, work_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the cluster's shared folder and read back.

    Cuts the lineage: what follows reads the files, also after losing executors.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def archive_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared one that Python tasks write files of their own format to."""
    import uuid

    from pyarrow.fs import FileSystem

    root = work_root(spark)
    folder = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    system, path = FileSystem.from_uri(folder)
    system.create_dir(path)
    return folder
