"""Session settings and scratch locations shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "strata",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Times are UTC, adaptive execution re-plans joins and coalesces small
    shuffle partitions at run time, and the web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Settings that the jobs' results depend on.
PINNED = {"spark.sql.session.timeZone": "UTC",
          # A JSON object that repeats a member keeps the last one instead of failing its page.
          "spark.sql.variant.allowDuplicateKeys": "true"}


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, and how repeated JSON members are read.

    Day boundaries, ``yyyy-MM-dd HH:mm:ss`` surrogate ids and ISO landing
    stamps are all defined in UTC, so every job calls this first.
    """
    for name, value in PINNED.items():
        if spark.conf.get(name, None) != value:
            spark.conf.set(name, value)


def _checkpoint_dir(spark: SparkSession) -> str | None:
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: the cluster's ``spark.checkpoint.dir``.

    When a local session names none, a fresh folder is made and registered
    as the checkpoint directory. On a cluster that is an error, as executors
    would write to their own disks.
    """
    directory = _checkpoint_dir(spark)
    if directory is None:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        directory = tempfile.mkdtemp(prefix="strata-")
        spark.sparkContext.setCheckpointDir(directory)
        directory = spark.sparkContext.getCheckpointDir() or directory
    return directory.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, never used location under the work root for one output."""
    return f"{work_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local folders can be listed with os."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to commit a finished step)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker with content) on any file system."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file; False if there is one already.

    The text is written under another name first, so no reader sees a part of it.
    """
    fs, p = _fs_path(spark, path)
    draft = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    write_text(spark, draft, text)
    _, d = _fs_path(spark, draft)
    # A name that exists makes a rename fail or return false, depending on the file system.
    if fs.exists(p) or not fs.rename(d, p):
        fs.delete(d, False)
        return False
    return True


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    fs, p = _fs_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`write_text`."""
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
