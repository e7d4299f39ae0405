"""Epoch-keyed state for ``foreachBatch`` sinks.

Each micro-batch writes its output to ``<root>/epoch=<n>`` with overwrite
and then a ``_COMMITTED`` marker, so a batch replayed after a failure
replaces its own earlier attempt instead of appending twice, and a folder
without its marker is never read.  The newest epoch folder below the current
batch is the state the batch builds on; the streaming checkpoint decides
which batch runs next, so a restart neither loses nor repeats arrivals.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from strata.session import _fs_path, fresh_path, read_text, write_text


class EpochStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, epoch: int) -> str:
        return f"{self.root}/epoch={epoch}"

    def epochs(self) -> list[int]:
        fs, p = _fs_path(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("epoch="):
                if fs.exists(status.getPath().suffix("/_COMMITTED")):
                    out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def schema(self, epoch: int) -> T.StructType:
        """The schema an epoch was written with (kept in its marker, so an
        epoch whose batch was empty and wrote no file still reads back)."""
        return T.StructType.fromJson(json.loads(read_text(self.spark,
                                                          f"{self.path(epoch)}/_COMMITTED")))

    def latest_before(self, epoch: int | None = None) -> DataFrame | None:
        """The newest complete epoch's rows before ``epoch`` (all when None)."""
        done = [e for e in self.epochs() if epoch is None or e < epoch]
        if not done:
            return None
        return self.only(done[-1])

    def only(self, epoch: int) -> DataFrame:
        """The rows of one complete epoch."""
        return self.spark.read.schema(self.schema(epoch)).parquet(self.path(epoch))

    def all_before(self, epoch: int | None = None, schema: T.StructType | None = None) -> DataFrame | None:
        """The rows of all complete epochs before ``epoch`` (all when None).

        The store is read as one table partitioned by epoch, so epochs that are partitioned
        further can be read together.  An epoch without a marker can only be the newest one,
        as the next batch starts when a batch is done.
        """
        done = [e for e in self.epochs() if epoch is None or e < epoch]
        if not done:
            return None
        schema = T.StructType([*(schema or self.schema(done[-1])).fields, T.StructField("epoch", T.LongType())])
        return (self.spark.read.schema(schema).parquet(self.root)
                .where(F.col("epoch").between(done[0], done[-1])).drop("epoch"))

    def write(self, df: DataFrame, epoch: int, partition_by: Sequence[str] = ()) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(epoch))
        write_text(self.spark, f"{self.path(epoch)}/_COMMITTED", df.schema.json())


class DayPartitionedStore(EpochStore):
    """Epoch-keyed state partitioned by day: a batch rewrites only its days.

    ``<root>/epoch=<n>/dt=<day>`` holds the state of ``day`` as of batch n;
    the current state of a day is its folder in the newest complete epoch
    that wrote it.  A batch therefore costs the size of the days it
    touches, not of everything seen so far.
    """

    def latest_paths(self, days: list[str] | None = None,
                     before: int | None = None) -> dict[str, str]:
        fs, _ = _fs_path(self.spark, self.root)
        chosen: dict[str, str] = {}
        for epoch in self.epochs():
            if before is not None and epoch >= before:
                continue
            _, p = _fs_path(self.spark, self.path(epoch))
            for status in fs.listStatus(p):
                name = status.getPath().getName()
                if status.isDirectory() and name.startswith("dt="):
                    day = name[3:]
                    if days is None or day in days:
                        chosen[day] = f"{self.path(epoch)}/{name}"
        return chosen

    def read_days(self, schema, days: list[str] | None = None,
                  before: int | None = None) -> DataFrame | None:
        """Current rows of ``days`` (all days when None), with ``dt`` as text.

        One scan of the store; the (epoch, day) pairs chosen from the
        folder listing prune it to the current folder of each day.
        """
        paths = self.latest_paths(days, before)
        if not paths:
            return None
        chosen: dict[str, int] = {day: int(p.rsplit("/epoch=", 1)[1].split("/", 1)[0])
                                  for day, p in paths.items()}
        full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.IntegerType()),
                                                   T.StructField("dt", T.StringType())])
        keep = reduce(lambda a, b: a | b, [(F.col("epoch") == e) & (F.col("dt") == d)
                                          for d, e in chosen.items()])
        return self.spark.read.schema(full).parquet(self.root).where(keep).drop("epoch")


class StreamStarted(Exception):
    """Raised inside a job to hand back a stream left running on a trigger."""

    def __init__(self, query):
        super().__init__(f"stream {query.name} is running")
        self.query = query


def run_until_caught_up(spark: SparkSession, stream: DataFrame, name: str,
                        process: Callable[[DataFrame, int], None],
                        checkpoint: str | None = None,
                        trigger_interval: str | None = None) -> str:
    """Run a stream over everything available now, then stop.

    Returns the checkpoint folder; running again with the same folder
    resumes after the last committed batch.  With ``trigger_interval``
    (such as ``"1 minute"``) the stream keeps running on that trigger
    instead, and :class:`StreamStarted` carries the running query back to
    the caller.
    """
    checkpoint = checkpoint or fresh_path(spark, f"{name}-checkpoint")
    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint)
              .queryName(f"{name}_{abs(hash(checkpoint)) % 10**8}"))
    if trigger_interval:
        raise StreamStarted(writer.trigger(processingTime=trigger_interval).start())
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")
    return checkpoint
