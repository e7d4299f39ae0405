"""Replaying landed raw days through staging, history and daily statistics.

Applying day after day as separate jobs costs a chain of jobs per day and
rewrites staging and the open versions each time.  Here all remaining days
are computed in one plan, keyed by product:

* staging after day d is the starting staging with each product's latest
  survivor on or before d upserted;
* a product's snapshot state only changes on days it has a survivor (or on
  the first day, when staging may already differ from its open version),
  so versions open where consecutive states differ on a tracked column and
  close where the next version of the same product opens;
* the daily statistics of day d count each staging row valid on d: a row
  covers the days from its own day until the next survivor of its product.

Every output is written partitioned by day, and a marker per day commits
it.  A restart rebuilds the state of the last committed day from the
committed per-day deltas and computes only the remaining days, so a stop
and restart gives the same result as one uninterrupted run.  When a day
lands late, it and the days after it are computed again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from strata.catalog import HISTORY_COLUMNS, KEY, STAGING_COLUMNS, TRACKED
from strata.functions import same_values, scd_id
from strata.operators.aggregates import category_stats
from strata.operators.merge import upsert
from strata.plans.steps import cast_raw, day_survivors, snapshot_source
from strata.session import path_exists, read_text, write_text

DAILY = ["category", "agg_date", "product_count", "avg_price", "min_price", "max_price",
         "avg_rating"]
VALUES = STAGING_COLUMNS[1:-1]
#: Days that one plan computes and a stop can lose.
DAYS_PER_JOB = 31


def _at(day_col, hhmmss: str):
    return F.to_timestamp(F.concat(day_col, F.lit(f" {hhmmss}")))


@dataclass
class ReplayOutputs:
    staging_delta: DataFrame   # survivors applied on each day: staging columns + day
    opened: DataFrame          # versions opened on each day: history columns + day
    closes: DataFrame          # scd_id, valid_to, day: versions closed on each day
    daily_stats: DataFrame     # category statistics of each day + day
    cached: tuple = ()         # intermediates persisted for the four writes

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()


def replay_plan(staging: DataFrame, open_versions: DataFrame, raw: DataFrame,
                days: list[str]) -> ReplayOutputs:
    """Outputs of applying ``days`` (ascending) to ``staging`` and ``open_versions``."""
    first_day = days[0]
    surv = (day_survivors(cast_raw(raw.where(F.col("dt").isin(days))))
            .withColumn("stg_updated_at", _at(F.col("dt"), "02:00:00"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    staging_delta = surv.select(*STAGING_COLUMNS, F.col("dt").alias("day"))

    # Snapshot states per product: the starting staging row on the first day
    # (one per product), then each day's survivor; a survivor wins its day.
    start = (snapshot_source(staging)
             .select(*STAGING_COLUMNS, F.lit(first_day).alias("day"), F.lit(0).alias("_prio")))
    states = start.unionByName(surv.select(*STAGING_COLUMNS, F.col("dt").alias("day"),
                                           F.lit(1).alias("_prio")))
    states = states.repartition(KEY)
    same_day = Window.partitionBy(KEY, "day").orderBy(F.col("_prio").desc())
    states = states.withColumn("_r", F.row_number().over(same_day)).where(F.col("_r") == 1)

    # The latest open version of each product is the one states compare with.
    o = (open_versions.groupBy(F.col(KEY).cast("int").alias(KEY))
         .agg(F.max(F.struct("valid_from", "scd_id", *TRACKED)).alias("_o")))
    by_day = Window.partitionBy(KEY).orderBy("day")
    j = (states.join(o, KEY, "left")
         .withColumn("_n", F.row_number().over(by_day)))
    first = F.col("_n") == 1
    prev = [F.when(first, F.col(f"_o.{c}")).otherwise(F.lag(c).over(by_day)) for c in TRACKED]
    has_prev = ~first | F.col("_o").isNotNull()
    opens = ~has_prev | ~same_values([F.col(c) for c in TRACKED], prev)
    flagged = j.withColumn("_opens", opens).where(F.col("_opens")) \
        .persist(StorageLevel.MEMORY_AND_DISK)

    valid_from = _at(F.col("day"), "03:00:00")
    opened = flagged.select(
        F.col(KEY).cast("bigint").alias(KEY), *VALUES, "stg_updated_at",
        scd_id(F.col(KEY), valid_from).alias("scd_id"), valid_from.alias("updated_at"),
        valid_from.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), "day")

    by_open = Window.partitionBy(KEY).orderBy("day")
    chained = (flagged.withColumn("_next_day", F.lead("day").over(by_open))
               .withColumn("_k", F.row_number().over(by_open)))
    own_close = chained.where(F.col("_next_day").isNotNull()).select(
        scd_id(F.col(KEY), valid_from).alias("scd_id"),
        _at(F.col("_next_day"), "03:00:00").alias("valid_to"), F.col("_next_day").alias("day"))
    guard = F.when(valid_from <= F.col("_o.valid_from"), F.raise_error(F.concat(
        F.lit("snapshot time is not after the open version's start for key "),
        F.col(KEY).cast("string")))).otherwise(valid_from)
    start_close = chained.where((F.col("_k") == 1) & F.col("_o").isNotNull()).select(
        F.col("_o.scd_id").alias("scd_id"), guard.alias("valid_to"), "day")
    closes = own_close.unionByName(start_close)

    # Daily statistics: every staging row, NULL ids and repeated keys included,
    # counts on the days from its start until its product's next survivor.
    day_list = F.array(*[F.lit(d) for d in days])
    first_surv = surv.groupBy(KEY).agg(F.min("dt").alias("_until"))
    kept = (staging.join(first_surv, KEY, "left")
            .select(*STAGING_COLUMNS, F.lit(first_day).alias("_from"), "_until"))
    by_surv = Window.partitionBy(KEY).orderBy("dt")
    moving = surv.select(*STAGING_COLUMNS, F.col("dt").alias("_from"),
                         F.lead("dt").over(by_surv).alias("_until"))
    spans = kept.unionByName(moving)
    covered = spans.withColumn("agg_date", F.explode(F.filter(
        day_list, lambda d: (d >= F.col("_from")) & (F.col("_until").isNull()
                                                     | (d < F.col("_until"))))))
    stats = category_stats(covered, ["category", "agg_date"])
    daily_stats = stats.select(*[F.col(c) if c != "agg_date" else F.col(c).cast("date").alias(c)
                                 for c in DAILY], F.col("agg_date").alias("day"))
    return ReplayOutputs(staging_delta, opened, closes, daily_stats, cached=(surv, flagged))


class ReplayLog:
    """Per-day outputs and commit markers of one replay, in a state folder.

        <folder>/runs/<run>/<part>   what one plan computed, with its days
        <folder>/commits/<day>       marker: the run that holds the day, and the day before and its run

    Each plan writes to a folder of its own, so committed rows are never
    overwritten.  A day counts as committed only while its marker names
    the committed day before it: a day that lands late makes all later
    days count as open again, also if their recomputation stops halfway.
    """

    PARTS = ("staging_delta", "opened", "closes", "daily_stats")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._markers: dict[str, str] = {}

    def _marker(self, day: str) -> str:
        """What the day's marker says, read once; empty if there is none."""
        if day not in self._markers:
            path = f"{self.folder}/commits/{day}"
            self._markers[day] = read_text(self.spark, path) if path_exists(self.spark, path) else ""
        return self._markers[day]

    def committed(self, days: list[str]) -> dict[str, str]:
        """The first of all landed ``days``, up to the first open one, with their runs."""
        runs, before = {}, "start"
        for day in days:
            run, _, follows = self._marker(day).partition(" ")
            if follows != before:
                break
            runs[day], before = run, f"{day}/{run}"
        return runs

    def write(self, outputs: ReplayOutputs, days: list[str], done: list[str]) -> None:
        """Store and commit ``days``, which follow the committed days ``done``."""
        run = uuid.uuid4().hex
        for part in self.PARTS:
            getattr(outputs, part).write.parquet(f"{self.folder}/runs/{run}/{part}")
        before = f"{done[-1]}/{self.committed(done)[done[-1]]}" if done else "start"
        for day in days:
            write_text(self.spark, f"{self.folder}/commits/{day}", f"{run} {before}")
            self._markers[day] = f"{run} {before}"
            before = f"{day}/{run}"

    def read(self, part: str, days: list[str]) -> DataFrame | None:
        """The committed rows of ``days``, which begin with the first landed day."""
        held = {}
        for day, run in self.committed(days).items():
            held.setdefault(run, []).append(day)
        parts = [self.spark.read.parquet(f"{self.folder}/runs/{run}/{part}").where(F.col("day").isin(own))
                 for run, own in held.items()]
        return reduce(DataFrame.unionByName, parts) if parts else None


def state_after(log: ReplayLog, staging: DataFrame, history: DataFrame,
                days: list[str]) -> tuple[DataFrame, DataFrame]:
    """Staging and the whole history after the committed ``days``."""
    if not days:
        return staging, history
    delta = log.read("staging_delta", days)
    latest = None
    if delta is not None:
        ranked = delta.withColumn("_r", F.row_number().over(
            Window.partitionBy(KEY).orderBy(F.col("day").cast("string").desc())))
        latest = ranked.where(F.col("_r") == 1).select(*STAGING_COLUMNS)
    new_staging = staging if latest is None else upsert(staging, latest, [KEY])
    rows = history.select(*HISTORY_COLUMNS)
    opened = log.read("opened", days)
    if opened is not None:
        rows = rows.unionByName(opened.select(*HISTORY_COLUMNS))
    closes = log.read("closes", days)
    if closes is not None:
        c = closes.select(F.col("scd_id").alias("_c_scd_id"), F.col("valid_to").alias("_c_to"))
        # Only open versions can be closed, so closed ones stay out of the join.
        still_open = rows.where(F.col("valid_to").isNull())
        rows = rows.where(F.col("valid_to").isNotNull()).unionByName(
            still_open.join(c, still_open["scd_id"] == c["_c_scd_id"], "left")
            .withColumn("valid_to", F.col("_c_to")).select(*HISTORY_COLUMNS))
    return new_staging, rows


def replay(spark: SparkSession, log: ReplayLog, staging: DataFrame, history: DataFrame,
           raw: DataFrame, days: list[str], days_per_job: int | None = None
           ) -> tuple[DataFrame, DataFrame]:
    """Apply every uncommitted day of ``days`` and return staging and history.

    One plan computes at most ``days_per_job`` days (DAYS_PER_JOB when None) and then
    commits each; a stop loses only the days of the plan that was running.
    """
    done = list(log.committed(days))
    todo = days[len(done):]
    step = days_per_job or DAYS_PER_JOB
    for i in range(0, len(todo), step):
        chunk = todo[i:i + step]
        cur_staging, cur_history = state_after(log, staging, history, done)
        outputs = replay_plan(cur_staging, cur_history.where(F.col("valid_to").isNull()),
                              raw, chunk)
        try:
            log.write(outputs, chunk, done)
        finally:
            outputs.release()
        done += chunk
    return state_after(log, staging, history, done)
