"""Streaming jobs over the feed and the raw layer.

Jobs run until caught up and return their result.  Given
``trigger_interval`` a job instead leaves its stream running on that
processing-time trigger and returns the running query (a
``StreamingQuery``); stop it and call the job again with the same
``state_dir`` to read the result.

Sources are Parquet folders read as file streams (new files are new
arrivals).  Every job runs until it has caught up with what is available
and returns its result table; rerunning with the same ``state_dir`` resumes
from the stream checkpoint.  Where a job keeps its own state, merging a
batch into the state is an order-free "keep the greatest" step, so the
result does not depend on how arrivals are grouped into batches.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from strata.catalog import (CATALOG_CURRENT, FEED_BATCHES, FEED_BATCHES_SCHEMA, FEED_EXTRA_MEMBERS, HISTORY_COLUMNS,
                            KEY, PRODUCT_HISTORY, RAW_PRODUCTS, STAGING_COLUMNS, TRACKED)
from strata.functions import iso_utc_text, parse_instant, same_values, scd_id
from strata.operators.aggregates import category_stats, category_summary
from strata.operators.dedupe import dedupe_by_key
from strata.operators.merge import upsert
from strata.operators.scd2 import distinct_versions
from strata.plans.common import Warehouse
from strata.plans.steps import cast_raw, day_survivors, snapshot_source, survivor_order
from strata.session import _fs_path, ensure_utc, fresh_path
from strata.sources import feed
from strata.sources.layer import extend_schema, quoted, stored_schema
from strata.sources.raw import extra_fields, raw_columns, raw_schema
from strata.sources.tables import table_path
from strata.streaming.state import (DayPartitionedStore, EpochStore, StreamStarted,
                                   run_until_caught_up)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch.

    A folder is watched for new files.  A table stored as one file becomes
    a glob matching exactly that file, since a file stream's base path
    must be a folder.
    """
    fs, p = _fs_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


# Declared schemas of the tables streams read (a stream cannot infer one).
STREAM_SCHEMAS = {FEED_BATCHES: FEED_BATCHES_SCHEMA, RAW_PRODUCTS: raw_schema()}


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    path = table_path(root, name)
    return (spark.readStream.schema(STREAM_SCHEMAS[name])
            .parquet(stream_source_path(spark, path)))


def returns_running_stream(job):
    """Let a job hand back its running query when started on a trigger."""
    @functools.wraps(job)
    def run(*args, **kwargs):
        try:
            return job(*args, **kwargs)
        except StreamStarted as started:
            return started.query
    return run


def _state_dir(spark, name, state_dir):
    return state_dir or fresh_path(spark, name)


class _Landing:
    """Lands fetched pages under ``root``: raw rows, which pages have landed, and unparseable bodies."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.raw = EpochStore(spark, f"{root}/raw")
        self.pages = EpochStore(spark, f"{root}/landed_pages")
        self.quarantine = EpochStore(spark, f"{root}/quarantine")

    def land(self, batch: DataFrame, epoch: int) -> None:
        """Append the rows of the batch's pages that have not landed before."""
        parsed = feed.with_parsed_body(batch.where(F.col("status") == feed.OK_STATUS))
        self.quarantine.write(parsed.where(~F.col("parses")).select("batch_id", "ds", "page",
                                                                    "fetched_at"), epoch)
        first = feed.earliest_parsing_fetch_per_page(parsed)
        landed = self.pages.all_before(epoch)
        if landed is not None:
            first = first.join(landed.select("ds", "page"), ["ds", "page"], "left_anti")
        first = first.cache()
        try:
            self.pages.write(first.select("ds", "page", "batch_id", "fetched_at"), epoch)
            schema = extend_schema(self.spark, self.raw.root, raw_schema(FEED_EXTRA_MEMBERS), feed.extra_members(first))
            rows = feed.explode_products(first, ["ds", "fetched_at"], extra_fields(schema))
            out = rows.select(*[c for c in rows.columns if c not in ("ds", "fetched_at")],
                              iso_utc_text(F.col("fetched_at")).alias("ingested_at"),
                              F.col("ds").alias("dt"))
            self.raw.write(out, epoch, partition_by=["dt"])
        finally:
            first.unpersist()


@returns_running_stream
def stream_land_feed_payloads(spark: SparkSession, root: str, state_dir: str | None = None,
                              trigger_interval: str | None = None
                              ) -> DataFrame:
    """Land each new successful page once, as it arrives, into the raw layer.

    Per (ds, page) only the earliest parsing status-200 fetch lands; later
    fetches of a landed page are ignored.  Rows are stamped with the fetch
    time and appended partitioned by dt, with every member; unparseable
    bodies are quarantined.
    """
    state_dir = _state_dir(spark, "stream-land", state_dir)
    landing = _Landing(spark, state_dir)
    run_until_caught_up(spark, _stream(spark, root, FEED_BATCHES), "stream_land_feed_payloads",
                        landing.land, f"{state_dir}/checkpoint", trigger_interval)
    schema = stored_schema(spark, landing.raw.root) or raw_schema(FEED_EXTRA_MEMBERS)
    landed = landing.raw.all_before(schema=schema)
    if landed is None:
        landed = spark.createDataFrame([], schema)
    return landed.select(*[quoted(c) for c in raw_columns(schema)])


@returns_running_stream
def stream_feed_to_summary(spark: SparkSession, root: str, state_dir: str | None = None,
                           trigger_interval: str | None = None) -> DataFrame:
    """Keep the category summary of current products up to date as fetched pages arrive.

    A batch lands its new pages, lets their rows replace the current row of each product and
    stores the summary anew.  A product's latest-fetched page decides its values, in whatever
    order pages arrive.  ``computed_at`` is the fetch time of the newest landed row.
    """
    state_dir = _state_dir(spark, "stream-summary", state_dir)
    landing = _Landing(spark, state_dir)
    products, newest, summaries = (EpochStore(spark, f"{state_dir}/{name}") for name in ("products", "newest", "summary"))
    columns = [*STAGING_COLUMNS[:-1], "ingested_at", "dt"]
    never = F.lit(None).cast("string")
    # Rows that no page has replaced rank below all others, so their texts are never compared.
    start = snapshot_source(Warehouse(spark, root).table(CATALOG_CURRENT)).withColumns(
        {KEY: F.col(KEY).cast("int"), "title": never, "description": never, "ingested_at": never, "dt": never}).select(*columns)

    def process(batch: DataFrame, epoch: int) -> None:
        landing.land(batch, epoch)
        rows = cast_raw(landing.raw.only(epoch)).select(*columns)
        newest.write(rows.agg(F.max(parse_instant(F.col("ingested_at"))).alias("at")), epoch)
        before = products.latest_before(epoch)
        merged = rows.unionByName(start if before is None else before)
        products.write(dedupe_by_key(merged.where(F.col(KEY).isNotNull()), [KEY], _arrival_order()).select(*columns), epoch)
        at = newest.all_before(epoch + 1).agg(F.max("at")).first()[0]
        summaries.write(category_summary(products.only(epoch), at), epoch)

    run_until_caught_up(spark, _stream(spark, root, FEED_BATCHES), "stream_feed_to_summary",
                        process, f"{state_dir}/checkpoint", trigger_interval)
    stored = summaries.latest_before()
    return category_summary(start, None) if stored is None else stored


def _arrival_order():
    """Greatest wins: latest landing, then latest day, then the day's survivor order."""
    return [parse_instant(F.col("ingested_at")), "dt"] + survivor_order()[1:]


def _best_rows(rows: DataFrame) -> DataFrame:
    """Per product, the greatest row by arrival order, stamped with its landing time."""
    best = dedupe_by_key(rows.where(F.col(KEY).isNotNull()), [KEY], _arrival_order())
    return best.withColumn("stg_updated_at", parse_instant(F.col("ingested_at")))


@returns_running_stream
def stream_raw_to_staging(spark: SparkSession, root: str, state_dir: str | None = None,
                          trigger_interval: str | None = None
                          ) -> DataFrame:
    """Keep staging current as raw rows arrive, in landing order.

    The latest-arriving landing of each product wins, so a day landed late
    overrides later days landed earlier.  State is the winning raw row per
    product; staging is rewritten after each applied batch.
    """
    state_dir = _state_dir(spark, "stream-staging", state_dir)
    best_store = EpochStore(spark, f"{state_dir}/latest_rows")
    staging_store = EpochStore(spark, f"{state_dir}/staging")
    wh = Warehouse(spark, root)
    start = wh.table(CATALOG_CURRENT).select(F.col(KEY).cast("int").alias(KEY),
                                             *STAGING_COLUMNS[1:])

    def process(batch: DataFrame, epoch: int) -> None:
        rows = cast_raw(batch).select(*STAGING_COLUMNS[:-1], "ingested_at", "dt")
        previous = best_store.latest_before(epoch)
        if previous is not None:
            rows = rows.unionByName(previous.drop("stg_updated_at"))
        best_store.write(_best_rows(rows), epoch)
        best = best_store.latest_before(epoch + 1)
        staging_store.write(upsert(start, best.select(*STAGING_COLUMNS), [KEY]), epoch)

    run_until_caught_up(spark, _stream(spark, root, RAW_PRODUCTS), "stream_raw_to_staging",
                        process, f"{state_dir}/checkpoint", trigger_interval)
    return staging_store.latest_before() or start


def _landing_states(rows: DataFrame, start: DataFrame, open_versions: DataFrame, first, last) -> DataFrame:
    """Each product's staging row after every landing (whole seconds, `_at`).

    The starting staging rows count at the first landing of all.  A landing not after the
    start of the product's open version is applied at the last landing, if no later one follows.
    """
    landed = parse_instant(F.col("ingested_at"))
    states = rows.withColumn("stg_updated_at", landed).unionByName(snapshot_source(start).select(
        *STAGING_COLUMNS, F.lit(None).cast("string").alias("ingested_at"), F.lit(None).cast("string").alias("dt")))
    states = states.withColumn("_at", F.coalesce(F.date_trunc("second", landed), F.lit(first)))
    states = dedupe_by_key(states, [KEY, "_at"], _arrival_order())
    began = open_versions.groupBy(F.col(KEY).cast("int").alias(KEY)).agg(F.max("valid_from").alias("_began"))
    following = F.lead("_at").over(Window.partitionBy(KEY).orderBy("_at"))
    late = F.coalesce(F.col("_at") <= F.col("_began"), F.lit(False))
    return (states.join(began, KEY, "left").withColumn("_following", following)
            .where(~late | F.col("_following").isNull())
            .withColumn("_at", F.when(late, F.lit(last)).otherwise(F.col("_at")))
            .select(*STAGING_COLUMNS, "_at"))


def _with_landings(open_versions: DataFrame, states: DataFrame) -> DataFrame:
    """The open versions after all states in order of `_at`, and every version closed on the way."""
    order = Window.partitionBy(KEY).orderBy("_at")
    latest = open_versions.groupBy(F.col(KEY).cast("int").alias(KEY)).agg(
        F.max(F.struct("valid_from", "scd_id", *TRACKED)).alias("_o"))
    numbered = states.join(latest, KEY, "left").withColumn("_n", F.row_number().over(order))
    first = F.col("_n") == 1
    before = [F.when(first, F.col(f"_o.{c}")).otherwise(F.lag(c).over(order)) for c in TRACKED]
    opens = (first & F.col("_o").isNull()) | ~same_values([F.col(c) for c in TRACKED], before)
    opened = (numbered.withColumn("_opens", opens).where("_opens")
              .withColumn("valid_to", F.lead("_at").over(order)).withColumn("_k", F.row_number().over(order)))
    new = opened.withColumns({"scd_id": scd_id(F.col(KEY), F.col("_at")), "updated_at": F.col("_at"),
                              "valid_from": F.col("_at"), KEY: F.col(KEY).cast("bigint")})
    closing = opened.where((F.col("_k") == 1) & F.col("_o").isNotNull()).select(
        F.col("_o.scd_id").alias("scd_id"), F.when(F.col("_at") <= F.col("_o.valid_from"), F.raise_error(F.concat(
            F.lit("snapshot time is not after the open version's start for key "),
            F.col(KEY).cast("string")))).otherwise(F.col("_at")).alias("_closed"))
    kept = open_versions.join(closing, "scd_id", "left").withColumn("valid_to", F.coalesce("valid_to", "_closed"))
    return kept.select(*HISTORY_COLUMNS).unionByName(new.select(*HISTORY_COLUMNS))


@returns_running_stream
def stream_snapshot_history(spark: SparkSession, root: str, state_dir: str | None = None,
                            trigger_interval: str | None = None
                            ) -> DataFrame:
    """Record type-2 history continuously: staging is snapshotted after every landing (whole seconds).

    A batch only adds its winning row per product and landing to the state.  The versions are
    worked out from these rows when the result is asked for, so they do not depend on how a
    landing's files are spread over batches or in which order they arrive.
    """
    state_dir = _state_dir(spark, "stream-history", state_dir)
    landings = EpochStore(spark, f"{state_dir}/landings")

    def process(batch: DataFrame, epoch: int) -> None:
        rows = cast_raw(batch).where(F.col(KEY).isNotNull()).select(*STAGING_COLUMNS[:-1], "ingested_at", "dt")
        second = F.date_trunc("second", parse_instant(F.col("ingested_at")))
        landings.write(dedupe_by_key(rows.withColumn("_at", second), [KEY, "_at"], _arrival_order()).drop("_at"), epoch)

    run_until_caught_up(spark, _stream(spark, root, RAW_PRODUCTS), "stream_snapshot_history",
                        process, f"{state_dir}/checkpoint", trigger_interval)
    wh = Warehouse(spark, root)
    history = distinct_versions(wh.table(PRODUCT_HISTORY), KEY).select(*HISTORY_COLUMNS)
    rows = landings.all_before()
    landed = parse_instant(F.col("ingested_at"))
    first, last = rows.agg(F.min(landed), F.max(landed)).first() if rows is not None else (None, None)
    if last is None:
        return history
    start = wh.table(CATALOG_CURRENT).select(F.col(KEY).cast("int").alias(KEY), *STAGING_COLUMNS[1:])
    open_versions = history.where(F.col("valid_to").isNull())
    states = _landing_states(rows, start, open_versions, first.replace(microsecond=0), last.replace(microsecond=0))
    return history.where(F.col("valid_to").isNotNull()).unionByName(_with_landings(open_versions, states))


@returns_running_stream
def stream_feed_category_stats(spark: SparkSession, root: str, state_dir: str | None = None,
                               trigger_interval: str | None = None
                               ) -> DataFrame:
    """Per-day, per-category feed statistics kept current as raw rows arrive.

    State is the surviving row per (dt, product), stored per day.  A batch
    merges its rows into the survivors of the days it touches and
    recomputes only those days' statistics, so late rows update their own
    day, untouched days are not rewritten, and a restart does not count
    anything twice.
    """
    state_dir = _state_dir(spark, "stream-feed-stats", state_dir)
    survivors_store = DayPartitionedStore(spark, f"{state_dir}/survivors")
    stats_store = DayPartitionedStore(spark, f"{state_dir}/stats")
    survivor_schema = T.StructType([f for f in _survivor_fields() if f.name != "dt"])
    stats_schema = T.StructType([T.StructField(n, t) for n, t in STATS_FIELDS])

    def process(batch: DataFrame, epoch: int) -> None:
        rows = cast_raw(batch)
        # The days of one batch: bounded by the calendar, so collected.
        days = [r[0] for r in rows.select("dt").distinct().collect() if r[0] is not None]
        if not days:
            return
        previous = survivors_store.read_days(survivor_schema, days, before=epoch)
        merged = rows if previous is None else rows.unionByName(previous.select(*rows.columns))
        survivors_store.write(day_survivors(merged), epoch, partition_by=["dt"])
        fresh = survivors_store.read_days(survivor_schema, days, before=epoch + 1)
        stats_store.write(category_stats(fresh, ["dt", "category"]), epoch, partition_by=["dt"])

    run_until_caught_up(spark, _stream(spark, root, RAW_PRODUCTS), "stream_feed_category_stats",
                        process, f"{state_dir}/checkpoint", trigger_interval)
    result = stats_store.read_days(stats_schema)
    cols = ["dt", "category", "product_count", "avg_price", "min_price", "max_price",
            "avg_rating"]
    if result is None:
        return spark.createDataFrame([], T.StructType(
            [T.StructField("dt", T.StringType())]
            + [T.StructField(n, t) for n, t in STATS_FIELDS])).select(*cols)
    return result.select(*cols)


STATS_FIELDS = [("category", T.StringType()), ("product_count", T.LongType()),
                ("avg_price", T.DoubleType()), ("min_price", T.DoubleType()),
                ("max_price", T.DoubleType()), ("avg_rating", T.DoubleType())]


def _survivor_fields():
    return [T.StructField("product_id", T.IntegerType()), T.StructField("title", T.StringType()),
            T.StructField("price", T.DoubleType()), T.StructField("category", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("rating_rate", T.DoubleType()),
            T.StructField("rating_count", T.IntegerType()),
            T.StructField("ingested_at", T.StringType()), T.StructField("dt", T.StringType())]


def _complete_aggregate(spark: SparkSession, stream_agg: DataFrame, name: str,
                        state_dir: str) -> DataFrame:
    """Run a streaming aggregation in complete mode, keeping the latest result."""
    store = EpochStore(spark, f"{state_dir}/result")

    def process(batch: DataFrame, epoch: int) -> None:
        store.write(batch, epoch)

    checkpoint = f"{state_dir}/checkpoint"
    query = (stream_agg.writeStream.outputMode("complete").foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return store.latest_before()


def stream_payload_error_counts(spark: SparkSession, root: str, state_dir: str | None = None
                                ) -> DataFrame:
    """Fetches, failures and unparseable bodies per UTC hour of fetch time.

    A native streaming aggregation over one-hour windows in complete mode:
    no row is dropped for lateness, and the state is one row per hour.
    """
    state_dir = _state_dir(spark, "stream-payload-errors", state_dir)
    checked = feed.with_parsed_body(_stream(spark, root, FEED_BATCHES)).drop("elements")
    ok = F.col("status") == feed.OK_STATUS
    agg = checked.groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum(F.when(~ok, 1).otherwise(0)).cast("bigint").alias("failed"),
        F.sum(F.when(ok & ~F.col("parses"), 1).otherwise(0)).cast("bigint").alias("unparseable"))
    result = _complete_aggregate(spark, agg, "stream_payload_error_counts", state_dir)
    return result.select(F.col("w.start").alias("window_start"), "fetches", "failed",
                         "unparseable")


def stream_landing_volume(spark: SparkSession, root: str, state_dir: str | None = None
                          ) -> DataFrame:
    """Raw rows landed per UTC hour of landing time, with days and late rows."""
    state_dir = _state_dir(spark, "stream-landing-volume", state_dir)
    raw = _stream(spark, root, RAW_PRODUCTS).withColumn(
        "_landed", parse_instant(F.col("ingested_at")))
    late = F.to_date("dt") < F.to_date("_landed")
    agg = raw.groupBy(F.window("_landed", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set("dt")).cast("bigint").alias("days"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_rows"))
    result = _complete_aggregate(spark, agg, "stream_landing_volume", state_dir)
    return result.select(F.col("w.start").alias("window_start"), "rows", "days", "late_rows")


@returns_running_stream
def stream_price_change_events(spark: SparkSession, root: str, state_dir: str | None = None,
                               trigger_interval: str | None = None
                               ) -> DataFrame:
    """A price change event whenever a product's day row shows a different price
    than its previous arrival.

    State is the price of each product's surviving row per day, stored per day: a later
    part of a landing, or a day landed again, replaces it.  Events follow from comparing
    these rows in order of landing, so they do not depend on how arrivals are grouped.
    """
    state_dir = _state_dir(spark, "stream-price-events", state_dir)
    survivors = DayPartitionedStore(spark, f"{state_dir}/day_prices")
    schema = T.StructType([T.StructField(KEY, T.IntegerType()), T.StructField("ingested_at", T.StringType()),
                           T.StructField("price", T.DoubleType())])

    def process(batch: DataFrame, epoch: int) -> None:
        rows = cast_raw(batch).where(F.col(KEY).isNotNull()).select(KEY, "dt", "ingested_at", "price")
        # The days of one batch: bounded by the calendar, so collected.
        days = [r.dt for r in rows.select("dt").distinct().collect()]
        if not days:
            return
        before = survivors.read_days(schema, days, before=epoch)
        rows = rows if before is None else rows.unionByName(before)
        # A survivor's price is decided before any text is compared.
        best = dedupe_by_key(rows, ["dt", KEY], [parse_instant(F.col("ingested_at")), "ingested_at", "price"])
        survivors.write(best, epoch, partition_by=["dt"])

    run_until_caught_up(spark, _stream(spark, root, RAW_PRODUCTS), "stream_price_change_events",
                        process, f"{state_dir}/checkpoint", trigger_interval)
    rows = survivors.read_days(schema)
    if rows is None:
        rows = spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("dt", T.StringType())]))
    order = Window.partitionBy(KEY).orderBy(parse_instant(F.col("ingested_at")), "dt")
    events = rows.withColumns({"old_price": F.lag("price").over(order), "_n": F.row_number().over(order)})
    return events.where((F.col("_n") > 1) & ~F.col("price").eqNullSafe(F.col("old_price"))).select(
        KEY, "dt", "ingested_at", "old_price", F.col("price").alias("new_price"))
