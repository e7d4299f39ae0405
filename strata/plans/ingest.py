"""Ingestion jobs: feed pages to raw rows, raw days to the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.catalog import (CATALOG_CURRENT, FEED_BATCHES, FEED_EXTRA_MEMBERS, KEY,
                            PRICE_CORRECTIONS, RAW_COLUMNS, RAW_PRODUCTS, STAGING_COLUMNS,
                            UPSERT_COMPARED)
from strata.functions import same_values
from strata.functions.numeric import INT32_MAX, INT32_MIN
from strata.operators.dedupe import dedupe_by_key
from strata.operators.merge import latest_per_key, upsert
from strata.operators.projection import lookup_key, stamp_batch
from strata.plans.common import Warehouse, day, instant, log, save
from strata.plans.steps import cast_raw, day_survivors, raw_day_to_staging as upsert_raw_day
from strata.plans.steps import survivor_order, utc
from strata.session import ensure_utc, fresh_path
from strata.sources import feed
from strata.sources.layer import extend_schema, quoted, stored_schema
from strata.sources.raw import (MissingDayError, extra_fields, raw_schema, read_raw_day as raw_day, read_raw_layer,
                                start_raw_layer)
from strata.sources.sinks import replace_days, write_table

FEED_ROW_COLUMNS = ["id", "title", "price", "description", "category", "image", "rating"]


def parse_feed_payloads(spark: SparkSession, root: str,
                        quarantine: str | None = None) -> DataFrame:
    """Every successful fetch's product rows, with the fetch they came from.

    Bodies that are not JSON arrays of objects yield no rows; they are
    listed by batch_id in ``quarantine`` (a fresh location by default).
    """
    wh = Warehouse(spark, root)
    batches = wh.table(FEED_BATCHES)
    bad = feed.unparseable_pages(batches)
    bad_rows = write_table(bad, quarantine or fresh_path(spark, "feed_quarantine"))
    log.info("parse_feed_payloads: %d unparseable bodies quarantined", bad_rows)
    rows = feed.parse_feed_payloads(batches)
    return rows.select("batch_id", "ds", "page", *FEED_ROW_COLUMNS)


def payload_rows(batches: DataFrame, extras=(), at=None) -> DataFrame:
    """Raw rows of the latest successful fetch of each page, labelled ``dt = ds``.

    They are stamped as ISO text with ``at``, by default 01:00 UTC of their day.
    """
    latest = feed.with_parsed_body(feed.latest_fetch_per_page(batches))
    rows = feed.explode_products(latest, ["ds"], extras)
    landed = F.lit(instant(at)) if at else F.to_timestamp(F.concat(F.col("ds"), F.lit(" 01:00:00")))
    return stamp_batch(rows, "ingested_at", landed.cast("timestamp"), iso=True).withColumnRenamed("ds", "dt")


def land_feed_days(spark: SparkSession, batches: DataFrame, raw_root: str, at=None,
                   days: list[str] | None = None) -> dict[str, int]:
    """Land feed days (all of the given pages' by default) in the raw layer and count each day's rows.

    Each day's own partition is replaced, also by nothing; other days stay as they are.
    Members that the layer does not know yet are added to its stored schema first, so all
    readers see them.  Unparseable bodies are quarantined with their batch_id and page.
    """
    ensure_utc(spark)
    if days is None:
        days = sorted(r.ds for r in batches.select("ds").distinct().collect())  # one per calendar day
    batches = batches.where(F.col("ds").isin(days))
    ok = feed.with_parsed_body(batches.where(F.col("status") == feed.OK_STATUS))
    schema = extend_schema(spark, raw_root, raw_schema(FEED_EXTRA_MEMBERS), feed.extra_members(ok))
    replace_days(feed.unparseable_pages(batches).withColumnRenamed("ds", "dt"), f"{raw_root}_quarantine", days)
    replace_days(payload_rows(batches, extra_fields(schema), at), raw_root, days)
    counts = {r.dt: r["count"] for r in read_raw_layer(spark, raw_root).where(F.col("dt").isin(days))
              .groupBy("dt").count().collect()}
    return {ds: counts.get(ds, 0) for ds in days}


def land_feed_payloads(spark: SparkSession, root: str, ds="2026-04-01", at=None,
                       raw_root: str | None = None) -> DataFrame:
    """Land one feed day's pages as raw partition ``dt=ds`` and return it.

    Only the day's own partition is replaced; an empty day leaves it empty.
    Unparseable bodies are quarantined with their batch_id and page.
    Members beyond the fixed schema are kept as text columns.
    """
    ds = day(ds)
    wh = Warehouse(spark, root)
    raw_root = raw_root or fresh_path(spark, "raw")
    landed = land_feed_days(spark, wh.table(FEED_BATCHES), raw_root, at, [ds])
    log.info("land_feed_payloads: %d rows landed for %s", landed[ds], ds)
    return read_raw_layer(spark, raw_root).where(F.col("dt") == F.lit(ds))


def extend_raw_layer(spark: SparkSession, root: str, raw_root: str | None = None) -> DataFrame:
    """Land every fetched feed day beside the days already landed and read the whole layer back.

    The stored days are copied once to ``raw_root`` (a fresh location by default), or left
    where they are if ``raw_root`` holds a raw layer already.  A day landed without a member
    that other days have has NULL there.
    """
    wh = Warehouse(spark, root)
    raw_root = raw_root or fresh_path(spark, "raw")
    if stored_schema(spark, raw_root) is None:
        start_raw_layer(wh.table(RAW_PRODUCTS), raw_root)
    landed = land_feed_days(spark, wh.table(FEED_BATCHES), raw_root)
    log.info("extend_raw_layer: rows landed per day: %s", landed)
    return read_raw_layer(spark, raw_root)


def feed_day_to_staging(spark: SparkSession, root: str, ds="2026-04-01", at=None,
                        staging_target: str | None = None) -> DataFrame:
    """One feed day from fetched pages straight into a new staging table.

    Lands ``dt=ds`` (stamped ds 01:00 UTC), then casts, deduplicates and
    upserts it into the staging table with ``at`` (default ds 02:00 UTC).
    Fails when the day has no successful page that parses.
    """
    ds = day(ds)
    at = instant(at or f"{ds} 02:00:00")
    wh = Warehouse(spark, root)
    day_batches = wh.table(FEED_BATCHES).where((F.col("ds") == F.lit(ds))
                                               & (F.col("status") == feed.OK_STATUS))
    parsing = feed.with_parsed_body(day_batches).where(F.col("parses"))
    if parsing.limit(1).count() == 0:
        raise MissingDayError(f"feed day {ds} has no successful page that parses")
    landed = land_feed_payloads(spark, root, ds, utc(ds, 1))
    staging = upsert_raw_day(wh.table(CATALOG_CURRENT), landed, at)
    return save(spark, staging.select(*STAGING_COLUMNS), "staging", staging_target)


def read_raw_day(spark: SparkSession, root: str, ds="2026-02-15") -> DataFrame:
    """Every raw row landed for ``ds``, unchanged; fails for a day never landed."""
    wh = Warehouse(spark, root)
    rows = raw_day(wh.table(RAW_PRODUCTS), day(ds))
    others = [quoted(c) for c in rows.columns if c not in RAW_COLUMNS]
    return rows.select(*RAW_COLUMNS[:-2], *others, *RAW_COLUMNS[-2:])


def cast_raw_to_staging(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows selected, renamed and cast to staging types, values uncleaned."""
    wh = Warehouse(spark, root)
    return cast_raw(wh.table(RAW_PRODUCTS))


def dedupe_raw_by_product(spark: SparkSession, root: str) -> DataFrame:
    """One cast raw row per (dt, product_id), survivor by a fixed order."""
    wh = Warehouse(spark, root)
    survivors = day_survivors(cast_raw(wh.table(RAW_PRODUCTS)))
    return survivors.select("dt", *STAGING_COLUMNS[:-1], "ingested_at")


def raw_day_to_staging(spark: SparkSession, root: str, ds="2026-02-15", at=None,
                       staging_target: str | None = None) -> DataFrame:
    """Cast, deduplicate and upsert one landed raw day into a new staging table.

    Day rows whose id is NULL or outside the 32-bit range are set aside
    next to the new table; a day never landed fails the job.
    """
    ds = day(ds)
    at = instant(at or f"{ds} 02:00:00")
    wh = Warehouse(spark, root)
    day_rows = raw_day(wh.table(RAW_PRODUCTS), ds)
    target = staging_target or fresh_path(spark, "staging")
    rejected = day_rows.where(F.col("id").isNull() | ~F.col("id").between(INT32_MIN, INT32_MAX))
    n_rejected = write_table(rejected, f"{target}_rejected")
    log.info("raw_day_to_staging: %d day rows set aside", n_rejected)
    staging = upsert_raw_day(wh.table(CATALOG_CURRENT), day_rows, at)
    return save(spark, staging.select(*STAGING_COLUMNS), "staging", target)


def latest_landed_rows(cast_rows: DataFrame) -> DataFrame:
    """Per product, the surviving row of its latest landed day (one aggregate).

    Ordering by ``dt`` first and then by the day's survivor order picks the
    same row as deduplicating each day and keeping the latest day.
    """
    rows = cast_rows.where(F.col(KEY).isNotNull()).select(KEY, *STAGING_COLUMNS[1:-1],
                                                          "ingested_at", "dt")
    best = dedupe_by_key(rows, [KEY], ["dt"] + survivor_order())
    return best.select(KEY, *STAGING_COLUMNS[1:-1], "dt")


def bulk_upsert_staging(spark: SparkSession, root: str,
                        staging_target: str | None = None) -> DataFrame:
    """All landed raw days merged into staging at once, as if applied in date order.

    Each product takes its latest day's survivor, stamped at that day's
    02:00 UTC; products seen on no day keep their staging row.
    """
    wh = Warehouse(spark, root)
    latest = latest_landed_rows(cast_raw(wh.table(RAW_PRODUCTS)))
    source = latest.withColumn(
        "stg_updated_at", F.to_timestamp(F.concat(F.col("dt"), F.lit(" 02:00:00")))
    ).select(*STAGING_COLUMNS)
    current = wh.table(CATALOG_CURRENT).select(F.col(KEY).cast("int").alias(KEY),
                                               *STAGING_COLUMNS[1:])
    return save(spark, upsert(current, source, [KEY]), "staging", staging_target)


def corrections_due(corrections: DataFrame, as_of) -> DataFrame:
    """Per product, the winning complete correction requested before ``as_of``:
    latest requested_at, ties to the highest fix_id."""
    due = corrections.where(F.col("price").isNotNull()
                            & (F.col("requested_at") < F.lit(instant(as_of)).cast("timestamp")))
    return latest_per_key(due, [KEY], ["requested_at", "fix_id"], ["price", "fix_id"])


def apply_corrections(staging: DataFrame, winners: DataFrame) -> DataFrame:
    """Staging with corrected prices; every other column, load time included, kept."""
    w = winners.select(F.col(KEY).alias("_fix_key"), F.col("price").alias("_fix_price"))
    joined = staging.join(w, staging[KEY] == w["_fix_key"], "left")
    return joined.select(*[F.when(F.col("_fix_key").isNotNull(), F.col("_fix_price"))
                           .otherwise(F.col("price")).alias("price") if c == "price"
                           else F.col(c) for c in STAGING_COLUMNS])


def apply_price_corrections(spark: SparkSession, root: str, as_of="2026-04-01 00:00:00",
                            staging_target: str | None = None) -> DataFrame:
    """Operators' manual price fixes applied to staging; load times untouched.

    Corrections that match no staging product change nothing and are
    listed next to the corrected table.
    """
    wh = Warehouse(spark, root)
    staging = wh.table(CATALOG_CURRENT)
    winners = corrections_due(wh.table(PRICE_CORRECTIONS), as_of)
    target = staging_target or fresh_path(spark, "staging")
    unmatched = winners.join(staging.select(KEY).where(F.col(KEY).isNotNull()), KEY, "left_anti")
    log.info("apply_price_corrections: %d corrections matched no product",
             write_table(unmatched, f"{target}_unmatched_corrections"))
    return save(spark, apply_corrections(staging, winners), "staging", target)


def staging_upsert_audit(spark: SparkSession, root: str, ds="2026-02-15") -> DataFrame:
    """What one day's upsert does to staging, as one row of counts.

    Every count comes from one aggregate over labelled rows, so the audit
    is a single plan with no driver-side arithmetic.
    """
    ds = day(ds)
    wh = Warehouse(spark, root)
    cast_rows = cast_raw(raw_day(wh.table(RAW_PRODUCTS), ds))
    survivors = day_survivors(cast_rows)
    staging = wh.table(CATALOG_CURRENT)
    cur = staging.where(F.col(KEY).isNotNull()).select(
        F.col(KEY).alias("_k"), *[F.col(c).alias(f"_c_{c}") for c in UPSERT_COMPARED])
    same = same_values([F.col(c) for c in UPSERT_COMPARED],
                       [F.col(f"_c_{c}") for c in UPSERT_COMPARED])
    # A survivor counts once even when staging repeats its product id.
    matched = (survivors.join(cur, F.col(KEY) == F.col("_k"), "left").groupBy(KEY)
               .agg(F.max(F.col("_k").isNotNull()).alias("_hit"),
                    F.max(F.col("_k").isNotNull() & ~same).alias("_differs")))
    labels = [
        cast_rows.select(F.when(F.col(KEY).isNull(), "rejected")
                         .otherwise("day_row").alias("kind")),
        matched.select(F.when(~F.col("_hit"), "inserted")
                       .when(F.col("_differs"), "updated").otherwise("touched").alias("kind")),
        staging.join(survivors.select(KEY), KEY, "left_anti").select(F.lit("untouched").alias("kind")),
    ]
    kinds = labels[0].unionByName(labels[1]).unionByName(labels[2])

    def n(kind):
        return F.sum(F.when(F.col("kind") == kind, 1).otherwise(0)).cast("bigint")
    survivors_n = n("inserted") + n("touched") + n("updated")
    return kinds.agg(
        F.lit(ds).alias("ds"), n("rejected").alias("rejected"),
        (n("day_row") - survivors_n).alias("duplicates_dropped"),
        n("inserted").alias("inserted"), n("updated").alias("updated"),
        n("touched").alias("touched"), n("untouched").alias("untouched"))


def current_price_lookup(spark: SparkSession, root: str, product_id=7) -> DataFrame:
    """Product id and stored price of the staging rows of one product."""
    wh = Warehouse(spark, root)
    return lookup_key(wh.table(CATALOG_CURRENT), KEY, int(product_id), [KEY, "price"])
