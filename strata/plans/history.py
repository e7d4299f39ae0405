"""History jobs: snapshots, audits, point-in-time views and change events.

Analyses that order a product's versions first hash-partition the
distinct versions by product id; deduplication, window functions and
per-product aggregates then share that one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from strata.catalog import (CATALOG_CURRENT, HISTORY_COLUMNS, KEY, PRICE_CORRECTIONS,
                            PRODUCT_HISTORY, STAGING_COLUMNS, TRACKED)
from strata.functions import differing_columns, same_values, scd_id
from strata.operators.dedupe import dedupe_by_key
from strata.operators.projection import current_versions
from strata.operators.scd2 import (distinct_versions, scd2_changes, scd2_init, version_history,
                                   versions_valid_at)
from strata.plans.common import Warehouse, day, instant, log, save
from strata.plans.ingest import apply_corrections, corrections_due
from strata.plans.stats import version_days
from strata.plans.steps import snapshot, snapshot_source
from strata.session import fresh_path
from strata.sources.sinks import write_table


def versions_by_product(history: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct versions (``scd_id`` plus ``columns``), hash-partitioned by product.

    Copies of a row share its scd_id, so deduplicating the projection is
    deduplicating the rows; the partitioning on product id also serves
    every later per-product window or aggregate without another shuffle.
    """
    cols = list(dict.fromkeys([KEY, "scd_id", *columns]))
    return history.select(*cols).repartition(KEY).dropDuplicates()


def latest_versions(versions: DataFrame, *per: str) -> DataFrame:
    """One version per product (and ``per``): the one that started last.

    Copies collapse, and so do versions that overlap because an end was lost.
    """
    return dedupe_by_key(versions, [KEY, *per], ["valid_from", "scd_id"])


def snapshot_product_history(spark: SparkSession, root: str, at="2026-02-15 03:00:00",
                             target: str | None = None) -> DataFrame:
    """Staging applied to the type-2 history at ``at``, written to a new location.

    Reapplying the same staging adds no version; a snapshot time not after
    a closed version's start fails the job.
    """
    wh = Warehouse(spark, root)
    history = snapshot(wh.table(PRODUCT_HISTORY), wh.table(CATALOG_CURRENT), instant(at))
    return save(spark, history.select(*HISTORY_COLUMNS), "history", target)


def scd2_initial_load(spark: SparkSession, root: str, at="2026-02-15 03:00:00") -> DataFrame:
    """A new history: each staging product opens one version at ``at``."""
    wh = Warehouse(spark, root)
    source = wh.table(CATALOG_CURRENT).where(F.col(KEY).isNotNull()).select(*STAGING_COLUMNS)
    return scd2_init(source, KEY, instant(at)).select(*HISTORY_COLUMNS)


def scd2_change_set(spark: SparkSession, root: str) -> DataFrame:
    """Each staging product labelled new, changed or unchanged with the changed columns."""
    wh = Warehouse(spark, root)
    open_versions = latest_versions(current_versions(wh.table(PRODUCT_HISTORY))
                                    .select(KEY, "valid_from", "scd_id", *TRACKED))
    source = snapshot_source(wh.table(CATALOG_CURRENT))
    return scd2_changes(open_versions, source, KEY, TRACKED)


def current_product_versions(spark: SparkSession, root: str) -> DataFrame:
    """The open versions as stored (copies included)."""
    wh = Warehouse(spark, root)
    return current_versions(wh.table(PRODUCT_HISTORY)).select(*HISTORY_COLUMNS)


def corrected_history_snapshot(spark: SparkSession, root: str, at="2026-04-01 03:00:00",
                               staging_target: str | None = None,
                               history_target: str | None = None) -> DataFrame:
    """Pending price corrections applied to staging, then snapshotted at ``at``.

    A correction to the price a product already has opens no version.
    """
    at = instant(at)
    wh = Warehouse(spark, root)
    corrected = apply_corrections(wh.table(CATALOG_CURRENT),
                                  corrections_due(wh.table(PRICE_CORRECTIONS), at))
    staging = save(spark, corrected, "staging", staging_target)
    history = snapshot(wh.table(PRODUCT_HISTORY), staging, at)
    return save(spark, history.select(*HISTORY_COLUMNS), "history", history_target)


def repair_history_duplicates(spark: SparkSession, root: str,
                              target: str | None = None) -> DataFrame:
    """Each distinct history row once, written to a new location.

    Rows sharing an scd_id but differing elsewhere are all kept and listed
    next to the repaired table.
    """
    wh = Warehouse(spark, root)
    repaired = distinct_versions(wh.table(PRODUCT_HISTORY))
    target = target or fresh_path(spark, "history")
    result = save(spark, repaired, "history", target)
    conflicts = result.join(result.groupBy("scd_id").count().where(F.col("count") > 1)
                            .select("scd_id"), "scd_id", "left_semi")
    log.info("repair_history_duplicates: %d rows share an scd_id with a different row",
             write_table(conflicts, f"{target}_conflicts"))
    return result


def history_changes(history: DataFrame, since, until) -> DataFrame:
    """Distinct versions opened or closed in (since, until], with ``op`` telling which."""
    lo, hi = (F.lit(instant(t)).cast("timestamp") for t in (since, until))
    opened = (F.col("valid_from") > lo) & (F.col("valid_from") <= hi)
    closed = (F.col("valid_to") > lo) & (F.col("valid_to") <= hi)
    return distinct_versions(history.where(opened | closed)).select(
        *HISTORY_COLUMNS, F.when(opened, "open").otherwise("close").alias("op"))


def incremental_history_export(spark: SparkSession, root: str, since="2026-02-01 00:00:00",
                               until="2026-02-15 00:00:00", serving: str | None = None,
                               serving_target: str | None = None) -> DataFrame:
    """History rows opened or closed in (since, until], tagged ``open`` or ``close``.

    Replacing the serving rows with the same scd_id by these rows brings a
    copy taken at ``since`` up to date as of ``until``; given the stored
    serving copy ``serving``, the refreshed copy is written to
    ``serving_target`` (a fresh location by default).
    """
    rows = history_changes(Warehouse(spark, root).table(PRODUCT_HISTORY), since, until)
    if serving is not None:
        refreshed = upsert_by_scd_id(spark.read.parquet(serving), rows)
        save(spark, refreshed, "serving_history", serving_target, sort_by=[KEY, "valid_from"])
    return rows


def upsert_by_scd_id(serving: DataFrame, changes: DataFrame) -> DataFrame:
    """Serving history with the exported rows replacing those sharing an scd_id."""
    changes = changes.select(*HISTORY_COLUMNS)
    kept = serving.join(changes.select("scd_id"), "scd_id", "left_anti")
    return kept.select(*HISTORY_COLUMNS).unionByName(changes)


def product_version_history(spark: SparkSession, root: str, product_id=7) -> DataFrame:
    """The versions of one product, oldest first, numbered from 1."""
    wh = Warehouse(spark, root)
    return version_history(wh.table(PRODUCT_HISTORY), KEY, int(product_id),
                           [KEY, F.col("version").cast("int").alias("version"), "price",
                            "valid_from", "valid_to"])


def expected_scd_id() -> Column:
    return scd_id(F.col(KEY), F.col("valid_from"))


def scd_id_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored against recomputed surrogate id for each distinct version."""
    wh = Warehouse(spark, root)
    rows = distinct_versions(wh.table(PRODUCT_HISTORY))
    return rows.select("scd_id", KEY, "valid_from", expected_scd_id().alias("expected_scd_id"),
                       F.col("scd_id").eqNullSafe(expected_scd_id()).alias("matches"))


def catalog_as_of(spark: SparkSession, root: str, t="2026-02-01 00:00:00") -> DataFrame:
    """The catalogue at instant ``t``: each product's version valid then."""
    wh = Warehouse(spark, root)
    valid = latest_versions(versions_valid_at(wh.table(PRODUCT_HISTORY), instant(t)))
    return valid.select(*STAGING_COLUMNS[:-1], "valid_from")


class HistoryIntegrityError(RuntimeError):
    """The type-2 history breaks one of its invariants."""


INTEGRITY_CHECKS = ["repeated_rows", "duplicate_scd_id", "open_versions", "bad_interval",
                    "gap_or_overlap", "updated_at_mismatch", "scd_id_mismatch"]


def integrity_report(history: DataFrame) -> DataFrame:
    """Seven (check_name, violations) rows over the history."""
    distinct = history.repartition(KEY).dropDuplicates()
    w = Window.partitionBy(KEY).orderBy("valid_from", "scd_id")
    flagged = distinct.withColumn("_next_from", F.lead("valid_from").over(w))

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
    row_checks = flagged.agg(
        count_if(F.col("valid_to") <= F.col("valid_from")).alias("bad_interval"),
        count_if(F.col("valid_to").isNotNull() & F.col("_next_from").isNotNull()
                 & (F.col("valid_to") != F.col("_next_from"))).alias("gap_or_overlap"),
        count_if(~F.col("updated_at").eqNullSafe(F.col("valid_from"))).alias("updated_at_mismatch"),
        count_if(~F.col("scd_id").eqNullSafe(expected_scd_id())).alias("scd_id_mismatch"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    opens = (distinct.groupBy(KEY).agg(count_if(F.col("valid_to").isNull()).alias("n"))
             .agg(count_if(F.col("n") != 1).alias("open_versions")))
    dup_ids = (distinct.groupBy("scd_id").count()
               .agg(count_if(F.col("count") > 1).alias("duplicate_scd_id")))
    total = history.agg(F.count(F.lit(1)).alias("_all"))

    def rows(df, names):
        return df.select(F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"),
                                                      F.col(n).alias("violations"))
                                             for n in names])).alias("r")).select("r.*")
    repeated = (total.unionByName(row_checks.select(F.negative("_distinct").alias("_all")))
                .agg(F.sum("_all").cast("bigint").alias("repeated_rows")))
    parts = [rows(repeated, ["repeated_rows"]), rows(dup_ids, ["duplicate_scd_id"]),
             rows(opens, ["open_versions"]),
             rows(row_checks, ["bad_interval", "gap_or_overlap", "updated_at_mismatch",
                               "scd_id_mismatch"])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def history_integrity_check(spark: SparkSession, root: str, gate: bool = False,
                            target: str | None = None) -> DataFrame:
    """Validate the history: seven checks with how many items violate each.

    As a ``gate`` the job fails when a check other than repeated_rows is violated.
    The report is stored first, so a failed run still leaves it for inspection.
    """
    wh = Warehouse(spark, root)
    report = save(spark, integrity_report(wh.table(PRODUCT_HISTORY)), "integrity_report", target)
    bad = {r["check_name"]: r["violations"] for r in report.collect()
           if r["check_name"] != "repeated_rows" and r["violations"]} if gate else {}
    if bad:
        raise HistoryIntegrityError(f"history violates: {bad}")
    return report


def staging_history_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Products whose staging row and open version disagree or exist on one side only."""
    wh = Warehouse(spark, root)
    staging = snapshot_source(wh.table(CATALOG_CURRENT)).select(KEY, *TRACKED)
    opened = latest_versions(current_versions(wh.table(PRODUCT_HISTORY))
                             .select(KEY, "valid_from", "scd_id", *TRACKED))
    o = opened.select(F.col(KEY).alias("_ok"), *[F.col(c).alias(f"_o_{c}") for c in TRACKED])
    j = staging.join(o, F.col(KEY) == F.col("_ok"), "full_outer")
    left = [F.col(c) for c in TRACKED]
    right = [F.col(f"_o_{c}") for c in TRACKED]
    in_s, in_h = F.col(KEY).isNotNull(), F.col("_ok").isNotNull()
    issue = (F.when(in_s & ~in_h, "missing_in_history")
             .when(~in_s & in_h, "missing_in_staging")
             .when(~same_values(left, right), "tracked_mismatch"))
    empty = F.array().cast("array<string>")
    return (j.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select(F.coalesce(F.col(KEY), F.col("_ok")).cast("bigint").alias(KEY), "issue",
                    F.when(F.col("issue") == "tracked_mismatch",
                           differing_columns(TRACKED, left, right)).otherwise(empty)
                    .alias("mismatched_columns")))


def version_churn_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per category: distinct products, versions and closed versions in the history."""
    wh = Warehouse(spark, root)
    rows = distinct_versions(wh.table(PRODUCT_HISTORY).select(KEY, "scd_id", "category",
                                                              "valid_to"))
    return rows.groupBy("category").agg(
        F.countDistinct(KEY).alias("products"),
        F.count(F.lit(1)).alias("versions"),
        F.count("valid_to").alias("closed_versions"))


def price_history_daily(spark: SparkSession, root: str, start="2026-01-01",
                        end="2026-02-14") -> DataFrame:
    """One price per product per day from the version valid at the day's end."""
    wh = Warehouse(spark, root)
    versions = distinct_versions(wh.table(PRODUCT_HISTORY).select(
        KEY, "scd_id", "price", "category", "valid_from", "valid_to"), KEY)
    days = latest_versions(version_days(versions, day(start), day(end)), "agg_date")
    return days.select(KEY, F.col("agg_date").alias("day"), "price", "category", "scd_id")


def _ordered_versions(history: DataFrame, columns: list[str]) -> tuple[DataFrame, Window]:
    versions = versions_by_product(history, ["valid_from", *columns])
    return versions, Window.partitionBy(KEY).orderBy("valid_from", "scd_id")


def price_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Every version whose price differs from the previous version's (NULL-safe)."""
    wh = Warehouse(spark, root)
    v, w = _ordered_versions(wh.table(PRODUCT_HISTORY), ["price"])
    v = v.withColumn("_n", F.row_number().over(w)).withColumn("old_price", F.lag("price").over(w))
    return v.where((F.col("_n") > 1) & ~F.col("price").eqNullSafe(F.col("old_price"))).select(
        KEY, F.col("valid_from").alias("changed_at"), "old_price",
        F.col("price").alias("new_price"))


def category_move_events(spark: SparkSession, root: str) -> DataFrame:
    """Every version whose category differs from the previous version's (exactly)."""
    wh = Warehouse(spark, root)
    v, w = _ordered_versions(wh.table(PRODUCT_HISTORY), ["category"])
    v = (v.withColumn("_n", F.row_number().over(w))
         .withColumn("old_category", F.lag("category").over(w)))
    return v.where((F.col("_n") > 1) & ~F.col("category").eqNullSafe(F.col("old_category"))).select(
        KEY, F.col("valid_from").alias("moved_at"), "old_category",
        F.col("category").alias("new_category"))


def price_reverts(spark: SparkSession, root: str) -> DataFrame:
    """Versions whose price returns to a value held before, not by the previous version.

    Because such a version's price differs from the previous one, "held by
    some earlier version" is just "the earliest version with this price
    started earlier" - a windowed minimum, with no pairing of versions.
    """
    wh = Warehouse(spark, root)
    v, w = _ordered_versions(wh.table(PRODUCT_HISTORY), ["price"])
    by_price = Window.partitionBy(KEY, "price")
    v = (v.withColumn("_n", F.row_number().over(w))
         .withColumn("_prev", F.lag("price").over(w))
         .withColumn("first_held_at", F.min("valid_from").over(by_price)))
    reverted = (F.col("price").isNotNull() & (F.col("_n") > 1)
                & ~F.col("price").eqNullSafe(F.col("_prev"))
                & (F.col("first_held_at") < F.col("valid_from")))
    return v.where(reverted).select(KEY, F.col("valid_from").alias("reverted_at"), "price",
                                    "first_held_at")


def stale_open_versions(spark: SparkSession, root: str) -> DataFrame:
    """Open versions that are not their product's latest version.

    Such a row lost its end: a later version of the product exists.  Each
    is listed with ``repaired_valid_to``, the start of the product's next
    version, which is where a replay closes it.  One shuffle by product
    serves the deduplication and the window.
    """
    wh = Warehouse(spark, root)
    rows = distinct_versions(wh.table(PRODUCT_HISTORY), KEY)
    w = Window.partitionBy(KEY).orderBy("valid_from", "scd_id")
    flagged = rows.withColumn("repaired_valid_to", F.lead("valid_from").over(w))
    return flagged.where(F.col("valid_to").isNull() & F.col("repaired_valid_to").isNotNull()) \
        .select(KEY, "scd_id", "valid_from", "repaired_valid_to")
