"""Type-2 slowly changing dimension history.

A history row is one version of a key: the source values it opened with,
``scd_id`` (MD5 of the key and start time), ``updated_at`` and
``valid_from`` (the snapshot time it opened) and ``valid_to`` (the
snapshot time it closed, NULL while open).  Only the open version of a
key is compared with a new snapshot, so a value going A, B, A makes three
versions.  Closed rows never enter a join: a snapshot shuffles only the
open versions and the source.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.functions import differing_columns, same_values, scd_id


def _ts(at: datetime | str | Column) -> Column:
    if isinstance(at, Column):
        return at
    return F.lit(at).cast("timestamp")


def distinct_versions(history: DataFrame, key: str | None = None) -> DataFrame:
    """Each stored row once: a repeated export's copies collapse.

    With ``key`` the rows are hash-partitioned by it first, so the
    deduplication and a following join or window on the key share one
    shuffle.
    """
    if key is not None:
        history = history.repartition(key)
    return history.dropDuplicates()


def scd2_init(source: DataFrame, key: str, at) -> DataFrame:
    """First snapshot: every source row opens one version at ``at``."""
    t = _ts(at)
    return source.select(
        F.col(key).cast("bigint").alias(key),
        *[F.col(c) for c in source.columns if c != key],
        scd_id(F.col(key), t).alias("scd_id"),
        t.alias("updated_at"), t.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )


def versions_valid_at(history: DataFrame, t) -> DataFrame:
    """Versions valid at instant ``t``: started at or before, not closed by then."""
    at = _ts(t)
    return history.where((F.col("valid_from") <= at)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def scd2_changes(history_open: DataFrame, source: DataFrame, key: str,
                 tracked: Sequence[str]) -> DataFrame:
    """Label each source key ``new``, ``changed`` or ``unchanged``.

    Compared with its open version on the tracked columns, NULL-safely;
    ``changed_columns`` lists the differing tracked columns in order.
    """
    o = history_open.select(F.col(key).alias("_ok"), *[F.col(c).alias(f"_o_{c}") for c in tracked])
    j = source.join(o, F.col(key) == F.col("_ok"), "left")
    left = [F.col(c) for c in tracked]
    right = [F.col(f"_o_{c}") for c in tracked]
    has_open = F.col("_ok").isNotNull()
    return j.select(
        F.col(key).cast("bigint").alias(key),
        F.when(~has_open, "new").when(same_values(left, right), "unchanged")
        .otherwise("changed").alias("change"),
        F.when(has_open, differing_columns(tracked, left, right))
        .otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def repair_open_versions(history: DataFrame, key: str) -> DataFrame:
    """Close versions whose end was lost: an open version that is not the
    key's latest ends where the key's next version starts.

    Afterwards each key has at most one open version and its intervals
    are contiguous; no other value changes.
    """
    w = Window.partitionBy(key).orderBy("valid_from", "scd_id")
    nxt = F.lead("valid_from").over(w)
    return history.withColumn("valid_to", F.when(F.col("valid_to").isNull(), nxt)
                              .otherwise(F.col("valid_to")))


def scd2_apply(history: DataFrame, source: DataFrame, key: str,
               tracked: Sequence[str], at) -> DataFrame:
    """Apply one snapshot of ``source`` (one row per key) taken at ``at``.

    Per source key: with no open version a version opens; if the open
    version differs on a tracked column it closes at ``at`` and a version
    opens; otherwise nothing changes and untracked columns keep their old
    values.  Open versions of keys missing from the source stay open.  When
    a dirty history holds several open versions of a key, the latest one
    (by valid_from) is the open version; the others are left as they are
    (see :func:`repair_open_versions`).  The job fails when ``at`` is not
    after the start of a version it closes.

    Closed versions pass through untouched.  The latest open version of
    each key is found by an aggregate where the rows are already
    partitioned, the one-row-per-key result is joined with the source, and
    the versions to close are marked through the changed keys.
    """
    t = _ts(at)
    columns = history.columns
    values = [c for c in columns if c not in ("scd_id", "updated_at", "valid_from", "valid_to")]
    open_ = history.where(F.col("valid_to").isNull())
    closed = history.where(F.col("valid_to").isNotNull())

    latest = F.max(F.struct(F.col("valid_from"), F.col("scd_id"),
                            *[F.col(c) for c in tracked])).alias("_o")
    summary = open_.groupBy(F.col(key).alias("_ok")).agg(latest)
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in values], F.lit(True).alias("_s"))
    j = summary.join(s, F.col("_ok") == F.col(f"_s_{key}"), "full_outer")
    o_present = F.col("_ok").isNotNull()
    s_present = F.col("_s").isNotNull()
    differs = ~same_values([F.col(f"_o.{c}") for c in tracked],
                           [F.col(f"_s_{c}") for c in tracked])
    changed = o_present & s_present & differs
    opens = s_present & (~o_present | changed)

    new_fields = []
    for c in columns:
        if c in values:
            new_fields.append(F.col(f"_s_{c}").cast(history.schema[c].dataType).alias(c))
        elif c == "scd_id":
            new_fields.append(scd_id(F.col(f"_s_{key}"), t).alias(c))
        elif c in ("updated_at", "valid_from"):
            new_fields.append(t.alias(c))
        else:
            new_fields.append(F.lit(None).cast("timestamp").alias(c))
    opened = j.where(opens).select(*new_fields)

    closing = j.where(changed).select(F.col("_ok").alias("_ck"), F.col("_o.scd_id").alias("_cid"))
    marked = open_.join(closing, (F.col(key) == F.col("_ck")) & (F.col("scd_id") == F.col("_cid")),
                        "left")
    closing_to = F.when(F.col("valid_from") >= t, F.raise_error(F.concat(
        F.lit("snapshot time is not after the open version's start for key "),
        F.col(key).cast("string")))).otherwise(t)
    old_open = marked.select(*[F.when(F.col("_ck").isNotNull(), closing_to)
                               .otherwise(F.col(c)).alias(c) if c == "valid_to" else F.col(c)
                               for c in columns])
    return closed.unionByName(old_open).unionByName(opened)


def version_history(history: DataFrame, key: str, value, columns: Sequence[str]) -> DataFrame:
    """The versions of one key, oldest first, numbered 1, 2, ... by valid_from."""
    rows = distinct_versions(history.where(F.col(key) == F.lit(value)))
    w = Window.partitionBy(key).orderBy("valid_from", "valid_to")
    return (rows.withColumn("version", F.row_number().over(w))
            .select(*columns).orderBy("valid_from"))
