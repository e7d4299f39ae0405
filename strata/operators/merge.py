"""Merges without a table format: anti join plus union."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type-1 merge: matched keys take the source row, new keys are inserted,
    other target rows stay.

    Keys match by plain equality, so target rows with a NULL key are kept.
    The anti join lets adaptive execution broadcast the source keys when
    their measured size is small and shuffle both sides otherwise.
    """
    source = source.select(*target.columns)
    kept = target.join(source.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(source)


def merge_null_safe(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`upsert` but NULL keys match NULL keys (one row per key)."""
    incoming = incoming.select(*existing.columns)
    inc_keys = incoming.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = c if cond is None else cond & c
    kept = existing.join(inc_keys, cond, "left_anti")
    return kept.unionByName(incoming)


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows where ``condition`` is true; a NULL condition changes nothing."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({name: F.when(hit, value).otherwise(F.col(name))
                           for name, value in assignments.items()})


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """For each key, the values of the row greatest by ``order`` (NULL lowest)."""
    packed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._v{i}").alias(v) for i, v in enumerate(values)])
