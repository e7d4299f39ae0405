"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def dedupe_by_key(df: DataFrame, keys: Sequence[str],
                  order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """One row per key; the survivor is the greatest by ``order_by``.

    Written as a grouped ``max`` of a struct whose leading fields are the
    ordering values, so it is one shuffle with a map-side partial
    aggregate: a hot key (one product making a tenth of all rows) collapses
    before the shuffle instead of landing whole in one task.  Struct order
    puts NULL lowest.  Ordering items given as column names are also the
    values carried, so no column travels twice.  Without ``order_by`` the
    survivor is the greatest row by all columns, which is still
    deterministic.
    """
    others = [c for c in df.columns if c not in keys]
    fields, named = [], set()
    for i, item in enumerate(order_by or []):
        if isinstance(item, str):
            fields.append(F.col(item).alias(item))
            named.add(item)
        else:
            fields.append(item.alias(f"_o{i}"))
    fields += [F.col(c) for c in others if c not in named]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others]) \
        .select(*df.columns)
