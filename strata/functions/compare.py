"""Null-safe comparison of tracked columns between two sides of a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F


def same_values(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when every pair is equal, two NULLs counting as equal."""
    result = F.lit(True)
    for a, b in zip(left, right, strict=True):
        result = result & a.eqNullSafe(b)
    return result


def differing_columns(names: Sequence[str], left: Sequence[Column],
                      right: Sequence[Column]) -> Column:
    """Array of the names whose pair differs (NULL-safe), in the given order."""
    flags = [F.when(~a.eqNullSafe(b), F.lit(n))
             for n, a, b in zip(names, left, right, strict=True)]
    return F.array_compact(F.array(*flags))
