"""Projections and filters: flatten, stamp, cast, select and conform."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F, types as T

from strata.functions import fit_int32, iso_utc_text


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Expand nested struct columns into top-level columns named ``a.b``.

    Recursive; arrays and maps stay as they are.  One ``select`` of field
    accessors, so the scan still prunes unused nested fields.
    """
    def walk(prefix: list[str], data_type: T.StructType) -> list[Column]:
        out = []
        for field in data_type.fields:
            path = prefix + [field.name]
            if isinstance(field.dataType, T.StructType):
                out += walk(path, field.dataType)
            else:
                c = F.col(path[0])
                for part in path[1:]:
                    c = c.getField(part)
                out.append(c.alias(sep.join(path)))
        return out
    return df.select(*walk([], df.schema))


def stamp_batch(df: DataFrame, column: str, at: datetime | Column, iso: bool = False) -> DataFrame:
    """Add one load time to every row, as a timestamp or as ISO-8601 UTC text."""
    value = at if isinstance(at, Column) else F.lit(at).cast("timestamp")
    return df.withColumn(column, iso_utc_text(value) if iso else value)


def cast_and_rename(df: DataFrame, mapping: Sequence[tuple[str | Column, str, str]],
                    carry: Sequence[str] = ()) -> DataFrame:
    """Select ``(source, target, type)`` triples and drop every other column.

    Casts never fail: integral targets take values that fit and are NULL
    otherwise; text decimals such as ``'3.7'`` are read through double and
    truncate to 3.  Values are not trimmed or cleaned.
    """
    cols = []
    for source, target, type_name in mapping:
        c = F.col(source) if isinstance(source, str) else source
        cols.append(_safe_cast(c, type_name).alias(target))
    return df.select(*cols, *carry)


def _safe_cast(c: Column, type_name: str) -> Column:
    if type_name == "int":
        as_long = F.coalesce(c.try_cast("bigint"), c.try_cast("double").try_cast("bigint"))
        return fit_int32(as_long)
    return c.try_cast(type_name)


def staging_view(df: DataFrame, columns: Sequence[str], name: str | None = None) -> DataFrame:
    """An unstored projection of staging that feeds the marts.

    With ``name`` it is also registered as a temporary view for SQL users.
    """
    view = df.select(*columns)
    if name:
        view.createOrReplaceTempView(name)
    return view


def current_versions(history: DataFrame, valid_to: str = "valid_to") -> DataFrame:
    """Rows of a type-2 history whose validity is still open."""
    return history.where(F.col(valid_to).isNull())


def lookup_key(df: DataFrame, key: str, value, columns: Sequence[str]) -> DataFrame:
    """Equality filter on a key plus projection (pushed down to the scan)."""
    return df.where(F.col(key) == F.lit(value)).select(*columns)


UINT32_MAX = 4294967295


def conform_serving(df: DataFrame, unsigned: Sequence[str] = (),
                    whole_seconds: Sequence[str] = (),
                    fill: Mapping[str, object] | None = None) -> DataFrame:
    """Fit rows to serving types.

    ``unsigned`` columns become bigint and fail the job when negative or
    above 4294967295; ``whole_seconds`` timestamps are cut to seconds;
    NULLs in ``fill`` columns are replaced by the given values.  Columns
    not named keep their values and NULLs.
    """
    fill = dict(fill or {})
    out = []
    for name in df.columns:
        c = F.col(name)
        if name in fill:
            c = F.coalesce(c, F.lit(fill[name]).cast(df.schema[name].dataType))
        if name in unsigned:
            c = c.cast("bigint")
            c = F.when((c < 0) | (c > UINT32_MAX),
                       F.raise_error(F.concat(F.lit(f"{name} outside the serving range: "),
                                              c.cast("string")))).otherwise(c)
        if name in whole_seconds:
            c = F.date_trunc("second", c)
        out.append(c.alias(name))
    return df.select(*out)
