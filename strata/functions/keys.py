"""Surrogate keys of history versions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Text form of a version's start time inside its surrogate id.
VERSION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def version_key_text(key: Column, at: Column) -> Column:
    """``<key>|<yyyy-MM-dd HH:mm:ss>`` with NULL parts as empty text (UTC session)."""
    return F.concat_ws(
        "|",
        F.coalesce(key.cast("string"), F.lit("")),
        F.coalesce(F.date_format(at, VERSION_TIME_FORMAT), F.lit("")),
    )


def scd_id(key: Column, at: Column) -> Column:
    """Lower-case hex MD5 of the key and the version's start time."""
    return F.md5(version_key_text(key, at))
