"""Text forms of times and labels."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Landing stamp of raw rows: ISO-8601 with microseconds and a +00:00 offset.
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def iso_utc_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` (UTC session)."""
    return F.concat(F.date_format(ts, ISO_UTC_FORMAT), F.lit("+00:00"))


def parse_instant(text: Column) -> Column:
    """An ISO-8601 text with offset, read as an instant."""
    return text.cast("timestamp")


def normalize_label(c: Column) -> Column:
    """Trim, collapse inner white space to one space and lower-case.

    White space is Unicode white space; lower-casing uses full Unicode
    case mapping.
    """
    collapsed = F.regexp_replace(c, r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.lower(trimmed)
