"""Histories written as short tuples: (product, first day, last day or None, category, price, rating count)."""

from datetime import datetime, timezone

from strata.catalog import HISTORY_SCHEMA


def january(day):
    return None if day is None else datetime(2026, 1, day, tzinfo=timezone.utc)


def history(spark, versions):
    return spark.createDataFrame(
        [(p, "t", price, category, "d", 4.0, count, january(start), f"{p}-{start}", january(start), january(start), january(end))
         for p, start, end, category, price, count in versions], HISTORY_SCHEMA)


def spans(df):
    """(product, first day, last day, price, rating count) of each version, in order."""
    return sorted(((r.product_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.price, r.rating_count)
                   for r in df.collect()), key=lambda s: s[:2])
