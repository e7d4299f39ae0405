"""Aggregates over staging and history: category statistics and counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, functions as F

from strata.functions import exact_mean


def _lit_date(d: date | str) -> Column:
    return F.lit(str(d)).cast("date")


def category_stats(rows: DataFrame, group: Sequence[str] = ("category",),
                   rounding: str = "half_up") -> DataFrame:
    """Count, rounded exact mean, min and max price and mean rating per group.

    ``category`` is grouped as stored: case and spaces matter and NULL is a
    group.  The mean rating is not weighted by ``rating_count``.  Partial
    aggregation runs before the shuffle, so a few huge categories cost no
    more than many small ones.
    """
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("product_count"),
        exact_mean(F.col("price"), rounding).alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        exact_mean(F.col("rating_rate"), rounding).alias("avg_rating"),
    )


def daily_category_stats(products: DataFrame, agg_date) -> DataFrame:
    """One day's statistics per category over all staging rows (ties half-up)."""
    stats = category_stats(products, rounding="half_up")
    return stats.select("category", _lit_date(agg_date).alias("agg_date"), "product_count",
                        "avg_price", "min_price", "max_price", "avg_rating")


def category_summary(versions: DataFrame, at: datetime | str) -> DataFrame:
    """Per-category summary of versions (ties half-even) with total ratings."""
    stats = versions.groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"),
        exact_mean(F.col("price"), "half_even").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        exact_mean(F.col("rating_rate"), "half_even").alias("avg_rating"),
        F.sum(F.col("rating_count").cast("bigint")).alias("total_ratings"),
    )
    computed = F.date_trunc("second", F.lit(at).cast("timestamp"))
    return stats.withColumn("computed_at", computed)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name``, ``row_count`` for each named table, all rows counted."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_counts(df: DataFrame, table: str, column: str) -> DataFrame:
    """Row count of each value of a partition column, named ``table/col=value``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.concat(F.lit(f"{table}/{column}="), F.col(column)).alias("table_name"), "row_count")


def approx_distinct(df: DataFrame, group: Sequence[str], column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimate per group (relative error about ``rsd``).

    Sketches merge map-side, so the shuffle carries one sketch per group
    and partition instead of every distinct value.
    """
    return df.groupBy(*group).agg(
        F.approx_count_distinct(column, rsd=rsd).cast("bigint").alias(f"{column}_estimate"))


def approx_quantiles(df: DataFrame, group: Sequence[str], column: str,
                     quantiles: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Exact row count plus approximate quantiles per group.

    Each estimate is a value of the group whose rank is within
    ``1/accuracy`` of the group size of the exact rank.
    """
    q = F.percentile_approx(column, list(quantiles), accuracy)
    agg = df.groupBy(*group).agg(F.count(F.lit(1)).alias("products"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return agg.select(*group, "products", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
