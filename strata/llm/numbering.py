"""Gapless numbers in sort order, without sorting any group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from strata.llm.storage import stored


def ordered_numbers(rows: DataFrame, order: list[str], within: list[str] | None = None,
                    name: str = "number") -> DataFrame:
    """Adds each row's place, from 0, in the order of the `order` columns inside its `within` group.

    Rows are range-partitioned by group and order, so a group of any size spreads over
    many tasks. A row's number is its place in its partition plus the rows that the group
    has in the partitions before; only these counts, one per group and partition, are
    summed up in a window. Nulls come first and form a group. Rows that are equal in all
    these columns get consecutive numbers in any order. The rows are stored on the way.
    """
    within = within or []
    keys = [*within, *order]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_at", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_part", F.shiftright("_at", 33))  # the upper bits are the partition's index
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("_part", *within).agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
             .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first"))
             .select(F.col("_part").alias("_p"), "_offset", *[F.col(c).alias(f"_w{i}") for i, c in enumerate(within)]))
    same = F.col("_part") == F.col("_p")
    for i, column in enumerate(within):
        same = same & F.col(column).eqNullSafe(F.col(f"_w{i}"))
    return placed.join(parts, same).select(*rows.columns, (F.col("_at") + F.col("_offset")).alias(name))
