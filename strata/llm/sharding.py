"""Reproducible corpus shuffle: a keyed permutation gives each row its shard and slot.

Every row gets a global row number; a Feistel network over those numbers, with cycle
walking where its domain is larger than the row count, permutes them. Shard and slot
are computed from the permuted number, so the shuffle needs no sort by a random key,
and anyone who knows a row's number, the row count and the seed can compute its place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from strata.llm.storage import table

#: Groups of rows that are numbered independently; each group's numbers follow those of the groups before.
NUMBERED_GROUPS = 4096
FEISTEL_ROUNDS = 6
MOST_WALKS = 64


def global_row_numbers(rows: DataFrame, keys: list[str], name: str = "row_number") -> tuple[DataFrame, int]:
    """Adds gapless numbers from 0 that depend only on the rows, not on their partitions.

    Rows are dealt into a fixed number of groups by a hash of the first key, numbered by
    the keys' order inside a group and offset by the sizes of the groups before. Counting
    the groups reads that key alone. Rows with equal keys are interchangeable: they get
    consecutive numbers in any order.
    """
    group = F.pmod(F.xxhash64(keys[0]), F.lit(NUMBERED_GROUPS)).alias("_group")
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)  # over one row per group
    offsets = sizes.select("_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"), "_size")
    count = offsets.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    inside = F.row_number().over(Window.partitionBy("_group").orderBy(*keys)) - 1
    numbered = (rows.withColumn("_group", group).withColumn("_inside", inside)
                .join(F.broadcast(offsets.drop("_size")), "_group")  # NUMBERED_GROUPS rows at most
                .withColumn(name, F.col("_inside") + F.col("_offset")).drop("_group", "_inside", "_offset"))
    return numbered, count


def permuted(number: Column, count: int, seed: int) -> Column:
    """The number's image under a permutation of 0 .. count - 1 keyed by the seed.

    The network works on a grid of width x height >= count cells; a number that lands
    outside the count is sent through again until it falls inside.
    """
    width = math.isqrt(max(count - 1, 0)) + 1
    height = max(1, -(-count // width))
    steps = F.sequence(F.lit(0), F.lit(FEISTEL_ROUNDS - 1))

    def once(value: Column) -> Column:
        start = F.struct((value % width).alias("a"), F.floor(value / width).cast("long").alias("b"))

        def turn(state: Column, step: Column) -> Column:
            size = F.when(step % 2 == 0, F.lit(width)).otherwise(F.lit(height)).cast("long")
            moved = F.pmod(state.a + F.pmod(F.xxhash64(state.b, step, F.lit(seed)), size), size)
            return F.struct(state.b.alias("a"), moved.alias("b"))

        return F.aggregate(steps, start, turn, lambda state: state.b * width + state.a if FEISTEL_ROUNDS % 2
                           else state.a + state.b * width)

    outside = width * height - count  # a walk passes each outside cell once at most
    walks = F.sequence(F.lit(0), F.lit(min(outside, MOST_WALKS)))
    walked = F.aggregate(walks, F.lit(-1).cast("long"),
                         lambda at, step: F.when(step == 0, once(number)).when(at >= count, once(at)).otherwise(at))
    return F.when(walked < count, walked).otherwise(F.raise_error(F.lit("a cycle walk did not end")).cast("long"))


def shuffled_into_shards(docs: DataFrame, shards: int, seed: int = 1, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Each row's shard and slot in a shuffled corpus of `shards` equal shards.

    Returns the id, `size` (UTF-8 bytes of the text plus 16 for the record), `text_crc32`,
    `shard` and `slot`. Shards hold equal row counts, at most one apart, and their slots
    count up from 0 without gaps. A null text counts as empty; rows with null or repeated
    ids each get their own place; an empty table gives an empty result; other columns are
    not used.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    narrow = docs.select(F.col(id_column), (F.octet_length(text) + 16).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"))
    numbered, count = global_row_numbers(narrow, [id_column, "size", "text_crc32"])
    place = permuted(F.col("row_number").cast("long"), count, seed)
    return (numbered.withColumn("_place", place)
            .select(id_column, "size", "text_crc32", (F.col("_place") % shards).cast("int").alias("shard"),
                    F.floor(F.col("_place") / shards).cast("long").alias("slot")))


def shuffle_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Deal all documents into shards of equal row counts, in a reproducible random order."""
    placed = shuffled_into_shards(table(spark, folder, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
