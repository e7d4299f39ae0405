"""Exact copies of texts, found by progressive refinement.

Texts can only be equal if they are equally long, and then only if they begin alike. So
documents are grouped by length first, then by length and a hash of their beginning, and
only texts that still share a group are hashed in full. Between the steps no text moves:
the groups of a step mark bits in a map of fixed size, which is sent to the tasks that read
the texts again. A bit set by another group costs a needless hash and never a wrong result,
as the last step groups by length and full hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.llm.storage import stored, table

#: Bytes of a text that the second step hashes.
HEAD_BYTES = 256
#: Bits of the map of shared groups: 16 MB, whatever the number of documents.
MAP_BITS = 1 << 27
#: A group with more than this share of all rows is joined by broadcast; there can be no more than its inverse.
HOT_SHARE = 1 / 1000


def _marks(keys: DataFrame) -> DataFrame:
    """A bit map, in pieces, of the values of `_key` that occur more than once."""
    shared = keys.groupBy("_key").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    bit = F.pmod("_key", F.lit(MAP_BITS))
    return (shared.select(F.bitmap_bucket_number(bit).alias("_piece"), F.bitmap_bit_position(bit).alias("_bit"))
            .groupBy("_piece").agg(F.bitmap_construct_agg("_bit").alias("_map")))


def _marked(rows: DataFrame, marks: DataFrame, key: Column) -> DataFrame:
    """Adds `_shared`: whether the map has the key's bit."""
    bit = F.pmod(key, F.lit(MAP_BITS))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_map", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    return (rows.withColumn("_number", F.bitmap_bucket_number(bit))
            .join(F.broadcast(marks), F.col("_number") == F.col("_piece"), "left")  # MAP_BITS / 8 bytes at most
            .withColumn("_shared", F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False)))
            .drop("_number", "_piece", "_map"))


def _with_groups(rows: DataFrame, groups: DataFrame, count: int) -> DataFrame:
    """Joins each row's group by `_digest`; no task gets all rows of a large group."""
    columns = [c for c in groups.columns if c != "_digest"]
    hot = groups.where(F.col("group_size") > count * HOT_SHARE).select(
        F.col("_digest").alias("_hot"), *[F.col(c).alias(f"_hot_{c}") for c in columns])
    rest = groups.where(F.col("group_size") <= count * HOT_SHARE).withColumnRenamed("_digest", "_cold")
    # Rows that need no group from the second join get keys of their own, which spread evenly.
    own = F.when(F.col("_hot").isNull() & F.col("_digest").isNotNull(), F.col("_digest")).otherwise(
        F.col("_row").cast("string"))
    found = rows.join(F.broadcast(hot), F.col("_digest") == F.col("_hot"), "left").withColumn("_own", own)
    found = found.join(rest, F.col("_own") == F.col("_cold"), "left")
    return found.select(*rows.columns, *[F.coalesce(f"_hot_{c}", c).alias(c) for c in columns])


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Finds the documents with equal texts and which of each group stays.

    Returns all columns but the text, with `keep_id` (the largest id of the group), `group_size`
    and `kept`, for every row. Texts are compared byte by byte as they are; null counts as
    empty. Exactly one row of a group is kept, also when rows repeat an id or have none; null
    is the smallest id. An empty table gives an empty result. Input columns named like the
    added ones are replaced.
    """
    added = ("keep_id", "group_size", "kept")
    carried = [c for c in docs.columns if c not in (text_column, id_column, *added)]
    text = F.coalesce(F.col(text_column), F.lit(""))
    size, head = F.octet_length(text), F.substring(text.cast("binary"), 1, HEAD_BYTES)
    by_size, by_head = F.xxhash64(size), F.xxhash64(size, head)

    sizes = stored(_marks(docs.select(by_size.alias("_key"))), "shared-sizes")
    same_size = _marked(docs.select(text_column), sizes, by_size).where("_shared")
    heads = stored(_marks(same_size.select(by_head.alias("_key"))), "shared-beginnings")
    digest = F.when(F.col("_shared"), F.concat_ws(":", F.sha2(text.cast("binary"), 256), size))
    carry = [F.col(f"`{c}`").alias(f"_c{i}") for i, c in enumerate(carried)]
    read = docs.select(F.col(id_column).alias("_id"), text_column, *carry)
    rows = stored(_marked(read, heads, by_head).select("_id", *[f"_c{i}" for i in range(len(carry))], digest.alias("_digest"),
                                                       F.monotonically_increasing_id().alias("_row")), "text-digests")

    groups = (rows.where("_digest IS NOT NULL").groupBy("_digest")
              .agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("_id", "_row")).alias("_best"))
              .where("group_size > 1"))
    found = _with_groups(rows, groups, rows.count())
    return found.select(
        F.col("_id").alias(id_column), *[F.col(f"_c{i}").alias(c) for i, c in enumerate(carried)],
        F.when(F.col("_best").isNull(), F.col("_id")).otherwise(F.col("_best._id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("_best._row") == F.col("_row"), F.lit(True)).alias("kept"))


def mark_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep so that no text is there twice, with every text's SHA-256."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    return exact_copies(docs.withColumn("text_sha256", digest)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
