"""Mixing sources to target weights by dependent rounding of copy counts.

A source that should contribute 1.3 times its words needs each document 1.3 times on
average. The whole copies are given; the fractions are rounded by a pivotal scheme that
keeps a source's words in balance: two open documents trade words until the fraction of
one of them becomes 0 or 1, the direction drawn so that each fraction keeps its mean. One
open document per size class remains of a chunk; those meet again in the next level of a
reduction tree, until a source has one per size class. These few are closed from the
largest to the smallest, so a source misses its target by less than one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from strata.llm.grams import in_slices
from strata.llm.storage import stored, table
from strata.llm.words import text_bytes, word_bounds

#: Share of all words that the mix takes, weights dealt to the sources in turn, most copies of a document.
MIX_SHARE = 1.5
WEIGHTS = (3, 1, 2)
MOST_COPIES = 2
#: Documents rounded by one task at a time.
CHUNK_ROWS = 20_000
#: Open documents that remain of so many chunks meet in one of the next level.
FAN_IN = 1_000


def with_word_counts(docs: DataFrame, text: str = "text", name: str = "size") -> DataFrame:
    """Replaces the text by its number of words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text):
            at = batch.schema.get_field_index(text)
            words = np.diff(word_bounds(*text_bytes(batch.column(at)))[2]).astype(np.int64)
            yield batch.set_column(at, pa.field(name, pa.int64()), pa.array(words))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" if f.name != text else f"`{name}` bigint"
                       for f in docs.schema)
    return docs.mapInArrow(count, fields)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """`source`, its `source_size` and its `target` words, one row per source.

    Sources in code-point order, null last, take the weights in turn and share the mix by
    them. A target stops at `most` times the source's size; what is left over is shared
    among the others by weight, so all sources below their stop get the same words per
    unit of weight. That rate is found from the sources in the order in which they stop.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(turn) - 1, F.lit(len(weights))) + 1))
    stops = sources.withColumn("_weight", weight).withColumn("_stop", most * F.col("source_size") / F.col("_weight"))
    everything = Window.partitionBy()
    before = Window.orderBy("_stop", "source").rowsBetween(Window.unboundedPreceding, -1)
    stopped = F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0))
    open_weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    rate = (share * F.sum("source_size").over(everything) - stopped) / open_weight
    # Behind the last source that stops, every row sees the same rate; it is the first one under a stop.
    rated = stops.withColumn("_rate", rate)
    common = F.min(F.when(F.col("_rate") <= F.col("_stop"), F.struct("_stop", "_rate"))).over(everything)
    return rated.select("source", "source_size", F.least(
        most * F.col("source_size"), F.coalesce(common.getField("_rate"), F.col("_stop")) * F.col("_weight")).alias("target"))


def _drawn(seed: int, level: int, purpose: str) -> Column:
    return F.pmod(F.xxhash64("_row", F.lit(seed), F.lit(level), F.lit(purpose)), F.lit(2**52)) / 2.0**52


def _rounded(group: pd.DataFrame) -> pd.DataFrame:
    """Trades words between open documents of like size until one per size class is open at most.

    The order of the documents and the directions of the trades are drawn apart from each
    other; otherwise documents that come late would gain or lose on average.
    """
    group = group.sort_values(["_order", "_row"])
    sizes, parts, draws = group["size"].tolist(), group["_part"].tolist(), group["_draw"].tolist()
    waiting: dict[int, int] = {}
    for i, part in enumerate(parts):
        last = waiting.pop(sizes[i].bit_length(), None)
        if last is None:
            waiting[sizes[i].bit_length()] = i
            continue
        mine, other, own = sizes[i], sizes[last], parts[last]
        up = min(mine * (1 - part), other * own)      # words that can move to i
        down = min(mine * part, other * (1 - own))    # words that can move away from i
        words = up if draws[i] * (up + down) < down else -down
        parts[i], parts[last] = part + words / mine, own - words / other
        for j in (i, last):
            if parts[j] < 1e-9 or parts[j] > 1 - 1e-9:
                parts[j] = float(round(parts[j]))
            else:
                waiting[sizes[j].bit_length()] = j
    return group.assign(_part=parts)


def _settled(group: pd.DataFrame) -> pd.DataFrame:
    """Closes a source's last open documents, largest first, each so that the missing words shrink."""
    group = group.sort_values(["size", "_row"], ascending=False)
    missing, parts = 0.0, []
    for size, part in zip(group["size"], group["_part"]):
        missing += size * part
        parts.append(1.0 if missing > size / 2 else 0.0)
        missing -= size * parts[-1]
    return group.assign(_part=parts)


def mixed(docs: DataFrame, targets: DataFrame | None = None, seed: int = 1, id_column: str = "doc_id",
          text: str = "text", source: str = "source") -> DataFrame:
    """How many copies of each document the mix takes.

    Returns the id, `source`, `size` (words), `source_size`, `target` and `copies`. Every
    row counts, repeated ones too; null is a source of its own; a null or empty text has no
    words and gets no copy. The draws depend on the rows alone, so reruns agree.
    """
    rows = stored(with_word_counts(docs.select(F.col(id_column).alias("_id"), F.col(source).alias("source"),
                                               F.xxhash64(id_column, text).alias("_row"), F.col(text).alias("text")),
                                   "text"), "mix-sizes")
    targets = stored(source_targets(rows) if targets is None else targets, "mix-targets")
    named = targets.withColumn("source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (rows.withColumn("source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
            .join(named, "source").withColumn("_copies", copies)
            .withColumn("_whole", F.floor("_copies").cast("long")).withColumn("_part", F.col("_copies") - F.floor("_copies")))
    largest = rows.groupBy("source").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    chunks = max(1, -(-largest // CHUNK_ROWS))
    is_open = (F.col("_part") > 0) & (F.col("_part") < 1)
    level, done, current = 0, [rows.where(~is_open)], rows.where(is_open)
    while True:
        dealt = (current.withColumn("_chunk", F.pmod(F.xxhash64("_row", F.lit(level)), F.lit(chunks)))
                 .withColumns({name: _drawn(seed, level, name) for name in ("_order", "_draw")}))
        schema = dealt.schema
        current = stored(dealt.groupBy("source", "_chunk").applyInPandas(_rounded, schema).drop("_chunk", "_order", "_draw"),
                         f"mix-level-{level}")
        done.append(current.where(~is_open))
        current, level = current.where(is_open), level + 1
        if chunks == 1:
            break
        chunks = -(-chunks // FAN_IN)
    done.append(current.groupBy("source").applyInPandas(_settled, current.schema))
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionByName(part)
    return whole.select(F.col("_id").alias(id_column), F.expr("nullif(source, '')").alias("_source"), "size",
                        "source_size", "target", (F.col("_whole") + F.round("_part").cast("long")).alias("copies")) \
        .withColumn("source", F.substring("_source", 2, 2**30)).drop("_source")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes from each document."""
    return mixed(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
