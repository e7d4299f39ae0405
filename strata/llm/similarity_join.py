"""Similarity join of documents on the Jaccard similarity of their word shingles.

The join is a T-occurrence search. Shingles have inverted lists; a partner of a document
with n shingles must occur in at least T = ceil(0.8 n) of the document's lists. As in
DivideSkip, the T - 1 longest lists are set aside: a partner is then in at least one of
the short ones, and only those are merged (by a sort on the shingle, which also counts how
often a partner occurs in them). Candidates from the short lists are probed for the rest
by binary search in their sorted sets, and stay if the overlap is reached.

Sets are large, so a pair first compares sketches: each shingle flips one of about 2 n
bits. The bits that differ are a lower bound of the shingles that differ, so a pair that is
given up here cannot be similar.

The place of a shingle in a document's order, rarest first, says more. If a pair's first
shared shingle has i others before it, the overlap is n - i at most, so the partner can't have
more than (100 n - 180 i) / 80 shingles. Each entry of a list carries this limit, and both
documents of a pair have to keep to the other's. A copy with too many edits to be similar to its
original has its own new shingles in front, so it isn't compared with the other copies either.

Only groups of linked documents are asked for, so a long list of near copies is not spelt
out in pairs. First each list names a guide, the document with the fewest rare shingles, such as
the original of many copies, and each document is compared with the guide that it shares most
lists with. After that, only documents of different groups are compared one by one. No link
between groups is missed.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.llm.components import connected_components
from strata.llm.grams import in_slices
from strata.llm.storage import stored, table
from strata.llm.words import mix, shingle_sets

SHINGLE_WORDS = 5
#: Least similarity in hundredths.
SIMILARITY = 80
#: Shingles known to be frequent; they only steer which lists count as long, not the result.
FREQUENT = 1 << 16
#: Ids of texts whose sets are compared that are broadcast at most; beyond that they are joined by a shuffle.
MOST_BROADCAST = 2_000_000


def _signature(shingles: np.ndarray) -> int:
    """The same 64-bit number for equal sets."""
    return int(mix(np.array([shingles.sum(dtype=np.uint64) ^ np.uint64(len(shingles))]))[0].astype(np.int64)) if len(shingles) else 0


def _sketch(shingles: np.ndarray) -> bytes:
    """For each bit whether an odd number of shingles fall on it; a power of two of bits, at least 2 for each shingle."""
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length()) if len(shingles) else 64
    places = (shingles & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(bool), bitorder="little").tobytes()


def _differing_bits(a: bytes, b: bytes) -> int:
    """The longer sketch is folded to the length of the other; folding keeps odd and even."""
    a, b = sorted((a, b), key=len)
    size, long = len(b), int.from_bytes(b, "little")
    while size > len(a):
        size //= 2
        long = (long >> 8 * size) ^ (long & ((1 << 8 * size) - 1))
    return (long ^ int.from_bytes(a, "little")).bit_count()


def _often_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several of a task's texts share, with counts; texts are hashed in smaller parts than they are counted in."""
    known, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in in_slices(batches, "text", 1 << 24, 10_000):
        sets = (shingle_sets(part.column(0), SHINGLE_WORDS) for part in in_slices(iter([batch]), "text"))
        values = np.sort(np.concatenate([known[:0], *itertools.chain.from_iterable(sets)]))
        starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))[:len(values)])
        times = np.diff(np.append(starts, len(values)))
        often = times > 1
        both = np.concatenate([known, values[starts[often]]])
        order = np.argsort(both, kind="stable")
        both, times = both[order], np.concatenate([counts, times[often]])[order]
        starts = np.flatnonzero(np.concatenate(([True], both[1:] != both[:-1]))[:len(both)])
        known, counts = both[starts], np.add.reduceat(times, starts) if len(starts) else times[:0]
        if len(known) > FREQUENT:
            kept = np.argpartition(-counts, FREQUENT)[:FREQUENT]
            known, counts = known[kept], counts[kept]
    top = np.argsort(-counts, kind="stable")[:FREQUENT // 4]
    yield pa.RecordBatch.from_arrays([pa.array(known[top].astype(np.int64)), pa.array(counts[top])], names=["shingle", "n"])


def frequent_shingles(docs: DataFrame, text: str = "text") -> np.ndarray:
    """About FREQUENT shingles that many documents share, the most frequent first."""
    rows = (docs.select(F.col(text).alias("text")).mapInArrow(_often_shared, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "shingle").limit(FREQUENT).select("shingle").collect())
    return np.array([row.shingle for row in rows], dtype=np.int64).view(np.uint64)


def _short_lists(shingles: np.ndarray, frequent: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The shingles left when the T - 1 with the longest lists are set aside, rarest first."""
    needed = -(-SIMILARITY * len(shingles) // 100)
    at = np.searchsorted(frequent, shingles).clip(0, max(len(frequent) - 1, 0))
    known = frequent[at] == shingles if len(frequent) else np.zeros(len(shingles), bool)
    length = np.where(known, ranks[at], 0) if len(frequent) else np.zeros(len(shingles), np.int64)
    return shingles[np.lexsort((shingles, length))[:len(shingles) - needed + 1]]


def _marked(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Set size, signature, sketch and short-list shingles of each row of `_id`, `text`."""
    order = np.argsort(frequent)
    sent = docs.sparkSession.sparkContext.broadcast((frequent[order], len(frequent) - order))  # FREQUENT entries at most

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies in one task look for partners once
        for batch in in_slices(batches, "text"):
            sets = shingle_sets(batch.column(1), SHINGLE_WORDS)
            signatures, lists = [], []
            for shingles in sets:
                signatures.append(_signature(shingles))
                fresh = len(shingles) and signatures[-1] not in seen
                lists.append(_short_lists(shingles, *sent.value) if fresh else shingles[:0])
                seen.add(signatures[-1])
            ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
            values = pa.array(np.concatenate(lists).astype(np.int64)) if lists else pa.array([], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in sets], pa.int64()), pa.array(signatures, pa.int64()),
                 pa.array([_sketch(x) if len(own) else None for x, own in zip(sets, lists)], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), values)], names=["_id", "n_shingles", "set_id", "sketch", "short"])

    kind = docs.schema["_id"].dataType.simpleString()
    return docs.mapInArrow(mark, f"_id {kind}, n_shingles bigint, set_id bigint, sketch binary, short array<bigint>")


def _shared_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The inverted lists that hold two different sets or more.

    Rows come sorted by shingle and set. Only one row is kept between batches, so a list may
    have any length.
    """
    held, told = None, False  # the row before, and whether it has been sent
    for batch in batches:
        if not len(batch):
            continue
        rows = np.stack([np.asarray(c) for c in batch.columns])
        if held is not None:
            rows = np.concatenate([held, rows], axis=1)
        fresh = np.concatenate(([True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)))
        rows = rows[:, fresh]  # a set that several tasks found is there once
        same = np.concatenate(([False], rows[0, 1:] == rows[0, :-1], [False]))
        kept = same[1:] | same[:-1]
        last = bool(kept[-1]) or told and rows.shape[1] == 1
        kept[0] &= not told
        held, told = rows[:, -1:], last
        yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in rows], names=["shingle", "set_id", "n", "most"])


def _close_enough(pairs: DataFrame, sketches: DataFrame, least: int) -> DataFrame:
    """The pairs `a`, `b` whose sketches allow a similarity of `least` hundredths; other columns stay."""
    names = pairs.columns

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("_n_a", "_n_b", "_a", "_b")]
            kept = []
            for n_a, n_b, a, b in zip(*columns):
                shared = (n_a + n_b - _differing_bits(a, b)) // 2  # at most
                kept.append(100 * shared >= least * (n_a + n_b - shared))
            yield batch.select(names).filter(pa.array(kept, pa.bool_()))

    def of(side: str) -> DataFrame:
        return sketches.select(F.col("set_id").alias(side), F.col("n_shingles").alias(f"_n_{side}"), F.col("sketch").alias(f"_{side}"))

    both = pairs.join(of("a"), "a").join(of("b"), "b")
    return both.mapInArrow(close, ", ".join(f"{name} bigint" for name in names))


def _reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Probes one set's shingles in the other and keeps pairs that reach the overlap."""
    for batch in batches:
        kept = []
        for mine, other in zip(batch.column(2), batch.column(3)):
            mine = np.frombuffer(mine.as_buffer(), np.uint64)
            other = np.frombuffer(other.as_buffer(), np.uint64)
            shared = int((other[np.searchsorted(other, mine).clip(0, len(other) - 1)] == mine).sum())
            kept.append(100 * shared >= SIMILARITY * (len(mine) + len(other) - shared))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _sizes_allow(a: str, b: str, least: int) -> Column:
    return F.least(a, b) * 100 >= least * F.greatest(a, b)


def _linked(pairs: DataFrame, docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs `a`, `b` of set ids whose sets are similar enough.

    Only the texts of these sets are read again. A set is found by the id of a row that has it
    and named by its own content, so rows that repeat an id don't mix up their sets.
    """
    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            sets = shingle_sets(batch.column(0), SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays([pa.array([_signature(x) for x in sets], pa.int64()),
                                              pa.array([x.tobytes() for x in sets], pa.binary())], names=["set_id", "shingles"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    holders = stored(sketches.join(wanted, "set_id", "left_semi").select(F.col("_id").alias("_holder")).distinct(), "compared-texts")
    few = holders.count() <= MOST_BROADCAST
    texts = docs.join(F.broadcast(holders) if few else holders, F.col("_id").eqNullSafe(F.col("_holder")), "left_semi")
    sets = stored(texts.select("text").mapInArrow(with_sets, "set_id bigint, shingles binary").dropDuplicates(["set_id"]), "compared-sets")
    both = (pairs.select("a", "b").join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("_a")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("_b")), "b"))
    return stored(both.select("a", "b", "_a", "_b").mapInArrow(_reaching, "a bigint, b bigint"), "linked-sets")


def _fit() -> Column:
    """Whether two entries of a list, the second one's columns with `_`, can be the first shingle that a similar pair shares."""
    return (F.col("_n") <= F.col("most")) & (F.col("n") <= F.col("_most")) & _sizes_allow("n", "_n", SIMILARITY)


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of near copies of every document, over any chain of links.

    Two documents link if their sets of five-word shingles (A-Z in lower case) have a Jaccard
    similarity of 0.8 or more. Returns the id, `n_shingles` and `component_id`, the smallest
    id of the group. A text of fewer than five words has its words as its one shingle; null
    texts and texts without words link with nothing. Repeated ids keep their rows.
    """
    docs = docs.select(F.col(id_column).alias("_id"), F.col(text).alias("text"))
    marked = stored(_marked(docs, frequent_shingles(docs)), "short-lists")
    most = (F.col("n") * 100 - F.col("place") * (100 + SIMILARITY)) / SIMILARITY
    lists = stored(marked.select(F.posexplode("short").alias("place", "shingle"), "set_id", F.col("n_shingles").alias("n"))
                   .select("shingle", "set_id", "n", F.floor(most).alias("most"))
                   .repartition("shingle").sortWithinPartitions("shingle", "set_id")
                   .mapInArrow(_shared_lists, "shingle bigint, set_id bigint, n bigint, most bigint"), "shared-lists")
    sketches = stored(marked.where("sketch IS NOT NULL").select("set_id", "n_shingles", "sketch", "_id")
                      .join(lists.select("set_id").distinct(), "set_id", "left_semi").dropDuplicates(["set_id"]), "sketches")

    guides = lists.groupBy("shingle").agg(F.max(F.struct(F.col("most") / F.col("n"), "set_id", "n", "most")).alias("_guide"))
    guides = guides.select("shingle", F.col("_guide.set_id").alias("b"), F.col("_guide.n").alias("_n"), F.col("_guide.most").alias("_most"))
    companions = (lists.join(guides, "shingle").where((F.col("set_id") != F.col("b")) & _fit())
                  .groupBy(F.col("set_id").alias("a"), "b").agg(F.count(F.lit(1)).alias("lists")))
    best = _close_enough(companions, sketches, SIMILARITY).groupBy("a").agg(F.max_by("b", F.struct("lists", "b")).alias("b"))
    links = _linked(stored(best, "companions"), docs, sketches)
    groups = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("group"))

    placed = lists.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    mixed = placed.groupBy("shingle").agg(F.min("group").alias("_low"), F.max("group").alias("_high")).where("_low < _high")
    placed = stored(placed.join(mixed, "shingle", "left_semi"), "placed-lists")
    other = placed.select("shingle", F.col("set_id").alias("b"), F.col("n").alias("_n"), F.col("most").alias("_most"), F.col("group").alias("_group"))
    rest = (placed.join(other, "shingle").where((F.col("set_id") < F.col("b")) & (F.col("group") != F.col("_group")) & _fit())
            .select(F.col("set_id").alias("a"), "b").distinct())
    links = links.unionByName(_linked(stored(_close_enough(rest, sketches, SIMILARITY), "near-sets"), docs, sketches))
    groups = connected_components(links).select(F.col("node").alias("set_id"), "component")

    rows = marked.select("_id", "n_shingles", "set_id").join(groups, "set_id", "left")
    rows = rows.withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")))
    smallest = rows.where("component IS NOT NULL").groupBy("component").agg(F.min("_id").alias("_least"))
    return (rows.join(smallest, "component", "left")
            .select(F.col("_id").alias(id_column), "n_shingles", F.coalesce("_least", "_id").alias("component_id")))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document."""
    return similar_groups(table(spark, folder, "documents"))
