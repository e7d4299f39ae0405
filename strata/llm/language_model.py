"""Language-model scores of texts: a unigram base and a backoff automaton over words.

The automaton's states are the last two words, the last word, and none. A state has an
arc for each word that training saw follow it, and a failure arc to the next shorter
state; both are weighted by smoothed counts, so that the weights out of a state sum to
one. A text is traversed once from left to right: the count of the words just read is
the weight of the state that the next word starts from.

The automaton grows with the corpus and is never held in one place. Texts are packed into
slices of a few megabytes. A slice asks for the counts of the distinct n-grams it holds,
which are spread over the cluster by hash, and gets the part of the automaton that its
own texts can reach. So a very frequent word costs one number a slice, not one a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.llm.grams import in_slices
from strata.llm.storage import stored, table
from strata.llm.words import hashed_words, mix

#: Weight of the shorter state's prediction, in words seen, after one and after two words.
SMOOTHING = (30.0, 3.0)
SLICE_BYTES = 1 << 23
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and for what precedes its first word
#: Bits of an n-gram's hash that count; of 10^13 distinct n-grams, two in a thousand share theirs with another.
KEPT = np.uint64(2**64 - 2**12)
_ROW = "slice bigint, part int, data binary, learnt binary"


def _tokens(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by END, and where each text starts."""
    parts = [hashed_words(part.column(2)) for part in in_slices([texts], "text", 1 << 20, 1 << 20)]  # bounds memory
    words = np.concatenate([part.hashes for part in parts])
    starts = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(part.first) for part in parts]) + 1)))
    tokens = np.full(starts[-1], END)
    inside = np.ones(len(tokens), bool)
    inside[starts[1:] - 1] = False
    tokens[inside] = words
    return tokens, starts


def _ngrams(tokens: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Hashes of the one, two and three tokens that end at each place; END comes before a text."""
    last = np.concatenate(([END], tokens[:-1]))
    before = np.concatenate(([END], last[:-1]))
    before[starts[:-1]] = END
    pair = tokens + last * np.uint64(0x9E3779B97F4A7C15)
    return [tokens, mix(pair) & KEPT, mix(pair + before * np.uint64(0xD6E8FEB86659FD93)) & KEPT]


def _kinds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in ascending order, and which of them each code is."""
    order = np.argsort(codes)
    ranked = codes[order]
    fresh = np.concatenate(([True], ranked[1:] != ranked[:-1]))[:len(codes)]
    place = np.empty(len(codes), np.int64)
    place[order] = np.cumsum(fresh) - 1
    return ranked[fresh], place


def _planes(values: np.ndarray) -> bytes:
    """The numbers compressed, all their lowest bytes first, then the next ones: high bytes are mostly zero."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def _numbers(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=["slice", "part", "data", "learnt"])


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(len(batch)):
            yield tuple(column[i].as_py() for column in batch.columns)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a slice of texts, numbered within the stored table."""
    number = TaskContext.get().partitionId() << 32
    for batch in in_slices(batches, "text", SLICE_BYTES, 1 << 20):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(batch)
        yield _rows([(number, -1, sink.getvalue().to_pybytes(), None)])
        number += 1


def _unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def _asked(buckets: int):
    """For each slice, order and range of hashes: the distinct n-grams, and how often training texts hold them."""
    bounds = np.arange(1, buckets, dtype=np.uint64) * np.uint64(2**64 // buckets)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, _, data, _ in _each(batches):
            texts = _unpacked(data)
            tokens, starts = _tokens(texts)
            learnt = np.repeat(~texts.column(1).to_numpy(zero_copy_only=False).astype(bool), np.diff(starts))
            for order, codes in enumerate(_ngrams(tokens, starts)):
                kinds, place = _kinds(codes)
                times = np.bincount(place, learnt, len(kinds)).astype(np.uint32)
                cuts = [0, *np.searchsorted(kinds, bounds).tolist(), len(kinds)]
                yield _rows([(number, order * buckets + k, _planes(np.diff(kinds[a:b], prepend=np.uint64(0))), _planes(times[a:b]))
                             for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a])
    return ask


def _answered(buckets: int):
    """Adds up each n-gram's counts and answers each slice; slice -1 gets all and distinct words of training."""
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in groupby(_each(batches), key=lambda row: row[1]):
            numbers, codes, times = zip(*((row[0], np.cumsum(_numbers(row[2], np.uint64)), _numbers(row[3], np.uint32))
                                          for row in rows))
            kinds, place = _kinds(np.concatenate(codes))
            counts = np.bincount(place, np.concatenate(times), len(kinds)).astype(np.int64)
            if part < buckets:
                yield _rows([(-1, int((counts > 0).sum()), counts.sum().tobytes(), None)])
            ends = np.cumsum([len(c) for c in codes])
            for number, own in zip(numbers, np.split(place, ends[:-1])):
                yield _rows([(number, part, _planes(counts[own]), None)])
    return answer


def _traversed(total: int, distinct: int):
    """Scores each text of a slice with the counts the slice was sent, which follow its texts."""
    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_each(batches), key=lambda row: row[0]):
            texts = _unpacked(next(rows)[2])
            sent = np.concatenate([_numbers(row[2], np.int64) for row in rows])
            tokens, starts = _tokens(texts)
            owner = np.repeat(np.arange(len(texts)), np.diff(starts))
            seen = []
            for codes in _ngrams(tokens, starts):
                kinds, place = _kinds(codes)
                seen.append(sent[:len(kinds)][place])
                sent = sent[len(kinds):]
            weight = (seen[0] + 0.1) / (total + 0.1 * (distinct + 1))
            base = np.bincount(owner, np.log10(weight), len(texts))
            begun = seen[0][-1]  # the last token is an END: as many as training has texts
            for ngram, state, share in zip(seen[1:], seen, SMOOTHING):
                state = np.concatenate(([begun], state[:-1]))
                state[starts[:-1]] = begun
                weight = (ngram + share * weight) / (state + share)
            yield pa.RecordBatch.from_arrays(
                [texts.column(0), texts.column(1), pa.array(np.diff(starts)),
                 pa.array(np.bincount(owner, seen[0] > 0, len(texts)).astype(np.int64)),
                 pa.array(np.full(len(texts), total)), pa.array(base),
                 pa.array(np.bincount(owner, np.log10(weight), len(texts)))],
                names=["_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return traverse


def scored(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores every text by a model of all texts that are not held out.

    Returns the id, `held_out`, `n_tokens` (words and one end), `n_known`, `train_tokens`,
    `base_score` (smoothed unigrams) and `score` (the automaton), both as log10. A null text
    is empty; repeated ids keep their rows; without training texts every token has probability one.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).alias("_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    slices = stored(rows.mapInArrow(_packed, _ROW), "text-slices")
    counts = stored(slices.mapInArrow(_asked(buckets), _ROW).repartition("part").sortWithinPartitions("part")
                    .mapInArrow(_answered(buckets), _ROW), "ngram-counts")
    words = counts.where("slice = -1").select("part", "data").collect()  # one row a bucket
    total = sum(int(np.frombuffer(row["data"], np.int64)[0]) for row in words)
    kind = rows.schema["_id"].dataType.simpleString()
    return (slices.unionByName(counts.where("slice >= 0")).repartition("slice").sortWithinPartitions("slice", "part")
            .mapInArrow(_traversed(total, sum(row["part"] for row in words)),
                        f"_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                        "base_score double, score double")
            .withColumnRenamed("_id", id_column))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; a tenth is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return scored(table(spark, folder, "documents"), held_out)
