"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Each n-gram of 3 to 6 bytes has a log ratio of how often toxic and other training texts
have it. The strongest n-grams become features whose value is their ratio where a text
has them and 0 elsewhere; a logistic regression on those values gives the score. The
ratios let a small labelled set point at the few telling n-grams of long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from strata.llm.grams import distinct_grams, in_slices, presence
from strata.llm.storage import stored, table

ORDERS = range(3, 7)
BITS = 20
#: Labelled texts learnt from, give or take a few, and n-grams kept.
TRAINING_TEXTS = 8_000
FEATURES = 512
THRESHOLD = 0.7


class ToxicityModel(NamedTuple):
    chosen: np.ndarray   # feature hash -> column, or -1
    weights: np.ndarray  # regression weight times log-count ratio
    offset: float


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features of a task's texts, each with the number of texts of either label that have it."""
    counts = np.zeros((2, 1 << BITS), dtype=np.int64)
    for batch in in_slices(batches, "text"):
        labels = np.asarray(batch.column(1)).astype(np.int64)
        owner, features = distinct_grams(batch.column(0), ORDERS, BITS)
        for label in (0, 1):
            counts[label] += np.bincount(features[labels[owner] == label], minlength=1 << BITS)
    found = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, *counts[:, found])], names=["feature", "clean", "toxic"])


def _strongest(sample: DataFrame, clean: int, toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """The FEATURES features that tell the labels apart best, and their log-count ratios.

    The counts of all features are added up and ranked by the cluster; only these come to the driver.
    """
    unseen = sample.sparkSession.range(1 << BITS).select(F.col("id").alias("feature"), *[F.lit(0).cast("long").alias(c) for c in ("clean", "toxic")])
    counts = (sample.mapInArrow(_counted, "feature bigint, clean bigint, toxic bigint").unionByName(unseen)
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    shares = counts.select("feature", ((F.col("clean") + 0.5) / (clean + 1.0)).alias("clean"), ((F.col("toxic") + 0.5) / (toxic + 1.0)).alias("toxic"))
    # Signed root of the likelihood gain: strong ratios that enough texts bear out.
    mean = (F.col("clean") + F.col("toxic")) / 2
    gain = F.abs(F.col("toxic") - F.col("clean")) / F.sqrt(mean * (1 - mean))
    rows = shares.orderBy(gain.desc(), "feature").limit(FEATURES).collect()
    return np.array([r.feature for r in rows]), np.log(np.array([r.toxic / r.clean for r in rows])).astype(np.float32)


def _regression(values: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 12) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty by Newton's method; the last weight is the offset."""
    values = np.hstack([values, np.ones((len(values), 1), np.float32)], dtype=np.float32)
    labels = labels.astype(np.float32)
    weights = np.zeros(values.shape[1], np.float32)
    ridge = np.full(values.shape[1], penalty, np.float32)
    ridge[-1] = 1e-3
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(values @ weights, -30, 30)))
        slope = values.T @ (labels - chance) - ridge * weights
        curve = np.maximum(chance * (1 - chance), 1e-6).astype(np.float32)
        move = np.linalg.solve((values.T * curve) @ values + np.diag(ridge), slope)
        weights += move
        if np.abs(move).max() < 1e-3:
            break
    return weights[:-1], float(weights[-1])


def train_toxicity_model(labelled: DataFrame, text: str = "text", label: str = "toxic",
                         id_column: str = "doc_id") -> ToxicityModel:
    """Learns from labelled texts, about TRAINING_TEXTS of them, chosen by a hash of their ids.

    Rows without label or text are left out. Without both labels every text gets the
    share of toxic texts (0 if there is none) as its score.
    """
    usable = labelled.where(F.col(label).isNotNull())
    every = max(1, usable.count() // TRAINING_TEXTS)
    sample = stored(usable.where((F.pmod(F.xxhash64(id_column), F.lit(every)) == 0) & F.col(text).isNotNull())
                    .select(F.col(text).alias("text"), (F.col(label) != 0).cast("int").alias("label"))
                    .repartition(8), "toxicity-sample")
    total = [sample.where(F.col("label") == label).count() for label in (0, 1)]
    if min(total) == 0:
        return ToxicityModel(np.full(1 << BITS, -1, np.int16), np.zeros(1), 30.0 if total[1] else -30.0)
    features, ratios = _strongest(sample, *total)
    chosen = np.full(1 << BITS, -1, dtype=np.int16)
    chosen[features] = np.arange(FEATURES)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            bits = np.packbits(presence(batch.column(0), ORDERS, BITS, chosen, FEATURES), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in bits], pa.binary()), batch.column(1)],
                                             names=["bits", "label"])

    rows = sample.mapInArrow(found, "bits binary, label int").orderBy("label", "bits").collect()
    values = np.unpackbits(np.frombuffer(b"".join(r.bits for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    weights, offset = _regression(values * ratios, np.array([r.label for r in rows], dtype=np.float64))
    return ToxicityModel(chosen, weights * ratios, offset)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Adds a score (0 to 1, higher where toxic is likelier) to every row; all columns stay.

    Whole texts are scored; a null or empty text has no n-gram and gets the score of a text
    without signs. An existing column of that name is replaced.
    """
    docs = docs.drop(name)
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))  # of fixed size: see BITS and FEATURES

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(*sent.value)
        for batch in in_slices(batches, text):
            column = batch.column(batch.schema.get_field_index(text))
            found = presence(column, ORDERS, BITS, model.chosen, len(model.weights))
            chance = 1 / (1 + np.exp(-np.clip(found @ model.weights + model.offset, -30, 30)))
            yield batch.append_column(name, pa.array(chance, pa.float64()))

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a third of the labels is held out of the training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_toxicity_model(docs.where(~held_out).join(labels.where(~held_out).select("doc_id", "toxic"), "doc_id"))
    return with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
