"""Language identification with string kernels.

Two texts are as alike as the cosine of their blended-spectrum presence vectors: which
n-grams of 1 to 4 bytes each of them has. Instead of comparing with all training texts,
a text is compared with a few landmark texts (the Nyström approximation of the kernel),
and one ridge regression per language against the rest turns those similarities into
scores. Landmark features and weights fit in two small matrices, so a batch of texts is
scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from strata.llm.grams import distinct_grams, in_slices, presence
from strata.llm.storage import table

ORDERS = range(1, 5)
BITS = 18
#: Labelled texts learnt from and landmarks, both per language; n-grams kept of the landmarks.
TRAINING_TEXTS = 400
#: Longer texts are not learnt from; all texts are classified whole.
MOST_CHARACTERS = 200_000
LANDMARKS = 48
FEATURES = 4096
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    chosen: np.ndarray     # feature hash -> column, or -1
    landmarks: np.ndarray  # columns x landmarks, each of length 1
    weights: np.ndarray    # landmarks x languages
    offsets: np.ndarray


def _similarity(found: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    rows = found.astype(np.float32)
    return rows @ landmarks / np.sqrt(np.maximum(rows.sum(1), 1))[:, None]


def trained(texts: list[str], languages: list[str], ridge: float = 1e-2) -> LanguageModel:
    """Fits the landmarks and one regression per language on labelled texts."""
    names = sorted(set(languages))
    marks = [i for name in names for i in [k for k, x in enumerate(languages) if x == name][:LANDMARKS]]
    column = pa.array(texts, pa.large_string())
    grams = distinct_grams(column.take(pa.array(marks, pa.int64())), ORDERS, BITS)[1]
    features, counts = np.unique(grams, return_counts=True)
    features = features[np.argsort(-counts, kind="stable")[:FEATURES]]
    chosen = np.full(1 << BITS, -1, dtype=np.int16)
    chosen[features] = np.arange(len(features))
    found = np.concatenate([presence(column.slice(i, 500), ORDERS, BITS, chosen, len(features))
                            for i in range(0, len(texts), 500)] or [np.zeros((0, len(features)), np.uint8)])
    landmarks = found[marks].astype(np.float32).T
    landmarks /= np.sqrt(np.maximum(landmarks.sum(0), 1))
    values, vectors = np.linalg.eigh((landmarks.T @ landmarks).astype(np.float64))
    keep = values > 1e-4 * max(values.max(initial=0), 1e-9)
    root = vectors[:, keep] / np.sqrt(values[keep])
    mapped = _similarity(found, landmarks) @ root
    wanted = (np.array(languages)[:, None] == np.array(names)[None, :]).astype(np.float64)
    centre, base = mapped.mean(0), wanted.mean(0)
    mapped = mapped - centre
    solved = np.linalg.solve(mapped.T @ mapped + ridge * len(texts) / 100 * np.eye(mapped.shape[1]),
                             mapped.T @ (wanted - base))
    return LanguageModel(names, chosen, landmarks, (root @ solved).astype(np.float32),
                         (base - centre @ solved).astype(np.float32))


def train_language_model(labelled: DataFrame, id_column: str = "doc_id", text: str = "text",
                         language: str = "lang") -> LanguageModel | None:
    """Learns from a bounded sample: TRAINING_TEXTS texts per language, by a hash of their ids.

    The sample has whole texts of MOST_CHARACTERS characters at most. Rows without text, letters
    or language are left out; without any row there is no model. Only hashes are sorted by
    language; the texts are then picked where they are read.
    """
    usable = labelled.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}") & (F.length(text) <= MOST_CHARACTERS))
    usable = usable.select(F.col(language).alias("lang"), F.col(text).alias("text"), F.xxhash64(id_column).alias("place"))
    first = Window.partitionBy("lang").orderBy("place")
    last = (usable.select("lang", "place").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= TRAINING_TEXTS)
            .groupBy("lang").agg(F.max("place").alias("_last")))
    # One row per language; the model holds TRAINING_TEXTS texts of each.
    rows = sorted(usable.join(F.broadcast(last), "lang").where(F.col("place") <= F.col("_last")).select("lang", "place", "text").collect())
    return trained([x.text for x in rows], [x.lang for x in rows]) if rows else None


def with_language(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The id, `lang_pred` and `score` (0 to 1) of every text, scored whole.

    A null text or one without a letter is `und` with score 0, and so is every text without a
    model. Repeated ids keep their rows; other columns are not read.
    """
    rows = docs.select(F.col(id_column), F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(model and tuple(model))  # of fixed size: see LANDMARKS and FEATURES

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value and LanguageModel(*sent.value)
        for batch in in_slices(batches, "text"):
            known = np.asarray(batch.column(1).is_valid())
            names, best = np.full(len(batch), UNKNOWN, dtype=object), np.zeros(len(batch))
            if model is not None:
                found = presence(batch.column(1), ORDERS, BITS, model.chosen, model.landmarks.shape[0])
                scores = _similarity(found, model.landmarks) @ model.weights + model.offsets
                names = np.where(known, np.array(model.languages, dtype=object)[scores.argmax(1)], UNKNOWN)
                best = np.where(known, scores.max(1).clip(0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(best, pa.float64())],
                                             names=[id_column, "lang_pred", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(score, f"`{id_column}` {kind}, lang_pred string, score double")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of the documents is held out of the training."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_language_model(docs.where(~held_out))
    return with_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
