"""The Merkle manifest of small made-up rows, against a tree built in Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from strata.llm.manifest import folded_root, proof_digest, row_digest, sealed


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def root_of(digests):
    while len(digests) > 1:
        digests = [sha(*digests[i:i + 2]) for i in range(0, len(digests), 2)]
    return digests[0]


def rows(spark, data):
    docs = spark.createDataFrame(data, "doc_id long, lang string, text string, path string")
    return docs.drop("path").withColumn("leaf", row_digest(F.col("doc_id"), F.col("text")))


@pytest.mark.parametrize("counts", [{"en": 1}, {"en": 2, None: 1}, {"en": 13, "de": 5, None: 3, "": 1}])
def test_roots_and_proofs(spark, counts):
    data = [(100 * n + i, lang, f"text {i}" if i % 4 else None, "-") for n, (lang, count) in enumerate(counts.items())
            for i in range(count)]
    found = sealed(rows(spark, data), "doc_id", "lang")
    leaf = {r.doc_id: r.leaf for r in found.collect()}
    subroots = {lang: root_of([leaf[d] for d in sorted(d for d, of, *_ in data if of == lang)]) for lang in counts}
    root = root_of([subroots[lang] for lang in sorted(counts, key=lambda lang: (lang is not None, lang))])
    changed = F.when(F.col("doc_id") % 3 == 1, row_digest(F.col("doc_id"), F.lit("other"))).otherwise(F.col("leaf"))
    checked = found.select("*", folded_root(changed, F.col("path"), F.col("turns")).alias("folded"),
                           proof_digest(F.col("path")).alias("proof")).collect()
    assert len(checked) == len(data)
    for row in checked:
        assert (row.subroot, row.root) == (subroots[row.lang], root)
        assert (row.folded == root) == (row.doc_id % 3 != 1)
        assert row.proof == sha(*[s.hex() for s in row.path if s is not None])


def test_row_digest_tells_null_from_text():
    known = sha("1:5", "-", "2:é")
    assert known != sha("1:5", "1:-", "2:é")


def test_repeated_rows_null_ids_and_no_rows(spark):
    data = [(1, "en", "a", "-"), (1, "en", "a", "-"), (None, "en", "b", "-"), (None, "en", None, "-")]
    found = sealed(rows(spark, data), "doc_id", "lang")
    assert found.where(folded_root(F.col("leaf"), F.col("path"), F.col("turns")) == F.col("root")).count() == 4
    assert sealed(rows(spark, []), "doc_id", "lang").count() == 0
