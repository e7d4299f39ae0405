"""Each document keeps its mean number of copies, whatever its length."""

import pytest

from strata.llm import mixing


@pytest.mark.parametrize("share", [0.3, 0.8])
def test_small_and_large_documents_get_their_fraction(spark, share):
    words = {0: 130, 1: 250, 2: 40}
    texts = spark.createDataFrame([(i, "a " * words[i % 3], "s") for i in range(9000)], "doc_id long, text string, source string")
    total = 3000 * sum(words.values())
    targets = spark.createDataFrame([("s", total, share * total)], "source string, source_size long, target double")
    copies = {0: 0, 1: 0, 2: 0}
    for row in mixing.mixed(texts, targets).select("doc_id", "copies").collect():
        copies[row.doc_id % 3] += row.copies
    assert all(abs(n / 3000 - share) < 0.01 for n in copies.values()), copies
