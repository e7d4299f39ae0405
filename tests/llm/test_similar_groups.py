"""Large groups of near copies must not be compared pair by pair."""

from strata.llm import similarity_join


def edited(words, places, name):
    return " ".join(f"{name}x{i}" if i in places else word for i, word in enumerate(words))


def test_copies_with_too_many_edits_are_not_compared_with_each_other(spark, monkeypatch):
    words, compared = [f"w{i}" for i in range(300)], []
    rows = [(0, " ".join(words)), (1, edited(words, range(5, 25, 7), "near"))]
    # Eight edits change 40 of 296 shingles: 0.76 similar to the original, less to each other.
    rows += [(i, edited(words, range(i % 30, 300, 37), f"far{i}")) for i in range(2, 80)]
    close_enough = similarity_join._close_enough
    monkeypatch.setattr(similarity_join, "_close_enough",
                        lambda pairs, *rest: compared.append(pairs.count()) or close_enough(pairs, *rest))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in similarity_join.similar_groups(docs).collect()}
    assert found == {i: 0 if i == 1 else i for i in range(80)}
    assert sum(compared) < 2 * len(rows)
