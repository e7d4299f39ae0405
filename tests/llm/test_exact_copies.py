"""Exact copies on small made-up rows, against grouping the texts in Python."""

from strata.llm import exact_copies as copies

LONG = "x" * 5000
ROWS = [(1, "a b", "p"), (2, "a b", "q"), (3, "a c", None), (4, None, "p"), (5, "", None), (6, "A b", "r"),
        (7, LONG + "y", "p"), (8, LONG + "z", "p"), (9, LONG + "z", "p"), (9, LONG + "z", "p"), (None, "a b", "s"),
        (None, "alone", None), (10, "é", "p"), (11, "é", "p")]
SCHEMA = "doc_id long, text string, kept string"


def test_groups_equal_a_plain_grouping(spark):
    found = copies.exact_copies(spark.createDataFrame(ROWS, SCHEMA)).collect()
    groups = {}
    for doc_id, text, _ in ROWS:
        groups.setdefault(text or "", []).append(doc_id)
    expected = sorted((d or 0, max((i or 0) for i in ids), len(ids)) for ids in groups.values() for d in ids)
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    assert sorted(r.doc_id or 0 for r in found if r.kept) == [0, 2, 3, 5, 6, 7, 9, 10, 11]


def test_large_groups_are_joined_apart(spark, monkeypatch):
    monkeypatch.setattr(copies, "HOT_SHARE", 0.2)
    rows = [(i, "same" if i % 3 == 0 else f"text {i // 2}") for i in range(60)]
    found = copies.exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.keep_id for r in found if r.doc_id % 3 == 0} == {57}
    assert all(r.group_size == 20 for r in found if r.doc_id % 3 == 0)
    assert sum(r.kept for r in found) == len({text for _, text in rows})


def test_without_rows_and_with_other_columns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert copies.exact_copies(empty).count() == 0
    rows = spark.createDataFrame([(1, "t", "u"), (2, "t", None)], "doc_id long, text string, `a.b` string")
    found = copies.exact_copies(rows)
    assert found.columns == ["doc_id", "a.b", "keep_id", "group_size", "kept"]
    assert sorted(map(tuple, found.collect())) == [(1, "u", 2, 2, False), (2, None, 2, 2, True)]
