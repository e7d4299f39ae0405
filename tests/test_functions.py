"""Exact rounding, safe casts, surrogate ids and merges on small built rows."""

import pytest
from pyspark.sql import functions as F

from strata.functions import exact_mean, fit_int32, scd_id
from strata.operators.merge import merge_null_safe, update_where, upsert
from strata.operators.projection import cast_and_rename, conform_serving


def mean_of(spark, values, mode):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return df.agg(exact_mean(F.col("x"), mode).alias("m")).first().m


def test_exact_mean_rounds_printed_decimals(spark):
    assert mean_of(spark, [10.0, 10.25], "half_up") == 10.13
    assert mean_of(spark, [10.0, 10.25], "half_even") == 10.12
    assert mean_of(spark, [2.7, 2.77], "half_up") == 2.74          # 2.735 exactly
    assert mean_of(spark, [-10.0, -10.25], "half_up") == -10.13    # away from zero
    assert mean_of(spark, [10.125000000000002], "half_even") == 10.13  # one ulp above
    assert mean_of(spark, [None, None], "half_up") is None


def test_int32_fit_and_text_casts(spark):
    df = spark.createDataFrame([("abc",), ("3.7",), ("3000000000",), ("-5",), (None,)], "v string")
    got = [r.v for r in cast_and_rename(df, [("v", "v", "int")]).collect()]
    assert got == [None, 3, None, -5, None]
    big = spark.createDataFrame([(2147483647,), (2147483648,)], "v bigint")
    assert [r[0] for r in big.select(fit_int32(F.col("v"))).collect()] == [2147483647, None]


def test_scd_id_is_md5_of_key_and_second(spark):
    df = spark.sql("SELECT 1L AS k, TIMESTAMP'2026-01-01 00:00:00' AS t")
    assert df.select(scd_id(F.col("k"), F.col("t"))).first()[0] == \
        "53f6e6a23dae12b0512ebdf6d433712c"


def test_upsert_keeps_null_keys_and_replaces_matches(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    got = sorted(upsert(target, source, ["k"]).collect(), key=lambda r: (r.k is None, r.k))
    assert [(r.k, r.v) for r in got] == [(1, "a"), (2, "B"), (3, "C"), (None, "n")]


def test_null_safe_merge_matches_null_keys(spark):
    existing = spark.createDataFrame([(None, 1), ("a", 1)], "c string, d int")
    incoming = spark.createDataFrame([(None, 1)], "c string, d int")
    assert merge_null_safe(existing, incoming, ["c", "d"]).count() == 2


def test_update_where_null_condition_changes_nothing(spark):
    df = spark.createDataFrame([(1, None), (2, 5)], "k int, x int")
    out = update_where(df, F.col("x") > 1, {"k": F.lit(0)})
    assert sorted(r.k for r in out.collect()) == [0, 1]


def test_conform_serving_fills_and_rejects(spark):
    df = spark.createDataFrame([(1, None, None)], "id bigint, n int, t string")
    row = conform_serving(df, unsigned=["id", "n"], fill={"n": 0, "t": ""}).first()
    assert (row.id, row.n, row.t) == (1, 0, "")
    bad = spark.createDataFrame([(-1,)], "id bigint")
    with pytest.raises(Exception, match="outside the serving range"):
        conform_serving(bad, unsigned=["id"]).collect()


def test_exact_mean_decides_ties_beyond_eighteen_digits(spark):
    # 3999 x 10.125 and one 10.124999999999998: the mean is 5e-19 below the tie.
    values = [10.125] * 3999 + [10.124999999999998]
    assert mean_of(spark, values, "half_up") == 10.12
    assert mean_of(spark, [10.125] * 4000, "half_up") == 10.13
    assert mean_of(spark, [10.125] * 4000, "half_even") == 10.12
