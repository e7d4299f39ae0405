"""The command-line runner."""

from strata.__main__ import _value, main


def test_parameter_values_are_converted():
    assert _value("7") == 7 and _value("-3") == -3
    assert _value("true") is True and _value("False") is False
    assert _value("2026-02-15") == "2026-02-15"


def test_runs_a_job_and_writes_its_result(spark, data_root, tmp_path):
    out = str(tmp_path / "lookup")
    main(["current_price_lookup", f"{data_root}/sf0.001", "product_id=7", "--out", out])
    rows = spark.read.parquet(out).collect()
    assert all(r.product_id == 7 for r in rows)
