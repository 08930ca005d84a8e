import os

from roadlens.cli import JOBS, _value, main


def test_value_conversion():
    assert _value("3") == 3 and _value("0.5") == 0.5 and _value("3,11") == (3, 11) and _value("x") == "x"


def test_cli_writes_result(spark, sf_small, tmp_path):
    out = str(tmp_path / "out")
    assert main(["incident_counts", sf_small, "--master", "local[2]", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["objects_in_counties", sf_small, "--param", "counties=11", "--out", str(tmp_path / "o")]) == 0
    assert "incident_report" in JOBS and os.path.isdir(out)
