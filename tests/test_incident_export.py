import os

import pytest
from pyspark.sql import functions as F

from roadlens.plans.incident_export import export_incident_files, export_incidents, read_exported
from roadlens.schemas import CSV_COLUMN_TYPES
from roadlens.session import fresh_dir, read_table


def uuid(k):
    return f"00000000-0000-4000-8000-{k:012x}"


def test_round_trip_of_odd_values(spark):
    # Rows made up for the test.
    texts = [None, "ja", " ja ", '"', '""', 'a,"b",c', ",", "\\", '\\"', "'", "#x", "\t", "æøå 道 🚧", "null ", " \u0085﻿", "x" * 300_000, "a\x00b", '"a" b', "=1+1"]
    rows = [(uuid(k), k, k / 7, text, 1e-7 * k, 2022 + k % 5) for k, text in enumerate(texts)]
    rows += [(uuid(90), 2**63 - 1, -0.0, "x", 5e-324, 2024), (uuid(91), -2**63, 1.7976931348623157e308, "x", 0.1 + 0.2, 2024), (uuid(92), None, None, None, None, 2026)]
    faulty = {"id": [("X", 1, 0.5, "x", 0.5, 2024), (None, 1, 0.5, "x", 0.5, 2024), (uuid(0xabc).upper(), 1, 0.5, "x", 0.5, 2024), (uuid(1) + "\n", 1, 0.5, "x", 0.5, 2024)],
              "year": [(uuid(100), 1, 0.5, "x", 0.5, 2021), (uuid(101), 1, 0.5, "x", 0.5, None)],
              "vegvedlikehold": [(uuid(102 + k), 1, 0.5, text, 0.5, 2024) for k, text in enumerate(["", "NA", "<NA>", "a\nb", "a\r"])],
              "relativ_posisjon": [(uuid(110), 1, float("nan"), "x", 0.5, 2024)], "rand_float": [(uuid(111), 1, 0.5, "x", float("-inf"), 2024)]}
    ddl = "id string, veglenkesekvensid long, relativ_posisjon double, vegvedlikehold string, rand_float double, year int"
    incidents = spark.createDataFrame(rows + [row for own in faulty.values() for row in own], ddl)
    files, left_out = export_incidents(incidents, fresh_dir(spark, "export"), file_rows=3)
    assert sorted(map(repr, map(tuple, read_exported(spark, files).collect()))) == sorted(map(repr, rows))
    assert {r["reason"]: r["count"] for r in spark.read.parquet(left_out).groupBy("reason").count().collect()} == {name: len(own) for name, own in faulty.items()}
    assert {name for name in os.listdir(files) if "=" in name} == {f"incident_year={year}" for year in range(2022, 2027)}
    assert read_exported(spark, export_incidents(incidents.limit(0), fresh_dir(spark, "export"))[0]).isEmpty()


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_exported_files_are_accepted(spark, request, which):
    d = request.getfixturevalue(which)
    stored = read_table(spark, d, "incident_store").select(*CSV_COLUMN_TYPES)
    found = export_incident_files(spark, d)
    lost = stored.exceptAll(found)
    assert found.exceptAll(stored).isEmpty()
    assert lost.where(F.col("id").rlike("^[0-9a-f-]{36}$") & F.col("year").between(2022, 2026) & F.col("vegvedlikehold").isin("ja", "nei")).isEmpty()
