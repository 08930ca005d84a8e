import datetime as dt
import os

from roadlens.plans.network import maintenance_flag_model, maintenance_training_rows
from roadlens.schemas import INCIDENT_DDL, SPEED_LIMIT_DDL


def _write_tables(spark, root):
    # Made-up road network: 40 links, one speed-limit object each, half motorway and half local road.
    t0 = dt.datetime(2024, 1, 1)
    objects = [(1000 + link, "E" if link % 2 else "K", 3, 301, link, t0, t0, None, 110 if link % 2 else 30)
               for link in range(1, 41)]
    # Made-up incidents: the flag is 'ja' exactly when the position along the link is past the middle,
    # written in assorted case and padding; a few rows carry no definite flag and must be left out.
    incidents = []
    for link in range(1, 41):
        for k in range(25):
            position = (k + 0.5) / 25
            flag = ("ja", " JA ", "Ja")[k % 3] if position > 0.5 else ("nei", "NEI ", " Nei")[k % 3]
            incidents.append((f"{link}-{k}", t0, t0, link, position, flag, 0.5, 2022 + k % 5))
    incidents += [("x-1", t0, t0, 1, 0.9, None, 0.1, 2024), ("x-2", t0, t0, 2, 0.1, "kanskje", 0.1, 2024),
                  ("x-3", t0, t0, 999, 0.9, "ja", 0.1, 2024)]
    spark.createDataFrame(objects, SPEED_LIMIT_DDL).write.parquet(os.path.join(root, "speed_limit_snapshot.parquet"))
    spark.createDataFrame(incidents, INCIDENT_DDL).write.parquet(os.path.join(root, "incident_store.parquet"))
    return objects, incidents


def test_training_rows_keep_only_definite_flags_on_linked_incidents(spark, tmp_path):
    root = str(tmp_path)
    _write_tables(spark, root)
    rows = maintenance_training_rows(spark.read.parquet(os.path.join(root, "speed_limit_snapshot.parquet")),
                                     spark.read.parquet(os.path.join(root, "incident_store.parquet"))).collect()
    # 1,000 linked incidents with a definite flag; the unflagged, unknown-flag and unlinked rows drop out.
    assert len(rows) == 1000
    assert sum(r["label"] for r in rows) == 40 * 12
    assert {r["category"] for r in rows} == {"Europaveg", "Kommunal veg"}
    assert all((r["label"] == 1.0) == (r["position"] > 0.5) for r in rows)


def test_model_learns_a_position_rule_on_held_out_rows(spark, tmp_path):
    root = str(tmp_path)
    _write_tables(spark, root)
    report = {r["split"]: r for r in maintenance_flag_model(spark, root, test_share=0.25, seed=3).collect()}
    assert set(report) == {"train", "test"}
    assert report["train"]["rows"] + report["test"]["rows"] == 1000
    test = report["test"]
    assert test["rows"] > 150
    assert test["accuracy"] >= 0.95
    assert test["area_under_roc"] >= 0.98
    assert test["accuracy"] > test["majority_accuracy"]
