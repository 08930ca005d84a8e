import math
import os
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from roadlens.functions.geometry import linestring_length
from roadlens.plans import link_reports as lr
from tests.compare import duck


def py_length(wkt):
    import re
    m = re.match(r"^\s*LINESTRING\s*(?:ZM|Z|M)?\s*\((.*)\)\s*$", wkt or "")
    if not m or not m.group(1):
        return None
    try:
        pts = [tuple(float(v) for v in p.strip().split()[:2]) for p in m.group(1).split(",")]
    except ValueError:
        return None
    if len(pts) < 2 or any(len(p) < 2 for p in pts):
        return None
    return sum(math.dist(a, b) for a, b in zip(pts, pts[1:]))


def test_linestring_length(spark):
    # Geometries made up for the test, valid and invalid.
    values = ["LINESTRING Z (0 0 1, 3 4 2, 3 10 3)", "LINESTRING (0 0, 1 0)", "LINESTRING Z (1 1 1)",
              "POINT (1 2)", "LINESTRING Z (a b c, 1 2 3)", None, "LINESTRÆNG (0 0, 1 1)"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "w string")
           .select(linestring_length(F.col("w"))).collect()]
    assert got == [11.0, 1.0, None, None, None, None, None]


def test_long_lines_take_time_in_proportion(spark):
    # A line made up for the test, with 20,000 pieces of length 5.
    line = "LINESTRING (" + ", ".join(f"{3 * k} {4 * k}" for k in range(20_001)) + ")"
    frame = spark.createDataFrame([(line,)], "w string")
    begun = time.monotonic()
    assert frame.select(linestring_length(F.col("w"))).first()[0] == 100_000.0
    assert time.monotonic() - begun < 60


def test_incident_density(spark, sf_mid):
    rows = pq.read_table(os.path.join(sf_mid, "speed_limit_snapshot.parquet")).to_pylist()
    distinct = {tuple(r.values()) for r in rows}
    labels = {"E": "Europaveg", "F": "Fylkesveg", "K": "Kommunal veg", "P": "Privat veg", "R": "Riksveg", "S": "Skogsveg"}
    km = {}
    for r in distinct:
        cat, wkt = r[1], r[7]
        if cat is None:
            continue
        length = py_length(wkt)
        if length is not None:
            km[labels.get(cat, cat)] = km.get(labels.get(cat, cat), 0.0) + length / 1000
    counts = duck(sf_mid, lr.INCIDENT_COUNTS_SQL)
    got = {(r["year"], r["vegkategori"]): r for r in lr.incident_density(spark, sf_mid).collect()}
    assert len(got) == len(counts)
    for rec in counts.itertuples():
        g = got[(rec.year, rec.vegkategori)]
        assert g["incidents"] == rec.incidents
        assert math.isclose(g["road_km"], km[rec.vegkategori], rel_tol=1e-9)
        assert math.isclose(g["incidents_per_km"], rec.incidents / km[rec.vegkategori], rel_tol=1e-9)


def test_road_length_by_speed_limit(spark, sf_mid):
    from roadlens.plans import table_reports as tr
    rows = {tuple(r.values()) for r in pq.read_table(os.path.join(sf_mid, "speed_limit_snapshot.parquet")).to_pylist()}
    labels = {"E": "Europaveg", "F": "Fylkesveg", "K": "Kommunal veg", "P": "Privat veg", "R": "Riksveg", "S": "Skogsveg"}
    want = {}
    for r in rows:
        key = (labels.get(r[1], r[1]), r[8])
        w = want.setdefault(key, [0, 0, 0.0])
        w[0] += 1
        length = py_length(r[7])
        if length is None:
            w[1] += 1
        else:
            w[2] += length / 1000
    got = {(r["vegkategori"], r["fartsgrense"]): r for r in tr.road_length_by_speed_limit(spark, sf_mid).collect()}
    assert set(got) == set(want)
    for k, (objects, unmeasured, km) in want.items():
        assert got[k]["objects"] == objects and got[k]["unmeasured"] == unmeasured
        assert math.isclose(got[k]["road_km"], km, rel_tol=1e-9, abs_tol=1e-9)
