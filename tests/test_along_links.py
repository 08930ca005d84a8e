import datetime as dt
import math
import os
import re
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadlens.functions.geometry import line_segments, point_along
from roadlens.operators import pages as P
from roadlens.plans import along_links as A
from roadlens.session import read_table
from tests import brute_pages as B
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_black_spots_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(A.incident_black_spots(spark, d), d, A.INCIDENT_BLACK_SPOTS_SQL)


def test_black_spots_of_ties_copies_and_a_busy_link(spark):
    # Incidents made up for the test: link, position, text, load.
    rows = [(1, p, "a", k) for k in (1, 2) for p in (0.1, 0.15, 0.15000000001, 0.30, 0.35)]  # each file loaded twice
    rows += [(2, 0.5, text, 1) for text in (None, "", "x", "x")] + [(2, 0.9, "x", 1), (3, 1.5, "x", 1), (3, None, "x", 1), (None, 0.5, "x", 1), (4, 1.0, "x", 1)]
    rows += [(5, k / 1000, "a", 1) for k in range(1001)] + [(5, 0.65, "b", 1), (5, 0.75, "b", 1)]
    incidents = spark.createDataFrame(rows, "veglenkesekvensid long, relativ_posisjon double, vegvedlikehold string, load int").selectExpr(
        "*", "0.5D as rand_float", "2024 as year")
    for share in (2.0, 0.5):  # without and with ranges for the busy link
        found = {r[0]: tuple(r)[1:] for r in A.densest_stretches(incidents, 0.05, share).collect()}
        assert found == {1: (0.1, 0.15000000001, 3, 5), 2: (0.5, 0.5, 3, 4), 4: (1.0, 1.0, 1, 1), 5: (0.6, 0.65, 52, 1003)}


def test_crowded_stretches_take_time_in_proportion(spark):
    # Incidents made up for the test: 300,000 positions within one stretch.
    incidents = spark.range(300_000).selectExpr("1L as veglenkesekvensid", "id / 1e7D as relativ_posisjon", "'a' as vegvedlikehold", "0.5D as rand_float", "2024 as year")
    begun = time.monotonic()
    assert tuple(A.densest_stretches(incidents, 0.05, 2.0).first()) == (1, 0.0, 0.0299999, 300_000, 300_000)
    assert time.monotonic() - begun < 60


def test_points_on_long_lines_take_time_in_proportion(spark):
    # A line made up for the test, with 20,000 pieces of length 5.
    line = "LINESTRING (" + ", ".join(f"{3 * k} {4 * k}" for k in range(20_001)) + ")"
    frame = spark.createDataFrame([(line, 0.25)], "w string, share double")
    begun = time.monotonic()
    assert tuple(frame.select(point_along(line_segments(F.col("w")), F.col("share")).alias("p")).first()["p"]) == (15_000.0, 20_000.0)
    assert time.monotonic() - begun < 60


def by_hand(wkt, share):
    found = re.fullmatch(r"\s*LINESTRING\s*Z?\s*\(([^()]*)\)\s*", wkt or "")
    try:
        points = [tuple(map(float, point.split())) for point in found[1].split(",")]
    except (TypeError, ValueError):
        return None, None
    if len(points) < 2 or any(len(point) not in (2, 3) for point in points):
        return None, None
    rest = share * sum(math.dist(a[:2], b[:2]) for a, b in zip(points, points[1:], strict=False))
    for a, b in zip(points, points[1:], strict=False):
        length = math.dist(a[:2], b[:2])
        if rest <= length and length:
            return a[0] + rest / length * (b[0] - a[0]), a[1] + rest / length * (b[1] - a[1])
        rest -= length
    return points[-1][:2]


def near(a, b):
    return a == b or None not in (*a, *b) and math.dist(a, b) < 1e-5


def test_points_along_lines(spark):
    # Geometries made up for the test, valid and invalid.
    lines = ["LINESTRING (0 0, 3 4, 3 14)", "LINESTRING Z (0 0 9, 0 0 5, 10 0 1, 10 0 0)", "LINESTRING(1 1,1 1)", "LINESTRING Z (1 2 3)", "LINESTRING (0 0, x 1)",
             "LINESTRING (0 0, 1)", "POINT (1 2)", "LINESTRING (0 0, 1 1", "", None, "LINESTRING (0.1 0.2, 0.3 0.7, 0.9 0.4, 5.5 6.1)"]
    rows = [(line, share) for line in lines for share in (0.0, 0.2, 1 / 3, 0.5, 1.0)]
    found = spark.createDataFrame(rows, "line string, share double").select("*", point_along(line_segments(F.col("line")), F.col("share")).alias("p")).collect()
    for row in found:
        assert near((row.p.x, row.p.y) if row.p else (None, None), by_hand(row.line, row.share)), row


def test_a_point_is_worked_out_once_for_all_uses(spark, sf_mid):
    objects = P.served_objects(read_table(spark, sf_mid, "road_pages"), 1)
    points = A.locate_incidents(objects, read_table(spark, sf_mid, "incident_store")).dropna(subset=["x", "y"]).withColumn("sum", F.col("x") + F.col("y"))
    plan = points._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(") == 2  # the length of the line, and the walk along it


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_incident_points(spark, request, which):
    d = request.getfixturevalue(which)
    placed = set()
    for _, o in B.served_objects(B.load_pages(d), 1):
        places = B.get(o, "lokasjon", "stedfestinger") or []
        for p in places:
            ends = [None if B.get(p, name) is None else float(B.get(p, name)) for name in ("startposisjon", "sluttposisjon")]
            placed.add((B.flat(o)[0], B.big(B.get(p, "veglenkesekvensid")), *ends, B.flat(o)[7], len(places)))
    by_link = {}
    for place in placed:
        if None not in place[:4]:
            by_link.setdefault(place[1], []).append(place)
    want = []
    for r in pq.read_table(os.path.join(d, "incident_store.parquet")).to_pylist():
        at = r["relativ_posisjon"]
        for nvdb_id, link, start, end, wkt, n in by_link.get(r["veglenkesekvensid"], []) if at is not None else []:
            if start <= at <= end:
                x, y = (None, None) if n > 1 else by_hand(wkt, (at - start) / (end - start) if end > start else 0)
                want.append((r["id"], r["year"], link, nvdb_id, x, y))
    found = sorted(map(tuple, A.incident_points(spark, d).collect()), key=repr)
    assert len(found) == len(want) > 0
    for one, other in zip(found, sorted(want, key=repr), strict=True):
        assert one[:4] == other[:4] and near(one[4:], other[4:])


def test_incidents_around_changes(spark):
    # Versions and incidents made up for the test.
    day = lambda year: dt.datetime(year, 6, 1)
    versions = [(1, day(2023), 7, 50), (1, day(2024), 7, 60), (1, day(2025), 8, 80), (1, day(2026), 8, 80), (2, day(2022), None, 30), (2, day(2023), None, 40),
                (3, day(2023), 7, None), (3, day(2024), 7, 50), (4, day(2025), 9, 50), (4, dt.datetime(2025, 12, 31, 23, 59), 9, 70)]
    versions = spark.createDataFrame(versions, "nvdb_id long, valid_from timestamp, veglenkesekvensid long, fartsgrense int")
    incidents = spark.createDataFrame([(7, 2023)] * 3 + [(8, 2024), (7, 2025), (8, 2025), (None, 2026)], "veglenkesekvensid long, year int")
    found = {(r["nvdb_id"], r["changed_at"].year): tuple(r)[2:] for r in A.incidents_around_changes(versions, incidents).collect()}
    assert found == {(1, 2024): (50, 60, 7, 3, 1), (1, 2025): (60, 80, 8, 1, None), (2, 2023): (30, 40, None, None, 0), (4, 2025): (50, 70, 9, 0, None)}
