import random

import pytest

from roadlens.plans import map_clusters as M
from roadlens.plans.along_links import locate_incidents
from roadlens.plans.table_reports import dedupe_incidents
from roadlens.operators import pages as P
from roadlens.session import read_table

DDL = "id string, year int, veglenkesekvensid long, nvdb_id long, x double, y double"


def by_hand(points, distance, minimum):
    points = [p for p in points if p[4] is not None and p[5] is not None]
    near = [[q for q, b in enumerate(points) if (a[4] - b[4]) ** 2 + (a[5] - b[5]) ** 2 <= distance**2] for a in points]
    crowded = {k for k, own in enumerate(near) if len({points[q][:2] for q in own}) >= minimum}
    places = []
    while crowded:
        place, todo = set(), [crowded.pop()]
        while todo:
            place.add(k := todo.pop())
            fresh = crowded.intersection(near[k])
            crowded -= fresh
            todo += fresh
        own = [points[k] for k in place]
        xs, ys = [p[4] for p in own], [p[5] for p in own]
        places.append((len({p[:2] for p in own}), len({p[2] for p in own}), len({p[3] for p in own}), min(xs), min(ys), max(xs), max(ys)))
    return sorted(places)


@pytest.mark.parametrize("part_points", [1 << 16, 5])
def test_places_match_comparing_all_points(spark, monkeypatch, part_points):
    monkeypatch.setattr(M, "PART_POINTS", part_points)
    rng = random.Random(5)
    # Points made up for the test: scattered ones, on a grid of exact distances, a busy spot, two arcs that meet only inside, repeats.
    points = [(f"s{k}", 2024, k % 9, k % 40, rng.uniform(-2000, 2000), rng.uniform(-2000, 2000)) for k in range(700)]
    points += [(f"g{k}", 2024, 1, k, 5000.0 + 100 * (k % 6), 100.0 * (k // 6)) for k in range(36)]
    points += [(f"b{k}", 2023, k % 3, 5, rng.gauss(9000, 60), rng.gauss(0, 60)) for k in range(400)]
    points += [(f"r{k % 3}", 2022, k, k, 20000.0, 0.0) for k in range(9)] + [("n", 2022, 1, 1, None, None), ("n", 2022, 1, 1, 3.0, None)]
    for minimum, distance in ((4, 100.0), (1, 40.0), (12, 150.0)):
        found = M.crowded_places(spark.createDataFrame(points, DDL), distance, minimum)
        assert sorted(map(tuple, found.collect())) == by_hand(points, distance, minimum)
    assert M.crowded_places(spark.createDataFrame([], DDL)).isEmpty()


def test_cells_whose_outermost_points_are_apart(spark):
    # Made up for the test: the cells meet only between an inner point of one and an outermost one of the other.
    square = [(-10, 0), (0, 0), (-10, 60), (0, 60), (-1, 30), (-5, 30)]
    points = [(f"a{k}", 2024, 1, 1, 60.0 + x, 5.0 + y) for k, (x, y) in enumerate(square)]
    points += [(f"b{k}", 2024, 2, 2, 158.5 + x, 35.0) for k, x in enumerate((0.0, 0.5, 1.0, 1.5))]
    found = M.crowded_places(spark.createDataFrame(points, DDL))
    assert sorted(map(tuple, found.collect())) == by_hand(points, 100.0, 4)


def test_places_of_stored_incidents(spark, sf_mid):
    objects = P.served_objects(read_table(spark, sf_mid, "road_pages"), 1)
    points = [tuple(r) for r in locate_incidents(objects, dedupe_incidents(spark, sf_mid)).select("id", "year", "veglenkesekvensid", "nvdb_id", "x", "y").collect()]
    assert len(points) < 12_000, "comparing all points takes too long"
    found = sorted(map(tuple, M.incident_map_clusters(spark, sf_mid).collect()))
    assert found == by_hand(points, 100.0, 4)
