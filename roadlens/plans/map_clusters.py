"""Places on the map where incidents crowd together, across road objects and links.

The map is cut into cells so small that any two points of a cell are close enough. A cell
with enough incidents is crowded as a whole, without a look at its points. Every other
cell holds few incidents, so comparing these with the points around them takes work in
proportion to the number of points, however crowded the surroundings are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import pages as P
from roadlens.operators.components import connected_components
from roadlens.operators.links import LINK
from roadlens.plans.along_links import locate_incidents
from roadlens.plans.table_reports import dedupe_incidents
from roadlens.session import materialize, read_table

#: A cell's number is its column times this plus its row.
_COLUMN = 1 << 32
#: Points of a cell that one task takes in a comparison.
PART_POINTS = 1 << 16


def _around(cell: str) -> Column:
    """The cell itself and all cells that may hold points close to its own: two on each side."""
    return F.array(*[F.col(cell) + F.lit(dx * _COLUMN + dy) for dx in range(-2, 3) for dy in range(-2, 3)])


def _close(a: str, b: str, distance: float) -> Column:
    dx, dy = F.col(f"{a}x") - F.col(f"{b}x"), F.col(f"{a}y") - F.col(f"{b}y")
    return dx * dx + dy * dy <= distance * distance


def _crowded_points(points: DataFrame, distance: float, minimum: int) -> DataFrame:
    """The points with at least ``minimum`` different incidents close to them, their own included."""
    side = distance / math.sqrt(2) * (1 - 1e-9)
    cell = F.floor(F.col("x") / side) * _COLUMN + F.floor(F.col("y") / side)
    points = materialize(points.dropna(subset=["x", "y"]).withColumn("cell", cell).withColumn("point", F.monotonically_increasing_id()), "map-points")
    cells = materialize(points.groupBy("cell").agg((F.count_distinct("id", "year") >= minimum).alias("full"),
                                                   F.ceil(F.count(F.lit(1)) / PART_POINTS).alias("parts")), "map-cells")
    points = materialize(points.join(cells, "cell").withColumn("part", F.pmod(F.xxhash64("point"), "parts")), "map-points")
    single = points.where("not full").select(F.col("point").alias("own"), F.col("x").alias("own_x"), F.col("y").alias("own_y"), F.explode(_around("cell")).alias("cell"))
    single = single.join(cells, "cell").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("full", "parts")
    company = (single.join(points, ["cell", "part"]).where(_close("own_", "", distance)).select("own", "id", "year").distinct()
               .groupBy("own").count().where(F.col("count") >= minimum).select(F.col("own").alias("point")))
    return materialize(points.where("full").unionByName(points.where("not full").join(company, "point", "left_semi")), "crowded-points")


def _cell_pairs(crowded: DataFrame, distance: float) -> DataFrame:
    """Neighbouring cells ``a`` and ``b`` with the boxes around their points, and whether their outermost points are close (``linked``)."""
    outermost = [F.max_by(F.struct("x", "y"), F.col("x") * math.cos(angle) + F.col("y") * math.sin(angle))
                 for angle in (k * math.pi / 4 for k in range(8))]
    box = F.struct(F.min("x").alias("left"), F.max("x").alias("right"), F.min("y").alias("low"), F.max("y").alias("high"))
    boxes = materialize(crowded.groupBy("cell").agg(box.alias("box"), F.array_distinct(F.array(*outermost)).alias("ends"), F.max("parts").alias("parts")), "map-boxes")
    pairs = (boxes.select(F.col("cell").alias("a"), F.col("box").alias("a_box"), F.col("ends").alias("a_ends"), "parts", F.explode(_around("cell")).alias("b"))
             .where("a < b").join(boxes.select(F.col("cell").alias("b"), F.col("box").alias("b_box"), F.col("ends").alias("b_ends")), "b"))
    near = F.exists("a_ends", lambda p: F.exists("b_ends", lambda q: (p["x"] - q["x"]) * (p["x"] - q["x"]) + (p["y"] - q["y"]) * (p["y"] - q["y"]) <= distance * distance))
    return materialize(pairs.select("a", "b", "a_box", "b_box", "parts", near.alias("linked")), "map-pairs")


def _search_pairs(pairs: DataFrame, crowded: DataFrame, distance: float) -> DataFrame:
    """The pairs of cells with two points close to each other. Only points within reach of the other cell's box are compared."""
    def within_reach(end: str, other: str) -> DataFrame:
        box = F.col(f"{other}_box")
        gap = lambda at, low, high: F.greatest(low - at, at - high, F.lit(0.0))
        dx, dy = gap(F.col("x"), box["left"], box["right"]), gap(F.col("y"), box["low"], box["high"])
        points = crowded.select(F.col("cell").alias(end), "x", "y", "part")
        return (pairs.join(points, end).where(dx * dx + dy * dy <= distance * distance * (1 + 1e-9))
                .select("a", "b", F.col("x").alias(f"{end}_x"), F.col("y").alias(f"{end}_y"), "part", "parts"))

    others = within_reach("b", "a").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    return within_reach("a", "b").drop("parts").join(others, ["a", "b", "part"]).where(_close("a_", "b_", distance)).select("a", "b").distinct()


def crowded_places(points: DataFrame, distance: float = 100.0, minimum: int = 4) -> DataFrame:
    """Places where incidents crowd together, with their incidents, links, objects and extent.

    ``points`` has ``id``, ``year``, the link, ``nvdb_id``, ``x`` and ``y``; an incident may
    have several points. A point is crowded if ``minimum`` different incidents have a
    point at most ``distance`` away, its own included. Crowded points that close to each
    other belong to one place, also through a chain of others. Points without
    coordinates are left out.

    All crowded points of a cell are in one place, so cells are linked, not points. Most
    links show between the outermost points of two cells. Only cells that these leave in
    different places are searched in full.
    """
    crowded = _crowded_points(points, distance, minimum)
    pairs = _cell_pairs(crowded, distance)
    cells = crowded.select(F.col("cell").alias("node")).distinct()
    links = pairs.where("linked").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    places = connected_components(cells, links)
    side = lambda end: places.select(F.col("node").alias(end), F.col("component").alias(f"{end}_place"))
    unsure = materialize(pairs.where("not linked").join(side("a"), "a").join(side("b"), "b").where("a_place <> b_place").drop("a_place", "b_place"), "map-pairs")
    found = materialize(_search_pairs(unsure, crowded, distance), "map-links")
    if not found.isEmpty():
        places = connected_components(cells, links.unionByName(found.toDF("src", "dst")))
    return (crowded.join(places, crowded["cell"] == places["node"]).groupBy("component")
            .agg(F.count_distinct("id", "year").alias("incidents"), F.count_distinct(LINK).alias("links"), F.count_distinct("nvdb_id").alias("objects"),
                 F.min("x").alias("min_x"), F.min("y").alias("min_y"), F.max("x").alias("max_x"), F.max("y").alias("max_y")).drop("component"))


def incident_map_clusters(spark: SparkSession, tables_dir: str, run_id: int = 1, distance: float = 100.0, minimum: int = 4) -> DataFrame:
    """Crowded places among the incidents on the objects of one fetch run. A content loaded twice counts once."""
    objects = P.served_objects(read_table(spark, tables_dir, "road_pages"), run_id)
    return crowded_places(locate_incidents(objects, dedupe_incidents(spark, tables_dir)), distance, minimum)
