"""Incidents by their place along road links: on the map, where they crowd, and around changes of the speed limit."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions import utc_year
from roadlens.functions.geometry import line_segments, point_along
from roadlens.operators import pages as P
from roadlens.operators.links import LINK, hot_links
from roadlens.plans.page_reports import covered_incidents, object_placements, object_version_history
from roadlens.session import materialize, read_table


# ---------------------------------------------------------------- black spots

INCIDENT_BLACK_SPOTS_SQL = f"""
WITH incidents AS (
  SELECT DISTINCT {LINK}, relativ_posisjon AS p, vegvedlikehold, rand_float, year FROM incident_store
  WHERE {LINK} IS NOT NULL AND relativ_posisjon BETWEEN 0 AND 1),
places AS (SELECT {LINK}, p, COUNT(*) AS n FROM incidents GROUP BY ALL),
stretches AS (
  SELECT a.{LINK}, a.p AS from_position, MAX(b.p) AS to_position, CAST(SUM(b.n) AS BIGINT) AS incidents
  FROM places a JOIN places b ON a.{LINK} = b.{LINK} AND b.p >= a.p AND ROUND(b.p - a.p, 9) <= 0.05 GROUP BY 1, 2)
SELECT {LINK}, from_position, to_position, incidents, link_incidents
FROM stretches JOIN (SELECT {LINK}, COUNT(*) AS link_incidents FROM incidents GROUP BY 1) USING ({LINK})
QUALIFY ROW_NUMBER() OVER (PARTITION BY {LINK} ORDER BY incidents DESC, from_position) = 1
"""


def densest_stretches(incidents: DataFrame, length: float = 0.05, hot_share: float = 0.01) -> DataFrame:
    """The stretch of each link that holds most incidents; the first one if several do.

    A stretch begins at an incident and takes in all positions up to ``length`` further
    on, both ends included, with distances rounded to nine decimals. Incidents of equal
    content count once, however often their file was loaded; those without a link or
    with a position outside 0 to 1 are left out.

    Incidents are first counted per position. Running sums over the positions of a link
    then give each stretch as the difference between its end and its start, so that a
    crowded stretch takes no longer. Links with ``hot_share`` of the positions or more are cut into ranges that
    different tasks take; a range also gets the positions of the next one, as far as its
    last stretches can reach.
    """
    position = F.col("relativ_posisjon")
    # The free text is long, so its hash stands for it next to the other columns of the content.
    contents = incidents.where(F.col(LINK).isNotNull() & position.between(0, 1)).select(
        LINK, position.alias("position"), "year", "rand_float", F.col("vegvedlikehold").isNull().alias("silent"), F.xxhash64("vegvedlikehold").alias("text"))
    places = materialize(contents.distinct().groupBy(LINK, "position").agg(F.count(F.lit(1)).alias("n")), "incident-places")
    # Rounded to nine decimals, a distance is within the length if it is below this limit.
    reach = math.floor(length * 1e9 + 1e-3) / 1e9 + 5e-10
    width = max(1.01 * reach, 1e-3)
    own = F.when(F.col(LINK).isin(hot_links(places, hot_share)), F.floor(F.col("position") / width)).otherwise(0)
    ranges = (places.withColumn("own", own)
              .withColumn("range", F.explode(F.when(F.col("own") > 0, F.array(F.col("own"), F.col("own") - 1)).otherwise(F.array("own")))))
    up_to_here = lambda *order: Window.partitionBy(LINK, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = ranges.withColumn("before", F.sum("n").over(up_to_here("position")) - F.col("n"))
    # Each position comes up twice: where it lies, and where the stretch that begins there ends.
    marks = counted.select(LINK, "range", "own", "position", "before", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("ends")).where("not ends or own = range")
    marks = marks.withColumn("at", F.when(F.col("ends"), F.col("position") + reach).otherwise(F.col("position")))
    here = up_to_here("at", "ends")
    stretches = marks.withColumns({"incidents": F.sum(F.when(F.col("ends"), 0).otherwise(F.col("n"))).over(here) - F.col("before"),
                                   "until": F.max(F.when(~F.col("ends"), F.col("position"))).over(here)}).where("ends")
    best = stretches.groupBy(LINK).agg(F.max(F.struct("incidents", -F.col("position"), "until")).alias("best"), F.sum("n").alias("link_incidents"))
    return best.select(LINK, (-F.col("best.col2")).alias("from_position"), F.col("best.until").alias("to_position"), "best.incidents", "link_incidents")


def incident_black_spots(spark: SparkSession, tables_dir: str, length: float = 0.05) -> DataFrame:
    """Where incidents crowd most on every road link, for stretches of a share ``length`` of the link."""
    return densest_stretches(read_table(spark, tables_dir, "incident_store"), length)


# ---------------------------------------------------------------- points on the map

def locate_incidents(objects: DataFrame, incidents: DataFrame) -> DataFrame:
    """Map coordinates of each incident on the line of every object whose placement covers it.

    ``objects`` are parsed road objects. The point lies at the share of the line's length
    that the incident's position has of the placement, whatever the placement's direction;
    a placement without extent gives the first point. ``x`` and ``y`` are NULL for an
    object with several placements, as its line covers them all, and for an invalid line.
    """
    lines = object_placements(objects).groupBy("nvdb_id", LINK, "startposisjon", "sluttposisjon", "geometri_wkt").agg(F.max("placements").alias("placements"))
    # Lines are taken apart once per placement, and written so that the join does not repeat it for every incident.
    lines = materialize(lines.select("nvdb_id", LINK, "startposisjon", "sluttposisjon",
                                     F.when(F.col("placements") == 1, line_segments(F.col("geometri_wkt"))).alias("pieces")), "placed-lines")
    extent = F.col("sluttposisjon") - F.col("startposisjon")
    share = F.when(extent > 0, (F.col("relativ_posisjon") - F.col("startposisjon")) / extent).otherwise(0.0)
    # Exploding the point keeps Spark from working it out again for every later use of x and y, in filters too.
    return (covered_incidents(lines, incidents)
            .select("id", "year", LINK, "nvdb_id", F.explode(F.array(point_along(F.col("pieces"), share))).alias("point"))
            .select("id", "year", LINK, "nvdb_id", "point.x", "point.y"))


def incident_points(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """Coordinates of every incident along the geometry of the objects that a fetch run has at its position."""
    objects = P.served_objects(read_table(spark, tables_dir, "road_pages"), run_id)
    return locate_incidents(objects, read_table(spark, tables_dir, "incident_store"))


# ---------------------------------------------------------------- changes of the speed limit

def incidents_around_changes(versions: DataFrame, incidents: DataFrame) -> DataFrame:
    """For each change of a posted limit, the incidents on its link in the year before and the year after.

    ``versions`` has ``nvdb_id``, ``valid_from``, ``veglenkesekvensid`` and
    ``fartsgrense``. A change is a version whose limit differs from that of the object's
    version before it, both known. A year without any incident on any link counts as not
    covered by the data and gives NULL instead of 0.
    """
    line = Window.partitionBy("nvdb_id").orderBy("valid_from")
    changes = versions.withColumn("old_limit", F.lag("fartsgrense").over(line)).where(F.col("old_limit") != F.col("fartsgrense"))
    changes = changes.select("nvdb_id", F.col("valid_from").alias("changed_at"), "old_limit", F.col("fartsgrense").alias("new_limit"), LINK,
                             utc_year(F.col("valid_from")).alias("_year"))
    counts = materialize(incidents.where(F.col(LINK).isNotNull()).groupBy(LINK, "year").agg(F.count(F.lit(1)).alias("n")), "link-years")
    covered = counts.select("year").distinct()
    for side, step in (("before", -1), ("after", 1)):
        year = F.col("year") - step
        own = counts.select(LINK, year.alias("_year"), F.col("n").alias("_n"))
        changes = (changes.join(own, [LINK, "_year"], "left").join(covered.select(year.alias("_year"), F.lit(0).alias("_none")), "_year", "left")
                   .withColumn(f"incidents_{side}", F.coalesce("_n", "_none").cast("bigint")).drop("_n", "_none"))
    return changes.select("nvdb_id", "changed_at", "old_limit", "new_limit", LINK, "incidents_before", "incidents_after")


def limit_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents before and after every change of a speed limit known from the stored table and all fetch runs."""
    return incidents_around_changes(object_version_history(spark, tables_dir), read_table(spark, tables_dir, "incident_store"))
