"""Reports over incidents joined to speed-limit objects by road link.

Pairs: a speed-limit row and an incident row with the same non-NULL road link. A link
shared by several objects counts each incident once per object. Every report below
except ``link_join`` counts pairs from per-link aggregates (see
``roadlens.operators.links``), so no report materialises the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions import decode_category
from roadlens.functions.geometry import linestring_length
from roadlens.operators.validation import require_columns
from roadlens.operators.links import LINK, link_pairs, pair_counts
from roadlens.schemas import CATEGORY_LABELS, DECLARED_YEARS, WHITE_SPACE
from roadlens.session import materialize, read_table


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "speed_limit_snapshot"),
            read_table(spark, tables_dir, "incident_store"))


def _label_sql(column: str) -> str:
    whens = " ".join(f"WHEN '{code}' THEN '{label}'" for code, label in CATEGORY_LABELS.items())
    return f"CASE {column} {whens} ELSE {column} END"


LINK_JOIN_SQL = """
SELECT s.nvdb_id, s.veglenkesekvensid, s.vegkategori, s.fartsgrense,
       i.relativ_posisjon, i.vegvedlikehold, i.year
FROM speed_limit_snapshot s JOIN incident_store i ON s.veglenkesekvensid = i.veglenkesekvensid
"""


def link_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All speed-limit/incident pairs on a shared road link, with the seven report columns."""
    speed_limits, incidents = _tables(spark, tables_dir)
    return link_pairs(speed_limits, incidents)


def incident_counts_from(speed_limits: DataFrame, incidents: DataFrame) -> DataFrame:
    """Pairs per (year, category label), NULL year or category dropped."""
    counts = pair_counts(
        speed_limits.where(F.col("vegkategori").isNotNull()),
        incidents.where(F.col("year").isNotNull()),
        object_keys={"vegkategori": decode_category(F.col("vegkategori"))},
        incident_keys=["year"],
    )
    return counts.select("year", "vegkategori", F.col("pairs").alias("incidents"))


INCIDENT_COUNTS_SQL = f"""
SELECT i.year, {_label_sql('s.vegkategori')} AS vegkategori, COUNT(*) AS incidents
FROM speed_limit_snapshot s JOIN incident_store i ON s.veglenkesekvensid = i.veglenkesekvensid
WHERE s.vegkategori IS NOT NULL AND i.year IS NOT NULL
GROUP BY 1, 2
"""


def incident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined incident pairs per year and road-category label, in long form."""
    return incident_counts_from(*_tables(spark, tables_dir))


def incident_report(spark: SparkSession, tables_dir: str, labels: list[str] | None = None) -> DataFrame:
    """Incidents per year (rows) and road-category label (columns), missing cells 0, by year.

    By default the columns are the labels that occur, sorted; pass ``labels`` for a
    fixed set of columns (labels outside it are left out). To list the labels, the long
    counts (years x labels) are written first, so the join runs once either way.
    """
    speed_limits, incidents = _tables(spark, tables_dir)
    require_columns(speed_limits, ["veglenkesekvensid", "vegkategori"])
    require_columns(incidents, ["veglenkesekvensid", "year"])
    long = incident_counts_from(speed_limits, incidents)
    if labels is None:
        long = materialize(long, "incident-counts")
        labels = sorted(r[0] for r in long.select("vegkategori").distinct().collect())
    wide = long.groupBy("year").pivot("vegkategori", list(labels)).agg(F.sum("incidents"))
    cells = [F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias(c) for c in labels]
    return wide.select("year", *cells).orderBy("year")


COUNTY_YEAR_COUNTS_SQL = """
SELECT i.year, s.fylke, COUNT(*) AS incidents,
       COUNT(DISTINCT (i.id, i.year)) AS distinct_incidents
FROM speed_limit_snapshot s JOIN incident_store i ON s.veglenkesekvensid = i.veglenkesekvensid
GROUP BY 1, 2
"""


def county_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs and distinct incidents per year and county of the speed-limit object.

    An incident sits on one link, so distinct incidents of a (year, county) group are
    the distinct incidents of its links, summed once per link that has an object in
    the county.
    """
    speed_limits, incidents = _tables(spark, tables_dir)
    counts = pair_counts(
        speed_limits, incidents,
        object_keys=["fylke"], incident_keys=["year"],
        incident_aggs={"distinct_incidents": F.count_distinct("id", "year")},
    )
    return counts.select("year", "fylke", F.col("pairs").alias("incidents"),
                         F.col("distinct_incidents").cast("bigint").alias("distinct_incidents"))


MUNICIPALITY_INCIDENT_COUNTS_SQL = """
SELECT s.kommune, i.year, COUNT(*) AS incidents, COUNT(DISTINCT s.veglenkesekvensid) AS links
FROM speed_limit_snapshot s JOIN incident_store i ON s.veglenkesekvensid = i.veglenkesekvensid
GROUP BY 1, 2
"""


def municipality_incident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs per municipality and year with the number of distinct links involved."""
    speed_limits, incidents = _tables(spark, tables_dir)
    counts = pair_counts(speed_limits, incidents, object_keys=["kommune"], incident_keys=["year"],
                         incident_aggs={"links": F.lit(1)})
    return counts.select("kommune", "year", F.col("pairs").alias("incidents"),
                         F.col("links").cast("bigint").alias("links"))


SPEED_LIMIT_INCIDENT_COUNTS_SQL = """
SELECT i.year, s.fartsgrense, COUNT(*) AS incidents
FROM speed_limit_snapshot s JOIN incident_store i ON s.veglenkesekvensid = i.veglenkesekvensid
GROUP BY 1, 2
"""


def speed_limit_incident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs per year and posted speed limit."""
    speed_limits, incidents = _tables(spark, tables_dir)
    counts = pair_counts(speed_limits, incidents, object_keys=["fartsgrense"], incident_keys=["year"])
    return counts.select("year", "fartsgrense", F.col("pairs").alias("incidents"))


MAINTENANCE_SHARE_SQL = f"""
SELECT i.year, {_label_sql('s.vegkategori')} AS vegkategori, COUNT(*) AS pairs,
       COUNT(*) FILTER (WHERE lower(trim(i.vegvedlikehold, E' \\t\\n\\r\\f\\v')) = 'ja') AS maintained,
       COUNT(*) FILTER (WHERE i.vegvedlikehold IS NULL
                        OR lower(trim(i.vegvedlikehold, E' \\t\\n\\r\\f\\v')) NOT IN ('ja', 'nei')) AS unknown,
       CAST(COUNT(*) FILTER (WHERE lower(trim(i.vegvedlikehold, E' \\t\\n\\r\\f\\v')) = 'ja') AS DOUBLE) / COUNT(*) AS share
FROM speed_limit_snapshot s JOIN incident_store i ON s.veglenkesekvensid = i.veglenkesekvensid
WHERE s.vegkategori IS NOT NULL AND i.year IS NOT NULL
GROUP BY 1, 2
"""


def maintenance_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of pairs flagged as road maintenance ('ja', trimmed, any case) per year and label."""
    speed_limits, incidents = _tables(spark, tables_dir)
    # The normalised flag is its own projection, so the text is trimmed and lowered once.
    flagged = incidents.where(F.col("year").isNotNull()).select(
        "veglenkesekvensid", "year", F.lower(F.btrim(F.col("vegvedlikehold"), F.lit(WHITE_SPACE))).alias("_flag"))
    flag = F.col("_flag")
    flag_class = F.when(flag == "ja", "ja").when(flag == "nei", "nei").otherwise("unknown")
    counts = pair_counts(
        speed_limits.where(F.col("vegkategori").isNotNull()),
        flagged,
        object_keys={"vegkategori": decode_category(F.col("vegkategori"))},
        incident_keys={"year": F.col("year"), "flag": flag_class},
    )
    out = counts.groupBy("year", "vegkategori").agg(
        F.sum("pairs").alias("pairs"),
        F.sum(F.when(F.col("flag") == "ja", F.col("pairs")).otherwise(0)).alias("maintained"),
        F.sum(F.when(F.col("flag") == "unknown", F.col("pairs")).otherwise(0)).alias("unknown"),
    )
    return out.select("year", "vegkategori", F.col("pairs").cast("bigint").alias("pairs"),
                      F.col("maintained").cast("bigint").alias("maintained"),
                      F.col("unknown").cast("bigint").alias("unknown"),
                      (F.col("maintained") / F.col("pairs")).cast("double").alias("share"))


TOP_LINKS_BY_INCIDENTS_SQL = """
WITH per_link AS (
  SELECT veglenkesekvensid, COUNT(*) AS incidents FROM incident_store
  WHERE veglenkesekvensid IS NOT NULL GROUP BY 1
), top AS (
  SELECT veglenkesekvensid, incidents,
         CAST(row_number() OVER (ORDER BY incidents DESC, veglenkesekvensid) AS INTEGER) AS rank
  FROM per_link
)
SELECT t.rank, t.veglenkesekvensid, t.incidents,
       (SELECT COUNT(*) FROM speed_limit_snapshot s WHERE s.veglenkesekvensid = t.veglenkesekvensid) AS objects
FROM top t WHERE t.rank <= 100
"""


def top_links_by_incidents(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` links with most incidents, with the number of speed-limit rows on each.

    The ordering runs as a distributed top-k (per-partition top rows, then a merge);
    only ``top`` rows are ranked and joined to the object counts.
    """
    speed_limits, incidents = _tables(spark, tables_dir)
    per_link = (incidents.where(F.col(LINK).isNotNull()).groupBy(LINK)
                .agg(F.count(F.lit(1)).alias("incidents")))
    best = per_link.orderBy(F.col("incidents").desc(), F.col(LINK).asc()).limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("incidents").desc(), F.col(LINK).asc())).cast("int"))
    objects = (speed_limits.where(F.col(LINK).isNotNull())
               .join(F.broadcast(ranked.select(LINK)), LINK, "left_semi")
               .groupBy(LINK).agg(F.count(F.lit(1)).alias("objects")))
    return (F.broadcast(ranked).join(objects, LINK, "left")
            .select("rank", LINK, "incidents", F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects"))
            .orderBy("rank"))


UNMATCHED_INCIDENTS_SQL = """
SELECT i.year, COUNT(*) AS incidents,
       COUNT(*) FILTER (WHERE i.veglenkesekvensid IS NULL) AS no_link,
       COUNT(*) FILTER (WHERE i.veglenkesekvensid IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM speed_limit_snapshot s WHERE s.veglenkesekvensid = i.veglenkesekvensid)) AS unmatched,
       COUNT(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM speed_limit_snapshot s WHERE s.veglenkesekvensid = i.veglenkesekvensid)) AS matched
FROM incident_store i GROUP BY 1
"""


def unmatched_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: incidents, those without a link, and those whose link has no object."""
    speed_limits, incidents = _tables(spark, tables_dir)
    per_link_year = incidents.groupBy(LINK, "year").agg(F.count(F.lit(1)).alias("n"))
    known_links = speed_limits.where(F.col(LINK).isNotNull()).select(LINK).distinct().withColumn("_known", F.lit(True))
    flagged = per_link_year.join(known_links, LINK, "left")
    out = flagged.groupBy("year").agg(
        F.sum("n").alias("incidents"),
        F.sum(F.when(F.col(LINK).isNull(), F.col("n")).otherwise(0)).alias("no_link"),
        F.sum(F.when(F.col(LINK).isNotNull() & F.col("_known").isNull(), F.col("n")).otherwise(0)).alias("unmatched"),
    )
    return out.select("year", *[F.col(c).cast("bigint").alias(c) for c in ("incidents", "no_link", "unmatched")],
                      (F.col("incidents") - F.col("no_link") - F.col("unmatched")).cast("bigint").alias("matched"))


OBJECTS_WITHOUT_INCIDENTS_SQL = """
SELECT nvdb_id, veglenkesekvensid, vegkategori, fartsgrense
FROM (SELECT DISTINCT * FROM speed_limit_snapshot) s
WHERE s.veglenkesekvensid IS NULL
   OR NOT EXISTS (SELECT 1 FROM incident_store i WHERE i.veglenkesekvensid = s.veglenkesekvensid)
"""


def objects_without_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct speed-limit rows whose link is missing or carries no incident."""
    speed_limits, incidents = _tables(spark, tables_dir)
    incident_links = incidents.where(F.col(LINK).isNotNull()).select(LINK).distinct()
    return (speed_limits.join(incident_links, LINK, "left_anti").distinct()
            .select("nvdb_id", LINK, "vegkategori", "fartsgrense"))


LINK_FANOUT_SQL = """
WITH o AS (
  SELECT veglenkesekvensid, COUNT(DISTINCT nvdb_id) AS objects, COUNT(*) AS object_rows
  FROM speed_limit_snapshot WHERE veglenkesekvensid IS NOT NULL GROUP BY 1
  HAVING COUNT(DISTINCT nvdb_id) >= 2
), i AS (
  SELECT veglenkesekvensid, COUNT(*) AS incidents FROM incident_store GROUP BY 1
)
SELECT o.veglenkesekvensid, o.objects, o.object_rows, COALESCE(i.incidents, 0) AS incidents,
       o.object_rows * COALESCE(i.incidents, 0) AS pairs
FROM o LEFT JOIN i ON o.veglenkesekvensid = i.veglenkesekvensid
"""


def link_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links with two or more distinct objects and the pair count they produce."""
    speed_limits, incidents = _tables(spark, tables_dir)
    shared = (speed_limits.where(F.col(LINK).isNotNull()).groupBy(LINK)
              .agg(F.count_distinct("nvdb_id").alias("objects"), F.count(F.lit(1)).alias("object_rows"))
              .where(F.col("objects") >= 2))
    per_link = incidents.where(F.col(LINK).isNotNull()).groupBy(LINK).agg(F.count(F.lit(1)).alias("incidents"))
    joined = shared.join(per_link, LINK, "left")
    n = F.coalesce(F.col("incidents"), F.lit(0))
    return joined.select(LINK, F.col("objects").cast("bigint").alias("objects"), "object_rows",
                         n.cast("bigint").alias("incidents"), (F.col("object_rows") * n).cast("bigint").alias("pairs"))


CATEGORY_YEAR_TREND_SQL = f"""
WITH c AS ({INCIDENT_COUNTS_SQL}),
labels AS (SELECT DISTINCT vegkategori FROM c),
grid AS (SELECT l.vegkategori, CAST(y AS INTEGER) AS year FROM labels l, range(2022, 2027) t(y)),
filled AS (
  SELECT g.vegkategori, g.year, COALESCE(c.incidents, 0) AS incidents
  FROM grid g LEFT JOIN c ON c.vegkategori = g.vegkategori AND c.year = g.year
)
SELECT vegkategori, year, incidents,
       CASE WHEN year > 2022 THEN lag(incidents) OVER (PARTITION BY vegkategori ORDER BY year) END AS previous,
       CASE WHEN year > 2022 THEN incidents - lag(incidents) OVER (PARTITION BY vegkategori ORDER BY year) END AS change
FROM filled
"""


def category_year_trend(spark: SparkSession, tables_dir: str, years: tuple[int, ...] = DECLARED_YEARS) -> DataFrame:
    """Pairs per label and year over the declared years, with the change from the year before."""
    years = sorted(years)
    # One column per year, turned back into rows, gives years without pairs their zero.
    per_label = incident_counts(spark, tables_dir).groupBy("vegkategori").agg(*[
        F.sum(F.when(F.col("year") == y, F.col("incidents")).otherwise(0)).cast("bigint").alias(f"y{y}") for y in years])
    before = [F.lit(None).cast("bigint"), *[F.col(f"y{y}") for y in years[:-1]]]
    cells = [F.struct(F.lit(y).cast("int").alias("year"), F.col(f"y{y}").alias("incidents"), previous.alias("previous"))
             for y, previous in zip(years, before, strict=True)]
    return (per_label.select("vegkategori", F.inline(F.array(*cells)))
            .withColumn("change", F.col("incidents") - F.col("previous")))


RANK_LINKS_WITHIN_COUNTY_SQL = """
WITH p AS (
  SELECT s.fylke, s.veglenkesekvensid, COUNT(*) AS pairs
  FROM speed_limit_snapshot s JOIN incident_store i ON s.veglenkesekvensid = i.veglenkesekvensid
  WHERE s.fylke IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT fylke, CAST(row_number() OVER (PARTITION BY fylke ORDER BY pairs DESC, veglenkesekvensid) AS INTEGER) AS rank,
         veglenkesekvensid, pairs FROM p
)
SELECT * FROM r WHERE rank <= 10
"""


def rank_links_within_county(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` links by pairs within each county.

    The rank filter lets Spark cut each county to its best rows inside every task
    before the shuffle (window group limit), so a county's links never meet in one task.
    """
    speed_limits, incidents = _tables(spark, tables_dir)
    counts = pair_counts(speed_limits.where(F.col("fylke").isNotNull()), incidents,
                         object_keys=["fylke", LINK])
    w = Window.partitionBy("fylke").orderBy(F.col("pairs").desc(), F.col(LINK).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "fylke", F.col("rank").cast("int").alias("rank"), LINK, F.col("pairs").cast("bigint").alias("pairs"))


INCIDENT_REPORT_ROLLUP_SQL = f"""
WITH c AS ({INCIDENT_COUNTS_SQL})
SELECT 'year_category' AS level, year, vegkategori, incidents FROM c
UNION ALL SELECT 'year', year, NULL, SUM(incidents)::BIGINT FROM c GROUP BY year
UNION ALL SELECT 'category', NULL, vegkategori, SUM(incidents)::BIGINT FROM c GROUP BY vegkategori
UNION ALL SELECT 'all', NULL, NULL, SUM(incidents)::BIGINT FROM c
"""


def incident_report_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair counts per (year, label) with subtotals per year, per label and overall."""
    counts = incident_counts(spark, tables_dir)
    cube = counts.cube("year", "vegkategori").agg(F.sum("incidents").alias("incidents"),
                                                   F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "year_category").when(F.col("_g") == 1, "year")
             .when(F.col("_g") == 2, "category").otherwise("all"))
    return cube.select(level.alias("level"), "year", "vegkategori", F.col("incidents").cast("bigint").alias("incidents"))


def incident_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident pairs per kilometre of speed-limit road, per year and category label.

    Road length per label is the summed WKT line length of the distinct snapshot rows
    of that label (metres in the projected coordinate system, NULL geometries left
    out); pairs are counted as in ``incident_counts``. A label without measurable
    road gets NULL density.
    """
    speed_limits, incidents = _tables(spark, tables_dir)
    roads = (speed_limits.distinct().where(F.col("vegkategori").isNotNull())
             .groupBy(decode_category(F.col("vegkategori")).alias("vegkategori"))
             .agg((F.sum(linestring_length(F.col("geometri_wkt"))) / 1000.0).alias("road_km")))
    counts = incident_counts_from(speed_limits, incidents)
    joined = counts.join(roads, "vegkategori", "left")
    density = F.when(F.col("road_km") > 0, F.col("incidents") / F.col("road_km"))
    return joined.select("year", "vegkategori", "incidents", F.col("road_km").cast("double").alias("road_km"),
                         density.cast("double").alias("incidents_per_km"))
