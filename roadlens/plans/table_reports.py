"""Reports over one stored table: the speed-limit snapshot or the incident store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import decode_category, utc_month_start, utc_year
from roadlens.functions.geometry import linestring_length
from roadlens.schemas import CATEGORY_LABELS, INCIDENT_COLUMNS, INCIDENT_CONTENT, SPEED_LIMIT_COLUMNS
from roadlens.session import read_table

LINK = "veglenkesekvensid"


def _label_sql(column: str) -> str:
    whens = " ".join(f"WHEN '{code}' THEN '{label}'" for code, label in CATEGORY_LABELS.items())
    return f"CASE {column} {whens} ELSE {column} END"


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "speed_limit_snapshot")


def _incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_store")


# ---------------------------------------------------------------- speed-limit snapshot

DECODE_CATEGORIES_SQL = f"""
SELECT vegkategori, {_label_sql('vegkategori')} AS label, COUNT(*) AS objects
FROM speed_limit_snapshot GROUP BY vegkategori
"""


def decode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category code of the snapshot with its display label and row count."""
    counts = _snapshot(spark, tables_dir).groupBy("vegkategori").agg(F.count(F.lit(1)).alias("objects"))
    return counts.select("vegkategori", decode_category(F.col("vegkategori")).alias("label"), "objects")


SPEED_LIMIT_DISTRIBUTION_SQL = f"""
SELECT {_label_sql('vegkategori')} AS vegkategori, fartsgrense, COUNT(*) AS objects
FROM (SELECT DISTINCT * FROM speed_limit_snapshot) GROUP BY 1, 2
"""


def speed_limit_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct snapshot rows per category label and posted speed limit."""
    rows = _snapshot(spark, tables_dir).distinct()
    return (rows.groupBy(decode_category(F.col("vegkategori")).alias("vegkategori"), "fartsgrense")
            .agg(F.count(F.lit(1)).alias("objects")))


COUNTY_COVERAGE_SQL = """
SELECT fylke, COUNT(DISTINCT nvdb_id) AS objects, COUNT(DISTINCT veglenkesekvensid) AS links,
       COUNT(DISTINCT kommune) AS municipalities, COUNT(*) FILTER (WHERE fartsgrense IS NULL) AS missing_speed
FROM (SELECT DISTINCT * FROM speed_limit_snapshot) GROUP BY fylke
"""


def county_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county: distinct objects, links, municipalities, and rows without a speed value."""
    rows = _snapshot(spark, tables_dir).distinct()
    return rows.groupBy("fylke").agg(
        F.count_distinct("nvdb_id").alias("objects"),
        F.count_distinct(LINK).alias("links"),
        F.count_distinct("kommune").alias("municipalities"),
        F.count_if(F.col("fartsgrense").isNull()).alias("missing_speed"),
    )


SNAPSHOT_KEY_VIOLATIONS_SQL = """
SELECT nvdb_id, SUM(n)::BIGINT AS rows, COUNT(*) AS distinct_rows
FROM (SELECT nvdb_id, vegkategori, fylke, kommune, veglenkesekvensid, startdato, sist_modifisert,
             geometri_wkt, fartsgrense, COUNT(*) AS n
      FROM speed_limit_snapshot GROUP BY ALL)
GROUP BY nvdb_id HAVING SUM(n) >= 2
"""


def snapshot_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object ids held by two or more snapshot rows, with their distinct-row count."""
    per_row = _snapshot(spark, tables_dir).groupBy(*SPEED_LIMIT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_row.groupBy("nvdb_id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_id.where(F.col("rows") >= 2).select("nvdb_id", F.col("rows").cast("bigint"), "distinct_rows")


def table_check(spark: SparkSession, tables_dir: str, sample_size: int = 5) -> DataFrame:
    """Row count of the speed-limit table and, only when it has rows, a small sample.

    The count runs first; the sample query is built only when the count is above 0.
    With no rows the result is a single row with ``row_count`` 0 and NULL columns.
    """
    table = _snapshot(spark, tables_dir).select(*SPEED_LIMIT_COLUMNS)
    n = table.count()
    if n > 0:
        return table.limit(min(sample_size, n)).select(F.lit(n).cast("bigint").alias("row_count"), *SPEED_LIMIT_COLUMNS)
    empty = spark.range(1).select(F.lit(0).cast("bigint").alias("row_count"))
    for field in table.schema.fields:
        empty = empty.withColumn(field.name, F.lit(None).cast(field.dataType))
    return empty


STORED_TABLES = ("fetch_runs", "road_pages", "speed_limit_snapshot", "incident_store", "incident_csv")

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows FROM {t}" for t in STORED_TABLES)


def table_row_counts(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = STORED_TABLES) -> DataFrame:
    """Rows of every stored and landed table (0 for an empty one), repeated rows included."""
    parts = [read_table(spark, tables_dir, t).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- incident store

_CONTENT = ", ".join(INCIDENT_CONTENT)

DUPLICATE_INCIDENT_LOADS_SQL = f"""
SELECT {_CONTENT}, COUNT(*) AS copies, COUNT(DISTINCT created_at) AS loads,
       MIN(created_at) AS first_created_at, MAX(created_at) AS last_created_at
FROM incident_store GROUP BY {_CONTENT} HAVING COUNT(*) >= 2
"""


def duplicate_incident_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident contents stored two or more times, with how many loads they came from."""
    return (_incidents(spark, tables_dir).groupBy(*INCIDENT_CONTENT)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("created_at").alias("loads"),
                 F.min("created_at").alias("first_created_at"), F.max("created_at").alias("last_created_at"))
            .where(F.col("copies") >= 2))


DEDUPE_INCIDENTS_SQL = f"""
SELECT id, created_at, updated_at, {_CONTENT} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_CONTENT} ORDER BY created_at, id) AS rn FROM incident_store)
WHERE rn = 1
"""


def dedupe_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incident row per distinct content: the earliest loaded copy (ties: smallest id).

    ``min`` over a struct ordered (created_at, id, ...) is an ordinary aggregate, so it
    is combined inside each task before the shuffle and a content stored many times
    costs one row per task, not one group in one task.
    """
    incidents = _incidents(spark, tables_dir)
    best = F.min(F.struct("created_at", "id", "updated_at")).alias("_best")
    picked = incidents.groupBy(*INCIDENT_CONTENT).agg(best)
    return picked.select(F.col("_best.id").alias("id"), F.col("_best.created_at").alias("created_at"),
                         F.col("_best.updated_at").alias("updated_at"), *INCIDENT_CONTENT).select(*INCIDENT_COLUMNS)


LATE_INCIDENTS_SQL = """
SELECT year, CAST(year(created_at AT TIME ZONE 'UTC') AS INTEGER) AS load_year, COUNT(*) AS incidents,
       COUNT(DISTINCT created_at) AS loads
FROM incident_store WHERE year(created_at AT TIME ZONE 'UTC') > year GROUP BY 1, 2
"""


def late_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents loaded after the end of their year, per incident year and load year."""
    incidents = _incidents(spark, tables_dir).withColumn("load_year", utc_year(F.col("created_at")))
    return (incidents.where(F.col("load_year") > F.col("year")).groupBy("year", "load_year")
            .agg(F.count(F.lit(1)).alias("incidents"), F.count_distinct("created_at").alias("loads")))


LOAD_VOLUME_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
       COUNT(DISTINCT created_at) AS loads, COUNT(*) AS rows, COUNT(DISTINCT year) AS years
FROM incident_store GROUP BY 1
"""


def load_volume_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads, rows and incident years per UTC calendar month of load time."""
    return (_incidents(spark, tables_dir).groupBy(utc_month_start(F.col("created_at")).alias("month"))
            .agg(F.count_distinct("created_at").alias("loads"), F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("year").alias("years")))


POSITION_HISTOGRAM_SQL = """
SELECT year, CAST(LEAST(FLOOR(relativ_posisjon * 10), 9) AS INTEGER) AS bin, COUNT(*) AS incidents
FROM incident_store WHERE relativ_posisjon BETWEEN 0 AND 1 GROUP BY 1, 2
"""


def position_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Incidents per year in ``bins`` equal bins of position along the link (1.0 in the last)."""
    pos = F.col("relativ_posisjon")
    incidents = _incidents(spark, tables_dir).where((pos >= 0) & (pos <= 1))
    bin_ = F.least(F.floor(pos * bins), F.lit(bins - 1)).cast("int")
    return incidents.groupBy("year", bin_.alias("bin")).agg(F.count(F.lit(1)).alias("incidents"))


# ---------------------------------------------------------------- estimates and samples

def approx_distinct_links(spark: SparkSession, tables_dir: str, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL links per year.

    Each task keeps a fixed-size sketch per year, so memory does not grow with links.
    """
    return (_incidents(spark, tables_dir).groupBy("year")
            .agg(F.approx_count_distinct(LINK, relative_error).cast("double").alias("distinct_links")))


def approx_position_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 90th percentile of positions per year from a quantile sketch.

    ``percentile_approx`` returns a value of the data whose rank error is at most
    1/accuracy of the year's rows.
    """
    pos = F.col("relativ_posisjon")
    q = F.percentile_approx(pos, [0.25, 0.5, 0.75, 0.9], accuracy)
    out = _incidents(spark, tables_dir).where(pos.isNotNull()).groupBy("year").agg(q.alias("q"))
    return out.select("year", *[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))])


def approx_top_links(spark: SparkSession, tables_dir: str, share: float = 0.01,
                     max_items_tracked: int = 10000) -> DataFrame:
    """Links carrying at least ``share`` of all linked incidents, with estimated counts.

    Uses a frequent-items sketch (``approx_top_k``) of bounded size per task: a count
    is under-estimated by at most about n / max_items_tracked. Links are reported when
    their estimate reaches three quarters of the threshold, which keeps every true
    heavy hitter and no link below half the threshold.
    """
    linked = _incidents(spark, tables_dir).where(F.col(LINK).isNotNull())
    k = int(1 / (0.75 * share)) + 1
    sketch = linked.agg(F.count(F.lit(1)).alias("n"),
                        F.expr(f"approx_top_k({LINK}, {k}, {max_items_tracked})").alias("top"))
    items = sketch.select("n", F.explode("top").alias("t"))
    return (items.where(F.col("t.count") >= F.col("n") * (0.75 * share))
            .select(F.col("t.item").cast("bigint").alias(LINK), F.col("t.count").cast("double").alias("est_incidents")))


def sample_incidents_by_year(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                             seed: int = 20240101) -> DataFrame:
    """Bernoulli sample of incident rows: each row kept independently with ``fraction``.

    Independent per-row draws give every year its proportional share without a
    per-year count, and the fixed seed makes the sample repeatable.
    """
    chance = F.pmod(F.xxhash64("id", "year", F.lit(seed)), F.lit(1 << 32)) / float(1 << 32)
    return _incidents(spark, tables_dir).where(chance < fraction)


def road_length_by_speed_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilometres of road per category label and posted speed limit.

    Length is the WKT line length of each distinct snapshot row (metres in the
    projected coordinate system); rows whose geometry cannot be measured are counted
    in ``unmeasured`` instead. NULL category and NULL limit form their own groups.
    """
    rows = _snapshot(spark, tables_dir).distinct()
    length = linestring_length(F.col("geometri_wkt"))
    return (rows.groupBy(decode_category(F.col("vegkategori")).alias("vegkategori"), "fartsgrense")
            .agg(F.count(F.lit(1)).alias("objects"),
                 F.count_if(length.isNull()).alias("unmeasured"),
                 F.coalesce(F.sum(length) / 1000.0, F.lit(0.0)).alias("road_km")))
