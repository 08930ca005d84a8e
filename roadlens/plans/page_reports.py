"""Queries over landed API responses: objects, chain health, versions and comparisons."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions import first_element, parse_double, parse_whole_number, property_entry
from roadlens.operators import pages as P
from roadlens.operators.links import hot_links, salted_link_join
from roadlens.schemas import SPEED_LIMIT_COLUMNS, SPEED_LIMIT_PROPERTY
from roadlens.session import fresh_dir, read_table

LINK = "veglenkesekvensid"


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "road_pages")


def explode_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per road object of every good response, with where it came from and its JSON text."""
    return P.object_texts(_pages(spark, tables_dir))


def flatten_road_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed object flattened to the nine typed speed-limit columns, nothing dropped."""
    return P.flatten(P.parsed_objects(_pages(spark, tables_dir)))


def page_chain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (run, chain): attempts, failures, served pages and objects, completeness, cursor check."""
    return P.chain_status(P.written_index(_pages(spark, tables_dir)))


def bad_responses(pages: DataFrame) -> DataFrame:
    """Unusable responses with the reason and whether a later good retry of the page exists."""
    index = P.written_index(pages)
    last_good = (index.where(F.col("good")).groupBy(*P.POSITION_KEYS)
                 .agg(F.max("fetched_at").alias("_last_good")))
    bad = index.where(~F.col("good")).join(last_good, list(P.POSITION_KEYS), "left")
    reason = (F.when(F.col("http_status").isNull(), "no_response")
              .when(F.col("http_status") != 200, "http_error").otherwise("unparseable"))
    retried = F.coalesce(F.col("_last_good") > F.col("fetched_at"), F.lit(False))
    return bad.select("fetch_id", "run_id", "chain", "page_no", "http_status", "fetched_at",
                      reason.alias("reason"), retried.alias("retried"))


def quarantine_bad_pages(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write every unusable landed response to a quarantine table and return that table."""
    target = quarantine_path or os.path.join(fresh_dir(spark, "quarantine"), "bad_pages")
    bad_responses(_pages(spark, tables_dir)).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: chains, served pages and objects, distinct ids, attempts, failures, time span."""
    pages = _pages(spark, tables_dir)
    runs = read_table(spark, tables_dir, "fetch_runs").select("run_id", "mode")
    index = P.written_index(pages)
    chains = P.chain_status(index).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("chains"), F.sum("pages").alias("pages"), F.sum("objects").alias("objects"),
        F.sum("attempts").alias("attempts"), F.sum("failed").alias("failed"),
        F.min("first_fetched_at").alias("started_at"), F.max("last_fetched_at").alias("finished_at"))
    ids = (P.served_objects(pages, index=index, follow_links=False).select("run_id", P.flat_columns(F.col("obj"))[0])
           .where(F.col("nvdb_id").isNotNull())
           .groupBy("run_id").agg(F.count_distinct("nvdb_id").alias("distinct_ids")))
    out = runs.join(chains, "run_id", "left").join(ids, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "run_id", "mode",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("chains", "pages", "objects", "distinct_ids", "attempts", "failed")],
        "started_at", "finished_at")


def parse_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flattened column: objects carrying a source value, and how many of those convert."""
    objects = P.parsed_objects(_pages(spark, tables_dir))
    obj = F.col("obj")
    loc = obj["lokasjon"]
    speed = property_entry(obj["egenskaper"], SPEED_LIMIT_PROPERTY)
    sources = {
        "nvdb_id": obj["id"],
        "vegkategori": first_element(loc["vegsystemreferanser"])["vegsystem"]["vegkategori"],
        "fylke": first_element(loc["fylker"]),
        "kommune": first_element(loc["kommuner"]),
        "veglenkesekvensid": first_element(loc["stedfestinger"])["veglenkesekvensid"],
        "startdato": obj["metadata"]["startdato"],
        "sist_modifisert": obj["metadata"]["sist_modifisert"],
        "geometri_wkt": obj["geometri"]["wkt"],
        "fartsgrense": speed["verdi"],
    }
    flat = objects.select(*[sources[c].isNotNull().alias(f"present_{c}") for c in SPEED_LIMIT_COLUMNS],
                          *P.flat_columns(obj))
    sums = flat.agg(*[F.count_if(F.col(f"present_{c}")).alias(f"p_{c}") for c in SPEED_LIMIT_COLUMNS],
                    *[F.count_if(F.col(f"present_{c}") & F.col(c).isNotNull()).alias(f"v_{c}") for c in SPEED_LIMIT_COLUMNS])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"p_{c}").alias("present"),
                              F.col(f"v_{c}").alias("parsed")) for c in SPEED_LIMIT_COLUMNS])
    return sums.select(F.inline(rows)).select(
        "column_name", "present", "parsed", (F.col("present") - F.col("parsed")).alias("failed"))


def _flat_with_fetch(pages: DataFrame) -> DataFrame:
    return P.flatten(P.parsed_objects(pages), keep=("run_id", "fetched_at"))


def latest_object_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently modified version of every object id seen in any landed run."""
    return P.latest_versions(_flat_with_fetch(_pages(spark, tables_dir)))


def objects_changed_since(spark: SparkSession, tables_dir: str,
                          cutoff: str = "2026-11-16T02:00:00Z") -> DataFrame:
    """Current versions of objects modified strictly after ``cutoff`` (ISO 8601)."""
    latest = latest_object_versions(spark, tables_dir)
    return latest.where(F.col("sist_modifisert") > F.lit(cutoff).cast("timestamp"))


def objects_in_counties(spark: SparkSession, tables_dir: str, run_id: int = 1,
                        counties: tuple[int, ...] | int = (11,)) -> DataFrame:
    """Objects of a run's served pages listed in any wanted county, one row per distinct flat row."""
    if isinstance(counties, int):
        counties = (counties,)
    objects = P.served_objects(_pages(spark, tables_dir), run_id)
    listed = F.transform(F.col("obj.lokasjon.fylker"), lambda x: parse_whole_number(x, "int"))
    wanted = F.array(*[F.lit(int(c)) for c in counties])
    hits = objects.where(F.coalesce(F.arrays_overlap(listed, wanted), F.lit(False)))
    return hits.select(*P.flat_columns(F.col("obj"))).distinct()


def object_property_values(spark: SparkSession, tables_dir: str, run_id: int = 1,
                           name: str = "vedtaksnummer") -> DataFrame:
    """Value of a named property (name matched ignoring case) per object of a run's served pages."""
    objects = P.served_objects(_pages(spark, tables_dir), run_id)
    entry = property_entry(F.col("obj.egenskaper"), name)
    found = objects.select(parse_whole_number(F.col("obj.id"), "bigint").alias("nvdb_id"), entry.alias("_e"))
    return (found.where(F.col("nvdb_id").isNotNull() & F.col("_e").isNotNull())
            .select("nvdb_id", F.col("_e.verdi").alias("verdi")).distinct())


def object_property_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property names of all landed objects: objects carrying each, entries, missing values."""
    objects = P.parsed_objects(_pages(spark, tables_dir))
    entries = objects.select("fetch_id", "position", F.explode(F.col("obj.egenskaper")).alias("e"))
    per_object = entries.groupBy(F.col("e.navn").alias("navn"), "fetch_id", "position").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("e.verdi").isNull()).alias("nulls"))
    return per_object.groupBy("navn").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("n").cast("bigint").alias("entries"),
        F.sum("nulls").cast("bigint").alias("null_values"))


def _run_rows(spark: SparkSession, tables_dir: str, run_id: int) -> DataFrame:
    """Distinct flattened rows of a run's served objects."""
    objects = P.served_objects(_pages(spark, tables_dir), run_id)
    return objects.select(*P.flat_columns(F.col("obj"))).distinct()


def snapshot_diff(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """Objects added, removed or changed between the stored table and a full fetch run.

    Both sides are reduced to distinct rows. An id is unchanged when both sides hold
    the same number of rows and all of them match a row of the other side (NULL equals
    NULL). Only joins and aggregates are used, so an id with many rows is never
    gathered into one list. With one row on each side, the differing columns are named.
    """
    old = (read_table(spark, tables_dir, "speed_limit_snapshot").select(*SPEED_LIMIT_COLUMNS)
           .where(F.col("nvdb_id").isNotNull()).distinct())
    new = _run_rows(spark, tables_dir, run_id).where(F.col("nvdb_id").isNotNull())
    o, n = old.alias("o"), new.alias("n")
    same_row = None
    for c in SPEED_LIMIT_COLUMNS:
        term = F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
        same_row = term if same_row is None else same_row & term
    matched = o.join(n, same_row, "inner").groupBy(F.col("o.nvdb_id").alias("nvdb_id")).agg(
        F.count(F.lit(1)).alias("matched"))
    old_n = old.groupBy("nvdb_id").agg(F.count(F.lit(1)).alias("old_n"), F.first(F.struct(*SPEED_LIMIT_COLUMNS)).alias("old_row"))
    new_n = new.groupBy("nvdb_id").agg(F.count(F.lit(1)).alias("new_n"), F.first(F.struct(*SPEED_LIMIT_COLUMNS)).alias("new_row"))
    both = old_n.join(new_n, "nvdb_id", "full_outer").join(matched, "nvdb_id", "left")
    unchanged = ((F.col("old_n") == F.col("new_n")) & (F.coalesce(F.col("matched"), F.lit(0)) == F.col("old_n")))
    differs = both.where(~F.coalesce(unchanged, F.lit(False)))
    single = (F.col("old_n") == 1) & (F.col("new_n") == 1)
    names = F.array(*[F.when(~F.col("old_row")[c].eqNullSafe(F.col("new_row")[c]), F.lit(c))
                      for c in SPEED_LIMIT_COLUMNS])
    changed_columns = F.when(F.coalesce(single, F.lit(False)), F.filter(names, lambda x: x.isNotNull())) \
        .otherwise(F.array().cast("array<string>"))
    change = (F.when(F.col("old_n").isNull(), "added").when(F.col("new_n").isNull(), "removed").otherwise("changed"))
    return differs.select("nvdb_id", change.alias("change"), changed_columns.alias("changed_columns"))


def object_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every object's versions from the stored table and all landed runs.

    A version is a distinct (nvdb_id, sist_modifisert). Rows sharing one are resolved
    as for the latest version, with landed rows ahead of stored rows; each version is
    valid until the next later version of the same id.
    """
    flat = _flat_with_fetch(_pages(spark, tables_dir)).select(
        *SPEED_LIMIT_COLUMNS, F.lit(1).alias("_src"), "run_id", "fetched_at")
    stored = read_table(spark, tables_dir, "speed_limit_snapshot").select(
        *SPEED_LIMIT_COLUMNS, F.lit(0).alias("_src"), F.lit(None).cast("int").alias("run_id"),
        F.lit(None).cast("timestamp").alias("fetched_at"))
    rows = flat.unionByName(stored).where(F.col("nvdb_id").isNotNull() & F.col("sist_modifisert").isNotNull())
    key = F.struct(
        (-F.col("_src")).alias("k0"),
        F.coalesce(-F.col("run_id"), F.lit(2**31)).alias("k1"),
        F.coalesce(-F.unix_micros(F.col("fetched_at")), F.lit(2**63 - 1)).alias("k2"),
        *[F.col(c) for c in SPEED_LIMIT_COLUMNS])
    versions = rows.groupBy("nvdb_id", "sist_modifisert").agg(F.min(key).alias("_b"))
    w = Window.partitionBy("nvdb_id").orderBy("sist_modifisert")
    valid_to = F.lead("sist_modifisert").over(w)
    return versions.select(
        "nvdb_id", F.col("sist_modifisert").alias("valid_from"), valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        F.col("_b.vegkategori").alias("vegkategori"), F.col(f"_b.{LINK}").alias(LINK),
        F.col("_b.fartsgrense").alias("fartsgrense"))


def speed_limit_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose posted limit differs between the stored table and their latest landed version."""
    old = read_table(spark, tables_dir, "speed_limit_snapshot").select(*SPEED_LIMIT_COLUMNS).distinct()
    single = (old.groupBy("nvdb_id").agg(F.count(F.lit(1)).alias("_n"), F.first("fartsgrense").alias("old_limit"))
              .where(F.col("_n") == 1).select("nvdb_id", "old_limit"))
    new = latest_object_versions(spark, tables_dir)
    both = single.join(new, "nvdb_id").where(
        F.col("old_limit").isNotNull() & F.col("fartsgrense").isNotNull() & (F.col("old_limit") != F.col("fartsgrense")))
    return both.select("nvdb_id", "old_limit", F.col("fartsgrense").alias("new_limit"),
                       (F.col("fartsgrense") - F.col("old_limit")).alias("change"),
                       F.col("sist_modifisert").alias("changed_at"), LINK, "vegkategori")


def object_placements(objects: DataFrame) -> DataFrame:
    """Usable placements of parsed objects on road links, with the flattened columns of their object.

    Adds the road number ``vegnummer``, ``startposisjon``, ``sluttposisjon`` and
    ``placements`` (elements in the object's own list); ``veglenkesekvensid`` is that of
    the placement.
    """
    road = first_element(F.col("obj.lokasjon.vegsystemreferanser"))["vegsystem"]
    flat = objects.select(*P.flat_columns(F.col("obj")), parse_whole_number(road["nummer"], "int").alias("vegnummer"), F.size("obj.lokasjon.stedfestinger").alias("placements"),
                          F.explode("obj.lokasjon.stedfestinger").alias("p"))
    placed = flat.withColumns({LINK: parse_whole_number(F.col("p.veglenkesekvensid"), "bigint"),
                               "startposisjon": parse_double(F.col("p.startposisjon")),
                               "sluttposisjon": parse_double(F.col("p.sluttposisjon"))}).drop("p")
    return placed.dropna(subset=["nvdb_id", LINK, "startposisjon", "sluttposisjon"])


def covering_placements(placements: DataFrame, events: DataFrame) -> DataFrame:
    """Each row of ``events`` with every placement on its link that covers its position, busy links salted over several tasks.

    ``events`` has a link and a ``relativ_posisjon``, neither of them NULL.
    """
    def covers(objects: DataFrame, events: DataFrame):
        return (objects["startposisjon"] <= events["relativ_posisjon"]) & (events["relativ_posisjon"] <= objects["sluttposisjon"])

    joined = salted_link_join(placements, events, hot_links(events), events.sparkSession.sparkContext.defaultParallelism, condition=covers)
    return joined.drop(placements[LINK])


def covered_incidents(placements: DataFrame, incidents: DataFrame) -> DataFrame:
    """Each incident with every placement on its link that covers its position."""
    return covering_placements(placements, incidents.select("id", "year", LINK, "relativ_posisjon").dropna(subset=[LINK, "relativ_posisjon"]))


def positional_link_join(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """Incidents matched to the object placements on their link whose span covers their position.

    A range condition on top of an equi-join on the link: Spark joins on the link
    and filters the span inside the join, so no pair outside a link is ever formed.
    Busy links are salted over several tasks as in ``link_join``.
    """
    placements = object_placements(P.served_objects(_pages(spark, tables_dir), run_id)).select(
        "nvdb_id", LINK, "startposisjon", "sluttposisjon", "fartsgrense").distinct()
    joined = covered_incidents(placements, read_table(spark, tables_dir, "incident_store"))
    return joined.select("id", "year", LINK, "relativ_posisjon", "nvdb_id", "startposisjon", "sluttposisjon", "fartsgrense")
