"""Landed responses of the cursor-paged object API.

A landed response is one row of the page table: run, chain, page number, URL, fetch
time, HTTP status and body. The same response may be landed twice (same fetch_id); a
page position may be attempted several times. These operators answer, with plain
DataFrame plans:

* which responses are good (status 200, body a JSON object whose ``objekter`` is a list),
* which good response serves each (run, chain, page) position (the latest fetched),
* where each chain ends (its first served page without objects or without a next link),
* the objects on those pages, as JSON text or flattened to the speed-limit columns.

The large ``body`` column is parsed inside the JVM by ``from_json`` with explicit
schemas whose leaves are text, so an unexpected JSON type never fails a parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import (
    first_element, parse_iso_timestamp, parse_whole_number, property_entry,
)
from roadlens.schemas import PAGE_DDL, PAGE_TEXT_DDL, SPEED_LIMIT_COLUMNS, SPEED_LIMIT_PROPERTY
from roadlens.session import materialize

POSITION_KEYS = ("run_id", "chain", "page_no")
SOURCE_COLUMNS = ("fetch_id", "run_id", "chain", "page_no")


def distinct_responses(pages: DataFrame) -> DataFrame:
    """One row per fetch_id: rows landed twice with the same fetch_id are copies.

    Only fetch_ids that occur more than once are de-duplicated through a shuffle; the
    others pass through without moving their bodies. The repeated ids are found with
    a small aggregate over the id column (run once, up front), and adaptive execution
    broadcasts that list when it is small. When no id repeats, the pages are used as
    they are.
    """
    repeated = (pages.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("fetch_id"))
    if not pages.isStreaming and repeated.isEmpty():
        # Nothing was landed twice: one pass over the bodies, no join, no shuffle.
        return pages
    single = pages.join(repeated, "fetch_id", "left_anti")
    copies = pages.join(repeated, "fetch_id", "left_semi").dropDuplicates(["fetch_id"])
    return single.unionByName(copies)


def _dealt_out(pages: DataFrame) -> DataFrame:
    """The responses dealt out over all tasks.

    Bodies compress so well that one piece of a file, which a single task reads, may hold
    thousands of them. Parsing takes far longer than moving them.
    """
    return pages.repartition("fetch_id")


def _is_good(parsed_objects: Column) -> Column:
    return (F.col("http_status") == 200) & parsed_objects.isNotNull()


def response_index(pages: DataFrame) -> DataFrame:
    """Per distinct response: position, fetch time, status, goodness, object count and next link.

    Small (one row per response, no object data), so chain-level logic runs on it.
    """
    parsed = F.from_json(F.col("body"), PAGE_TEXT_DDL)
    return _dealt_out(pages).select(
        "fetch_id", "run_id", "chain", "page_no", "url", "fetched_at", "http_status",
        parsed.alias("_p"),
    ).select(
        "fetch_id", "run_id", "chain", "page_no", "url", "fetched_at", "http_status",
        _is_good(F.col("_p.objekter")).alias("good"),
        F.size(F.col("_p.objekter")).alias("n_objects"),
        F.col("_p.metadata.neste.href").alias("next_href"),
    ).dropDuplicates(["fetch_id"])


def written_index(pages: DataFrame) -> DataFrame:
    """The response index written once as a small table and read back.

    Chain checks and served-page selection read the index several times; writing it
    first means every landed body is parsed for the index exactly once.
    """
    return materialize(response_index(pages), "page-index")


def served_positions(index: DataFrame) -> DataFrame:
    """The good response serving each (run, chain, page) position: the latest fetched.

    Equal fetch times fall back to the higher fetch_id. ``max`` over a struct is an
    ordinary aggregate, so retries of one page never gather in one task.
    """
    good = index.where(F.col("good"))
    best = F.max(F.struct("fetched_at", "fetch_id", "url", "n_objects", "next_href")).alias("_s")
    return good.groupBy(*POSITION_KEYS).agg(best).select(
        *POSITION_KEYS, *[F.col(f"_s.{c}").alias(c) for c in ("fetched_at", "fetch_id", "url", "n_objects", "next_href")])


def chain_status(index: DataFrame) -> DataFrame:
    """One row per (run, chain) with attempts, failures, served extent, completeness and cursor check.

    ``pages`` runs from 1 to the first served empty page, or to the highest served
    position when no empty page was served. ``complete`` means every position up to
    ``pages`` is served and the last one is empty. ``cursor_ok`` means every served
    position k in 2..pages was requested with the next link of served page k-1.
    """
    served = served_positions(index)
    attempts = index.groupBy("run_id", "chain").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("good")).alias("failed"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    extent = served.groupBy("run_id", "chain").agg(
        F.min(F.when(F.col("n_objects") == 0, F.col("page_no"))).alias("_first_empty"),
        F.max("page_no").alias("_max_served"),
    ).select("run_id", "chain", F.coalesce("_first_empty", "_max_served").alias("pages"),
             F.col("_first_empty").isNotNull().alias("_ends_empty"))
    prev = served.select("run_id", "chain", (F.col("page_no") + 1).alias("page_no"),
                         F.col("next_href").alias("_prev_next"), F.lit(True).alias("_has_prev"))
    within = (served.join(extent, ["run_id", "chain"])
              .where((F.col("page_no") >= 1) & (F.col("page_no") <= F.col("pages")))
              .join(prev, ["run_id", "chain", "page_no"], "left"))
    per_chain = within.groupBy("run_id", "chain").agg(
        F.count(F.lit(1)).alias("_served_in_range"),
        F.sum("n_objects").alias("objects"),
        F.bool_and(F.when(F.col("page_no") < 2, F.lit(True))
                   .otherwise(F.coalesce(F.col("_has_prev") & (F.col("url") == F.col("_prev_next")), F.lit(False))))
        .alias("cursor_ok"),
    )
    out = attempts.join(extent, ["run_id", "chain"], "left").join(per_chain, ["run_id", "chain"], "left")
    complete = (F.coalesce(F.col("_served_in_range"), F.lit(0)) == F.col("pages")) & F.col("_ends_empty")
    return out.select(
        "run_id", "chain", F.col("attempts").cast("bigint").alias("attempts"),
        F.col("failed").cast("bigint").alias("failed"),
        F.coalesce(F.col("pages"), F.lit(0)).cast("int").alias("pages"),
        F.coalesce(F.col("objects"), F.lit(0)).cast("bigint").alias("objects"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
        F.coalesce(F.col("cursor_ok"), F.lit(True)).alias("cursor_ok"),
        "first_fetched_at", "last_fetched_at",
    )


def _chain_extent(served: DataFrame, ends: Column) -> DataFrame:
    """Last page (``end``) of each chain: the first served page where ``ends`` holds, else the highest served."""
    return served.where(F.col("page_no") >= 1).groupBy("run_id", "chain").agg(
        F.coalesce(F.min(F.when(ends, F.col("page_no"))), F.max("page_no")).alias("end"))


def _is_last() -> Column:
    return (F.col("n_objects") == 0) | (F.coalesce(F.col("next_href"), F.lit("")) == "")


def served_responses(index: DataFrame, run_id: int | None = None, follow_links: bool = True) -> DataFrame:
    """fetch_ids serving a chain position from page 1 up to the chain's end.

    A chain ends at its first served page without objects or without a next link, as a
    fetch does; whatever was landed after it does not belong to the chain. With
    ``follow_links=False`` only a page without objects ends it, as in ``chain_status``.
    """
    scoped = index if run_id is None else index.where(F.col("run_id") == run_id)
    served = served_positions(scoped)
    extent = _chain_extent(served, _is_last() if follow_links else F.col("n_objects") == 0)
    return (served.join(extent, ["run_id", "chain"])
            .where((F.col("page_no") >= 1) & (F.col("page_no") <= F.col("end")))
            .select("fetch_id", *POSITION_KEYS, "fetched_at", "url", "next_href"))


def fetched_chains(index: DataFrame) -> DataFrame:
    """Per (run, chain): whether it was fetched to its end (``complete``), so that its run may be loaded.

    Every page up to the end must be served, and the last one must have no objects or no
    next link. A chain of failed responses alone is incomplete.
    """
    served = served_positions(index)
    pages = served.join(_chain_extent(served, _is_last()), ["run_id", "chain"]).where(
        (F.col("page_no") >= 1) & (F.col("page_no") <= F.col("end")))
    whole = pages.groupBy("run_id", "chain").agg(
        ((F.count(F.lit(1)) == F.max("end")) & F.bool_or((F.col("page_no") == F.col("end")) & _is_last())).alias("complete"))
    return (index.select("run_id", "chain").distinct().join(whole, ["run_id", "chain"], "left")
            .select("run_id", "chain", F.coalesce("complete", F.lit(False)).alias("complete")))


def object_texts(pages: DataFrame) -> DataFrame:
    """One row per object of every good response, with the object as JSON text.

    Columns: fetch_id, run_id, chain, page_no, position (0-based), object_id, object.
    """
    # Whether a body has objects is seen after they are exploded. Spark would move an earlier filter for it, its own one for
    # an inner explode included, to where the files are read, and parse every body there as well.
    parsed = F.from_json(F.col("body"), PAGE_TEXT_DDL)
    good = (_dealt_out(distinct_responses(pages))
            .where(F.col("http_status") == 200).select(*SOURCE_COLUMNS, parsed.alias("_p")))
    exploded = good.select(*SOURCE_COLUMNS, F.posexplode_outer(F.col("_p.objekter")).alias("position", "object")).where(F.col("position").isNotNull())
    object_id = F.from_json(F.col("object"), "id string")["id"]
    return exploded.select(*SOURCE_COLUMNS, F.col("position").cast("int").alias("position"),
                           object_id.alias("object_id"), "object")


def parsed_objects(pages: DataFrame) -> DataFrame:
    """One row per object of every good response, parsed with the road-object schema.

    Columns: fetch_id, run_id, chain, page_no, fetched_at, position, obj (struct).
    """
    # Bodies without objects are left out as in object_texts.
    parsed = F.from_json(F.col("body"), PAGE_DDL)
    good = (_dealt_out(distinct_responses(pages))
            .where(F.col("http_status") == 200).select(*SOURCE_COLUMNS, "fetched_at", parsed.alias("_p")))
    return good.select(*SOURCE_COLUMNS, "fetched_at",
                       F.posexplode_outer(F.col("_p.objekter")).alias("position", "obj")).where(F.col("position").isNotNull())


def flat_columns(obj: Column, speed_property: str = SPEED_LIMIT_PROPERTY) -> list[Column]:
    """The nine speed-limit columns of a parsed road object, leniently converted."""
    loc = obj["lokasjon"]
    first_ref = first_element(loc["vegsystemreferanser"])
    first_place = first_element(loc["stedfestinger"])
    speed = property_entry(obj["egenskaper"], speed_property)
    return [
        parse_whole_number(obj["id"], "bigint").alias("nvdb_id"),
        first_ref["vegsystem"]["vegkategori"].alias("vegkategori"),
        parse_whole_number(first_element(loc["fylker"]), "int").alias("fylke"),
        parse_whole_number(first_element(loc["kommuner"]), "int").alias("kommune"),
        parse_whole_number(first_place["veglenkesekvensid"], "bigint").alias("veglenkesekvensid"),
        parse_iso_timestamp(obj["metadata"]["startdato"]).alias("startdato"),
        parse_iso_timestamp(obj["metadata"]["sist_modifisert"]).alias("sist_modifisert"),
        obj["geometri"]["wkt"].alias("geometri_wkt"),
        parse_whole_number(speed["verdi"], "int").alias("fartsgrense"),
    ]


def flatten(objects: DataFrame, keep: tuple[str, ...] = SOURCE_COLUMNS + ("position",)) -> DataFrame:
    """Flatten parsed objects to the nine typed speed-limit columns, keeping ``keep``."""
    return objects.select(*keep, *flat_columns(F.col("obj")))


def served_objects(pages: DataFrame, run_id: int | None = None, index: DataFrame | None = None,
                   follow_links: bool = True) -> DataFrame:
    """Parsed objects of the served pages (page 1 to the chain end) of one run or all runs.

    ``index`` is a written response index of ``pages`` (see ``written_index``); it is
    built when not given. ``follow_links`` is that of ``served_responses``.
    """
    scoped = pages if run_id is None else pages.where(F.col("run_id") == run_id)
    index = index if index is not None else written_index(scoped)
    serving = served_responses(index, run_id, follow_links).select("fetch_id")
    return parsed_objects(scoped).join(serving, "fetch_id", "left_semi")


def latest_versions(flat: DataFrame) -> DataFrame:
    """The current version of every object id among flattened candidate rows.

    Greatest ``sist_modifisert`` wins (NULL lowest), then the higher run, then the
    later fetch, then the smallest nine columns (NULL first). Expressed as one ``min``
    over a struct of inverted keys, a partial aggregate that never gathers all
    versions of an object in one task.
    """
    candidates = flat.where(F.col("nvdb_id").isNotNull())
    key = F.struct(
        F.coalesce(-F.unix_micros(F.col("sist_modifisert")), F.lit(2**63 - 1)).alias("k1"),
        (-F.col("run_id")).alias("k2"),
        F.coalesce(-F.unix_micros(F.col("fetched_at")), F.lit(2**63 - 1)).alias("k3"),
        *[F.col(c) for c in SPEED_LIMIT_COLUMNS],
    )
    best = candidates.groupBy("nvdb_id").agg(F.min(key).alias("_b"))
    return best.select(*[F.col(f"_b.{c}").alias(c) for c in SPEED_LIMIT_COLUMNS])
