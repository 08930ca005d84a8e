"""Joining speed-limit objects and incidents on their road link.

An incident is counted once per speed-limit row on its link, so the join is
many-to-many. Reports that only need counts never build the pairs: each side is
first reduced to one row per (link, grouping key) with a row count, and the pair
count of a group is the sum over links of the two counts multiplied. That turns a
join whose output grows with (objects per link x incidents per link), and whose
busiest link would land in one task, into a join of two small aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import decode_category

LINK = "veglenkesekvensid"

JOIN_COLUMNS = (
    "nvdb_id", "veglenkesekvensid", "vegkategori", "fartsgrense",
    "relativ_posisjon", "vegvedlikehold", "year",
)


def hot_links(incidents: DataFrame, share: float = 0.01) -> list[int]:
    """Links carrying at least ``share`` of all linked incidents.

    At most 1/share links can qualify, so the list has a proven size bound. The total
    comes from a count and the per-link counts from a partial aggregate of one column.
    """
    linked = incidents.where(F.col(LINK).isNotNull()).select(LINK)
    total = linked.count()
    if total == 0:
        return []
    per_link = linked.groupBy(LINK).agg(F.count(F.lit(1)).alias("n"))
    return [r[0] for r in per_link.where(F.col("n") >= share * total).select(LINK).collect()]


def salted_link_join(objects: DataFrame, events: DataFrame, hot: list[int], buckets: int,
                     condition=None) -> DataFrame:
    """Inner join on the link that spreads each hot link over ``buckets`` tasks.

    Incidents of a hot link get a salt from a hash of their row; the objects of a hot
    link are replicated once per salt. Other links keep salt 0 and join as usual.
    ``condition`` (optional) is an extra predicate over the two sides.
    """
    if not hot or buckets <= 1:
        cond = objects[LINK] == events[LINK]
        return objects.join(events, cond if condition is None else cond & condition(objects, events), "inner")
    is_hot_e = F.col(LINK).isin(hot)
    salted_events = events.withColumn(
        "_salt", F.when(is_hot_e, F.pmod(F.xxhash64(*[F.col(c) for c in events.columns]), F.lit(buckets))).otherwise(0))
    salts = F.when(F.col(LINK).isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_objects = objects.withColumn("_salt", F.explode(salts))
    cond = (salted_objects[LINK] == salted_events[LINK]) & (salted_objects["_salt"] == salted_events["_salt"])
    if condition is not None:
        cond = cond & condition(salted_objects, salted_events)
    return salted_objects.join(salted_events, cond, "inner").drop(salted_objects["_salt"]).drop(salted_events["_salt"])


def link_pairs(speed_limits: DataFrame, incidents: DataFrame, hot_share: float = 0.01,
               buckets: int | None = None) -> DataFrame:
    """Every (speed-limit row, incident row) pair on the same non-NULL link.

    Keeps the seven report columns. The output is the pairs themselves, so a busy
    link produces many rows; links with at least ``hot_share`` of the incidents are
    salted over ``buckets`` tasks (default: the session's parallelism) so no single
    task joins a whole busy link.
    """
    objects = speed_limits.select("nvdb_id", LINK, "vegkategori", "fartsgrense").where(F.col(LINK).isNotNull())
    events = incidents.select(LINK, "relativ_posisjon", "vegvedlikehold", "year").where(F.col(LINK).isNotNull())
    n = buckets or incidents.sparkSession.sparkContext.defaultParallelism
    joined = salted_link_join(objects, events, hot_links(incidents, hot_share), n)
    return joined.select("nvdb_id", objects[LINK].alias(LINK), "vegkategori", "fartsgrense",
                         "relativ_posisjon", "vegvedlikehold", "year")


def stored_link_pairs(speed_limits: DataFrame, incidents: DataFrame, hot_share: float = 0.01, max_broadcast: int = 100_000) -> DataFrame:
    """The pairs of ``link_pairs`` for two tables stored by link with equally many buckets, without moving their rows.

    Matching buckets are joined where they lie. One bucket would hold all of a busy link,
    so the objects on busy links are sent to the incidents instead, up to
    ``max_broadcast`` of them; with more, the busy links are joined as in ``link_pairs``.
    """
    hot = hot_links(incidents, hot_share)
    objects = speed_limits.select("nvdb_id", LINK, "vegkategori", "fartsgrense")
    events = incidents.select(LINK, "relativ_posisjon", "vegvedlikehold", "year")
    busy = F.col(LINK).isin(hot)
    pairs = objects.where(~busy).join(events.where(~busy), LINK).select(*JOIN_COLUMNS)
    if not hot:
        return pairs
    busy_objects, busy_events = objects.where(busy), events.where(busy)
    if busy_objects.limit(max_broadcast + 1).count() > max_broadcast:
        return pairs.unionByName(link_pairs(busy_objects, busy_events, hot_share))
    return pairs.unionByName(busy_events.join(F.broadcast(busy_objects), LINK).select(*JOIN_COLUMNS))


def _named(keys: dict[str, Column] | Sequence[str]) -> dict[str, Column]:
    if isinstance(keys, dict):
        return dict(keys)
    return {k: F.col(k) for k in keys}


def pair_counts(
    speed_limits: DataFrame,
    incidents: DataFrame,
    object_keys: dict[str, Column] | Sequence[str] = (),
    incident_keys: dict[str, Column] | Sequence[str] = (),
    incident_aggs: dict[str, Column] | None = None,
) -> DataFrame:
    """Number of link pairs per combination of object-side and incident-side keys.

    ``object_keys`` and ``incident_keys`` are column names or named expressions over
    the speed-limit and incident rows. ``incident_aggs`` are further aggregates over
    the incidents of one (link, incident key) group; in the result each is summed
    over the links of the output group (once per link, not weighted by objects).
    Returns the keys, ``pairs`` and one column per extra aggregate, with one row per
    key combination that has at least one pair. NULL keys form their own groups.
    """
    okeys = _named(object_keys)
    ikeys = _named(incident_keys)
    extra = incident_aggs or {}
    event_groups = (
        incidents.where(F.col(LINK).isNotNull())
        .groupBy(F.col(LINK), *[c.alias(n) for n, c in ikeys.items()])
        .agg(F.count(F.lit(1)).alias("_events"), *[a.alias(n) for n, a in extra.items()])
    )
    object_groups = (
        speed_limits.where(F.col(LINK).isNotNull())
        .groupBy(F.col(LINK), *[c.alias(n) for n, c in okeys.items() if n != LINK])
        .agg(F.count(F.lit(1)).alias("_objects"))
    )
    joined = event_groups.join(object_groups, LINK, "inner")
    return joined.groupBy(*ikeys, *okeys).agg(
        F.sum(F.col("_events") * F.col("_objects")).alias("pairs"),
        *[F.sum(F.col(name)).alias(name) for name in extra],
    )


def category_label(df: DataFrame) -> Column:
    """Decoded road-category label of a speed-limit row."""
    return decode_category(df["vegkategori"])
