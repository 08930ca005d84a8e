"""The incident report as it stood at past points in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import decode_category
from roadlens.operators.links import LINK
from roadlens.plans.page_reports import object_version_history
from roadlens.session import read_table

YEAR_STARTS = tuple(f"{year}-01-01T00:00:00Z" for year in range(2023, 2028))


def counts_as_of(versions: DataFrame, incidents: DataFrame, times: Sequence[str] = YEAR_STARTS) -> DataFrame:
    """Pairs of incidents loaded by each time and object versions in force then, per year and category label.

    ``versions`` has ``valid_from``, ``valid_to`` (NULL while in force), the link and
    ``vegkategori``. ``times`` are ISO timestamps with their offset. Pairs share a link;
    NULL links, categories and years have none.

    Both sides are counted per link before they meet. An incident is counted at the first
    time that knows it, and only these counts are repeated for the later times.
    """
    moments = F.array_sort(F.array_distinct(F.array(*[F.lit(time).cast("timestamp") for time in times])))
    loaded = (incidents.where(F.col(LINK).isNotNull() & F.col("year").isNotNull())
              .select(LINK, "year", F.size(F.filter(moments, lambda t: t < F.col("created_at"))).alias("missed"))
              .groupBy(LINK, "year", "missed").agg(F.count(F.lit(1)).alias("n"))
              .select(LINK, "year", "n", F.explode(F.slice(moments, F.col("missed") + 1, F.size(moments))).alias("as_of"))
              .groupBy("as_of", LINK, "year").agg(F.sum("n").alias("n_incidents")))
    in_force = F.filter(moments, lambda t: (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
    standing = (versions.where(F.col(LINK).isNotNull() & F.col("vegkategori").isNotNull())
                .select(LINK, decode_category(F.col("vegkategori")).alias("vegkategori"), F.explode(in_force).alias("as_of"))
                .groupBy("as_of", LINK, "vegkategori").agg(F.count(F.lit(1)).alias("n_objects")))
    return (loaded.join(standing, ["as_of", LINK]).groupBy("as_of", "year", "vegkategori")
            .agg(F.sum(F.col("n_incidents") * F.col("n_objects")).alias("incidents")))


def incident_report_as_of(spark: SparkSession, tables_dir: str, times: Sequence[str] = YEAR_STARTS) -> DataFrame:
    """The incident counts as they stood at each of ``times``, from the stored tables and all landed runs."""
    return counts_as_of(object_version_history(spark, tables_dir), read_table(spark, tables_dir, "incident_store"), times)
