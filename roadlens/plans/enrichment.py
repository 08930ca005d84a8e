"""The analysis table: every stored incident once, with the road object at its position."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import decode_category
from roadlens.operators import pages as P
from roadlens.operators.links import LINK
from roadlens.plans.page_reports import covering_placements, object_placements
from roadlens.schemas import WHITE_SPACE
from roadlens.session import fresh_dir, read_table

OBJECT_COLUMNS = ("nvdb_id", "vegkategori", "vegnummer", "fylke", "kommune", "fartsgrense")


def maintained(text: Column) -> Column:
    """The maintenance flag: true for 'ja', false for 'nei', in any case and with spaces around, else NULL."""
    flag = F.lower(F.btrim(text, F.lit(WHITE_SPACE)))
    return F.when(flag == "ja", True).when(flag == "nei", False)


def enrich_incidents(objects: DataFrame, incidents: DataFrame) -> DataFrame:
    """Each row of ``incidents`` with the columns of the object whose placement covers its position.

    ``objects`` are parsed road objects. Of several that cover a position, the one
    modified last is taken, then the smallest in column order. Where none does, or the
    incident has no link or position, the columns of the object are NULL.

    The object depends on the place alone, so it is looked up once for each distinct
    place, however many incidents are there, and incidents are never multiplied.
    """
    rows = incidents.select("id", "year", LINK, "relativ_posisjon", maintained(F.col("vegvedlikehold")).alias("maintained"))
    placed = F.col(LINK).isNotNull() & F.col("relativ_posisjon").isNotNull()
    modified = F.coalesce(-F.unix_micros("sist_modifisert"), F.lit(2**63 - 1)).alias("modified")
    objects = object_placements(objects).withColumn("vegkategori", decode_category(F.col("vegkategori"))).select(
        LINK, "startposisjon", "sluttposisjon", F.struct(modified, *OBJECT_COLUMNS).alias("object")).distinct()
    places = rows.where(placed).select(LINK, "relativ_posisjon").distinct()
    best = covering_placements(objects, places).groupBy(LINK, "relativ_posisjon").agg(F.min("object").alias("object"))
    found = rows.where(placed).join(best, [LINK, "relativ_posisjon"], "left")
    # Rows without a place stay out of the join, as they would all meet in one task.
    rows = found.unionByName(rows.where(~placed), allowMissingColumns=True)
    return rows.select("id", "year", LINK, "relativ_posisjon", "maintained", *[F.col(f"object.{name}").alias(name) for name in OBJECT_COLUMNS])


def enriched_incidents(spark: SparkSession, tables_dir: str, run_id: int = 1, path: str | None = None) -> DataFrame:
    """Write the analysis table of all stored incidents, partitioned by year, and return it.

    The objects are those of one fetch run. ``path`` must not exist yet; by default it is
    a new folder in the work folder.
    """
    objects = P.served_objects(read_table(spark, tables_dir, "road_pages"), run_id)
    rows = enrich_incidents(objects, read_table(spark, tables_dir, "incident_store"))
    path = path or os.path.join(fresh_dir(spark, "enriched"), "incidents")
    rows.write.partitionBy("year").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
