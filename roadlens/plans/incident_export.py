"""Export of stored incidents to CSV files that the incident loader takes back without loss."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.csv_lines import parse_lines
from roadlens.schemas import CSV_COLUMN_TYPES, CSV_NULL_TOKENS, DECLARED_YEARS
from roadlens.session import fresh_dir, read_table
from roadlens.sources.csv_files import read_csv_lines

_UUID = r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def export_obstacle(years: Iterable[int] = DECLARED_YEARS) -> Column:
    """Name of the first column whose value a CSV file of incidents can't carry, or NULL if it can carry all."""
    text = F.col("vegvedlikehold")
    checks = {"id": ~F.col("id").rlike(_UUID), "year": ~F.col("year").isin(list(years)),
              "vegvedlikehold": text.isNotNull() & (text.isin(*CSV_NULL_TOKENS) | text.rlike(r"[\r\n]"))}
    checks |= {name: F.col(name).isNotNull() & (F.isnan(name) | (F.abs(name) == float("inf"))) for name in ("relativ_posisjon", "rand_float")}
    return F.coalesce(*[F.when(F.coalesce(bad, F.lit(True)), name) for name, bad in checks.items()])


def export_incidents(incidents: DataFrame, folder: str, years: Iterable[int] = DECLARED_YEARS, file_rows: int = 1_000_000) -> tuple[str, str]:
    """Write incidents to CSV files and those that CSV can't carry to a table; return the two paths.

    The files lie in one folder per year, with ``file_rows`` rows at most in each, as the
    loader judges a file as a whole. The table names in ``reason`` the column at fault.
    ``folder`` must not exist yet.
    """
    files, left_out = os.path.join(folder, "files"), os.path.join(folder, "left_out")
    rows = incidents.select(*CSV_COLUMN_TYPES, export_obstacle(years).alias("reason"))
    # The folders take a column of their own, since Spark leaves that column out of the files.
    (rows.where("reason is null").drop("reason").withColumn("incident_year", F.col("year"))
     .write.partitionBy("incident_year").option("maxRecordsPerFile", file_rows)
     .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(files))
    rows.where("reason is not null").write.parquet(left_out)
    return files, left_out


def read_exported(spark: SparkSession, files: str) -> DataFrame:
    """The incidents in exported files, read as the loader reads them."""
    return parse_lines(read_csv_lines(spark, files)).select(*CSV_COLUMN_TYPES)


def export_incident_files(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Export all stored incidents and return them as read back from the files."""
    files, _ = export_incidents(read_table(spark, tables_dir, "incident_store"), folder or fresh_dir(spark, "incident-export"))
    return read_exported(spark, files)
