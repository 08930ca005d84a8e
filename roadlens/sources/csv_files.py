"""Delivered CSV files read as physical lines.

Each file becomes rows (file_name, line_no, line, landed_at), the shape the incident
loaders work on. A file is named by its path below the folder, so files of equal names in
different subfolders stay apart. The file's own header is bound later, by name, and every value stays
text until validation. Spark may cut a large file into blocks that different tasks read;
a line's number is its place in its block after the lines of the blocks before.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.session import materialize


def _path_below(spark: SparkSession, folder: str) -> Column:
    """Path of the file a row is read from, below ``folder``, or its whole path where that is a pattern."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toUri().toString()
    plain = re.sub("^[^/]*/*", "/", root).rstrip("/") + "/"
    path = F.regexp_replace("_metadata.file_path", "^[^/]*/*", "/")
    below = F.when(path.startswith(plain), F.substring(path, F.lit(len(plain) + 1), F.length(path))).otherwise(path)
    return F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))


def read_csv_lines(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Lines of every file under ``path`` matching ``pattern`` (blank lines kept, 1-based numbers).

    The lines are copied to the checkpoint folder once, which fixes their blocks.
    """
    lines = materialize(
        spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
        .select(F.col("value").alias("line"), _path_below(spark, path).alias("file_name"),
                F.col("_metadata.file_modification_time").alias("landed_at"), F.col("_metadata.file_path").alias("path"),
                F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at")), "csv-lines")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    # One task reads a block from start to end, so its lines have consecutive numbers.
    line_no = F.col("before") + F.col("at") - F.col("first") + 1
    return lines.join(blocks, ["path", "block"]).select("file_name", line_no.cast("int").alias("line_no"), "line", "landed_at")
