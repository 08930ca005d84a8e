"""Dense 0-based positions of rows in a total order, computed without one global task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import materialize


def ordinal(df: DataFrame, order: list[str], name: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in the order of ``order`` (assumed unique).

    Rows are range-partitioned on the order, written once so that counts and numbers
    come from the same partitions, numbered inside their partition, and
    shifted by the row counts of the partitions before them. The only global step is
    a running sum over one row per partition.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "ranged-rows")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset"))
