"""Incident pairs per year and category label, maintained as incidents arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions import decode_category

LINK = "veglenkesekvensid"


def objects_per_link_label(speed_limits: DataFrame) -> DataFrame:
    """Static side: speed-limit rows per (link, category label), NULL links and categories dropped."""
    return (speed_limits.where(F.col(LINK).isNotNull() & F.col("vegkategori").isNotNull())
            .groupBy(LINK, decode_category(F.col("vegkategori")).alias("vegkategori"))
            .agg(F.count(F.lit(1)).alias("objects")))


def running_counts(incidents: DataFrame, speed_limits: DataFrame) -> DataFrame:
    """Streaming aggregate: pairs per (year, label) over every incident seen so far.

    Each incident joins the pre-aggregated static side on its link and adds the
    number of objects of each label on that link; the running sums live in the
    checkpointed state store, so arrival order and lateness do not matter.
    """
    static = objects_per_link_label(speed_limits)
    joined = incidents.where(F.col(LINK).isNotNull() & F.col("year").isNotNull()).select(LINK, "year") \
        .join(static, LINK, "inner")
    return joined.groupBy("year", "vegkategori").agg(F.sum("objects").cast("bigint").alias("incidents"))


def start(incidents: DataFrame, speed_limits: DataFrame, checkpoint: str, output: str,
          trigger_available_now: bool = True) -> StreamingQuery:
    """Start the job. Every micro-batch rewrites the small result table at ``output``."""
    counts = running_counts(incidents, speed_limits)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    return writer.start()


def read_result(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("year", "vegkategori", "incidents")
