"""Incident pairs per category label and day of load time, with how many were loaded late, as incidents arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions import utc_year
from roadlens.schemas import CATEGORY_LABELS
from roadlens.streaming.incident_report import LINK, objects_per_link_label

LOADS_PER_DAY_SQL = f"""
SELECT date_trunc('day', i.created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       (date_trunc('day', i.created_at AT TIME ZONE 'UTC') + INTERVAL 1 DAY) AT TIME ZONE 'UTC' AS window_end,
       coalesce(map {CATEGORY_LABELS}[s.vegkategori], s.vegkategori) AS vegkategori,
       COUNT(*) AS incidents, COUNT(*) FILTER (year(i.created_at AT TIME ZONE 'UTC') > i.year) AS late
FROM speed_limit_snapshot s JOIN incident_store i ON s.veglenkesekvensid = i.veglenkesekvensid
WHERE s.vegkategori IS NOT NULL AND i.year IS NOT NULL GROUP BY 1, 2, 3
"""


def daily_counts(incidents: DataFrame, speed_limits: DataFrame, width: str = "1 day") -> DataFrame:
    """Streaming aggregate: pairs per (window of ``created_at``, label), and those loaded after the end of their year.

    Windows start at midnight UTC. There is no watermark, so an incident that arrives
    long after its load still counts in the window of its load. The state holds one row
    per window and label.
    """
    pairs = (incidents.where(F.col(LINK).isNotNull() & F.col("year").isNotNull())
             .select(LINK, "created_at", (utc_year(F.col("created_at")) > F.col("year")).alias("is_late"))
             .join(objects_per_link_label(speed_limits), LINK))
    return pairs.groupBy(F.window("created_at", width).alias("w"), "vegkategori").agg(
        F.sum("objects").cast("bigint").alias("incidents"), F.sum(F.when(F.col("is_late"), F.col("objects")).otherwise(0)).cast("bigint").alias("late"))


def start(incidents: DataFrame, speed_limits: DataFrame, checkpoint: str, output: str, trigger_available_now: bool = True) -> StreamingQuery:
    """Start the job. Every micro-batch writes the windows that it changed to a folder of its own below ``output``."""
    counts = daily_counts(incidents, speed_limits)

    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch that is repeated after a stop overwrites its folder.
        (batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "vegkategori", "incidents", "late")
         .write.mode("overwrite").parquet(f"{output}/batch={batch_id}"))

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    return writer.start()


def read_result(spark: SparkSession, output: str) -> DataFrame:
    """The latest counts of every window and label."""
    latest = F.max(F.struct("batch", "incidents", "late")).alias("latest")
    return (spark.read.parquet(output).groupBy("window_start", "window_end", "vegkategori").agg(latest)
            .select("window_start", "window_end", "vegkategori", "latest.incidents", "latest.late"))
