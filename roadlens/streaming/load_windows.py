"""Arriving incident files and data lines per hour of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def hourly_counts(lines: DataFrame, width: str = "1 hour") -> DataFrame:
    """Streaming aggregate over tumbling windows of ``landed_at``.

    All lines of a file share its landing time, so a file falls in one window and is
    counted once through its line 1. Data lines are lines after line 1 that are not
    empty once a trailing carriage return is removed. No watermark is set, so a line
    arriving late still updates its window.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    is_data = (F.col("line_no") > 1) & (text != "")
    return lines.groupBy(F.window("landed_at", width).alias("w")).agg(
        F.count_if(F.col("line_no") == 1).alias("files"), F.count_if(is_data).alias("data_lines"))


def start(lines: DataFrame, checkpoint: str, output: str, trigger_available_now: bool = True) -> StreamingQuery:
    counts = hourly_counts(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "files", "data_lines").write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    return writer.start()


def read_result(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output)
