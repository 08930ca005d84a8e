"""Incident CSV files loaded continuously as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadlens.plans.loads import load_incident_files
from roadlens.sources.tables import IncidentTable


def start(lines: DataFrame, table: IncidentTable, checkpoint: str, work_dir: str,
          trigger_available_now: bool = True) -> StreamingQuery:
    """Start the job: each micro-batch of whole files is assessed and appended like a batch load.

    The load log in ``work_dir`` names every appended file; a batch replayed after a
    stop skips files already logged, and the stream checkpoint makes sure no landed
    file is skipped. Keys are checked against the table, which holds every file this
    stream appended before.
    """
    spark = lines.sparkSession

    def load(batch: DataFrame, batch_id: int) -> None:
        load_incident_files(spark, batch, table, work_dir)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    return writer.start()
