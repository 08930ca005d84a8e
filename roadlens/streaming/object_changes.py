"""Road objects followed as they change, each poll of the API asking only for newer changes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.operators.pages import flat_columns
from roadlens.schemas import PAGE_DDL, SPEED_LIMIT_COLUMNS
from roadlens.sources.paged_api import PagedApiSource, last_poll, note_poll


def received_objects(responses: DataFrame) -> DataFrame:
    """``run_id`` and the nine typed columns of the objects of good responses, each distinct row once."""
    parsed = F.from_json("body", PAGE_DDL)
    objects = responses.where("http_status = 200").select("run_id", F.explode(parsed["objekter"]).alias("obj"))
    return objects.select("run_id", *flat_columns(F.col("obj"))).distinct()


def start(spark: SparkSession, source: dict, checkpoint: str, output: str, interval: str | None = None) -> StreamingQuery:
    """Poll the API once, or again and again with ``interval`` (such as "10 minutes") between polls.

    ``source`` holds the options of the ``road_object_pages`` source. The first poll gets
    every object, as does each later one until an object with a time of change was
    received. All others ask for what changed after the newest change received so far,
    so objects without such a time come only with the first ones.

    The time asked for is in the checkpoint before a poll begins. One that fails is made
    again with the same time by the next start, and replaces what it had landed. So no
    change is lost and none is landed twice. ``run_id`` of the landed rows is that of
    ``source``, or the number of the poll.
    """
    spark.dataSource.register(PagedApiSource)
    polls = os.path.join(output, "polls")

    def land(responses: DataFrame, batch_id: int) -> None:
        poll = batch_id + 1
        landed = os.path.join(output, "objects", f"poll={poll}")
        received_objects(responses).write.mode("overwrite").parquet(landed)
        newest = spark.read.parquet(landed).agg(F.unix_micros(F.max("sist_modifisert"))).first()[0]
        note_poll(spark, polls, poll, max((time for time in (newest, last_poll(polls, before=poll)[1]) if time is not None), default=None))

    options = {name: str(value) for name, value in source.items()} | {"polls_dir": polls}
    writer = (spark.readStream.format(PagedApiSource.name()).options(**options).load()
              .writeStream.option("checkpointLocation", checkpoint).foreachBatch(land))
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


def read(spark: SparkSession, output: str) -> DataFrame:
    """Every object received so far, with the run that brought it."""
    return spark.read.parquet(os.path.join(output, "objects")).select("run_id", *SPEED_LIMIT_COLUMNS)
