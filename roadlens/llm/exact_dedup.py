"""Exact de-duplication by sorting contents.

Texts are range-partitioned by their first characters, a hash and a run number, with
the splitters sampled by Spark, and sorted on disk where memory runs out. Equal texts
then lie next to each other, and a window compares each text in full with its neighbour.
The run number cuts a text with very many copies into runs that different tasks sort;
the runs of one text are put together by their SHA-256.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.session import materialize, read_table

#: Runs into which the copies of one text are cut.
RUNS = 64


def _sorted_runs(docs: DataFrame, id_col: str, text_col: str, normalise, keep: str, others: list) -> DataFrame:
    """Each row with the best id and the row count of its run, and its place in the run (1: the best)."""
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       normalise(F.coalesce(F.col(text_col), F.lit(""))).alias("content"), *others)
    place = ["head", "hash", "run"]
    order = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep]("doc_id")
    nearest = Window.partitionBy(*place, "content").orderBy(order)
    whole = nearest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (rows.withColumns({"head": F.substring("content", 1, 32), "hash": F.xxhash64("content"),
                              "run": F.pmod(F.xxhash64("doc_id", F.lit("run")), F.lit(RUNS))})
            .repartitionByRange(*place)
            .withColumns({"best": F.first("doc_id").over(whole), "n": F.count(F.lit(1)).over(whole),
                          "place": F.row_number().over(nearest)})
            .withColumn("text_sha256", F.sha2("content", 256)).drop(*place, "content"))


def _groups(runs: DataFrame, keep: str) -> DataFrame:
    """Id that stays and number of rows of every text that occurs more than once."""
    best = {"smallest": F.min, "largest": F.max}[keep]
    return materialize(runs.where("place = 1").groupBy("text_sha256")
                       .agg(best("best").alias("keep_id"), F.sum("n").alias("group_size")).where("group_size > 1"),
                       "content-groups")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    normalise=lambda text: text, keep: str = "smallest") -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``normalise`` maps the text column to what is compared. ``keep`` is ``smallest`` or
    ``largest``: which id of a group of equal texts stays. A null text counts as empty.
    A null id stays only in a group without any other. Rows that repeat an id and its
    text count towards the group and are marked alike. An empty table gives no rows;
    other columns are not read.
    """
    runs = materialize(_sorted_runs(docs, id_col, text_col, normalise, keep, []), "content-runs")
    return (runs.join(_groups(runs, keep), "text_sha256", "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_sha256")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    normalise=lambda text: text, keep: str = "smallest") -> DataFrame:
    """One whole row of ``docs`` for every different text, chosen as ``mark_duplicates`` does.

    The columns are those of ``docs``, whatever their names; of rows that repeat the id
    that stays and its text, one is returned.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    runs = materialize(_sorted_runs(docs, id_col, text_col, normalise, keep, [row]).where("place = 1"), "content-runs")
    lost = (runs.select("text_sha256", "best", "place", "n").join(_groups(runs, keep), "text_sha256")
            .where(~F.col("best").eqNullSafe(F.col("keep_id"))).select("text_sha256", "best"))
    same = (F.col("a.text_sha256") == F.col("b.text_sha256")) & F.col("a.best").eqNullSafe(F.col("b.best"))
    return runs.alias("a").join(materialize(lost, "content-lost").alias("b"), same, "left_anti").select("row.*")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark every document as kept or dropped; of equal texts the largest id stays."""
    return mark_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")
