"""From raw documents to an encoded training mix, in stages that can be run one by one.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table. All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadlens.llm import byte_bpe, exact_dedup, mixing, near_dedup, toxicity
from roadlens.session import materialize, read_table

#: Rows that a Python worker gets at once. Batches of whole texts take much memory at Spark's default of 10,000.
BATCH_ROWS = 2000


def limit_batches(spark: SparkSession) -> None:
    """Have Spark send texts to Python workers in small batches, unless the session has a limit of its own."""
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, BATCH_ROWS)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that a classifier trained on the labelled ones finds toxic."""
    limit_batches(spark)
    return toxicity.drop_toxic(docs, toxicity.train_on_labels(spark, tables_dir, docs))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, that with the largest id."""
    return exact_dedup.drop_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, whose shingle sets overlap by 80 % or more."""
    limit_batches(spark)
    return near_dedup.drop_near_duplicates(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw a mix of 1.5 times the words, with sources weighing 5, 2, 1 in turn. Rows repeat as drawn."""
    return mixing.mix_documents(docs, mixing.repeating_weights(5, 2, 1))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix, with the number of tokens and a check of the round trip."""
    limit_batches(spark)
    return byte_bpe.round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), with_ids=True)


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_copies), ("near copies", drop_near_copies),
          ("source mix", mix_sources), ("encoding", encode)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs
