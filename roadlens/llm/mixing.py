"""Mixing sources to target weights.

The documents of every source are put in a random but repeatable order and cut into
blocks. A source's target says how many passes over its blocks the mix draws, the last
one in part. The drawn blocks are dealt to output shards by a splitting tree: each node
halves its shards and draws, by a multivariate hypergeometric distribution, how many
blocks of each source go left. Every shard walks its own path from the root with seeds
that depend on the node alone, so all shards agree without exchanging anything, and the
blocks they take are disjoint. Within its shard a document then gets a random place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.text import WORD_PATTERN
from roadlens.session import materialize, read_table

#: Documents in a block, and drawn blocks in a shard, on average.
BLOCK_ROWS, SHARD_BLOCKS = 1000, 16


def repeating_weights(*weights: float) -> Column:
    """Weights for sources in code-point order, null last, repeated as often as needed."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights))


def source_targets(sizes: DataFrame, weight: Column, share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    ``share`` times all sizes are shared by weight. No target is above ``most`` times its
    source's size; what such a source leaves goes to the others by their weights.
    """
    # Sources fill up in the order of cap / weight. The level is the rest per weight that
    # is left at the first source whose cap is not reached.
    order = Window.orderBy("full_at", F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(0))
    return (sizes.withColumn("weight", weight)
            .withColumns({"cap": F.col("source_size") * F.lit(float(most)), "all": F.sum("source_size").over(whole) * F.lit(float(share))})
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("level", (F.col("all") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(whole)["level"])
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .drop("weight", "cap", "all", "full_at", "level"))


def deal_blocks(spark: SparkSession, quotas: list[int], shards: int, seed: int) -> DataFrame:
    """Deal ``quotas[i]`` drawn blocks of source ``i`` to shards: ``place``, ``draw`` and ``shard``."""

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                low, high, rest, first = 0, shards, np.array(quotas, np.int64), np.zeros(len(quotas), np.int64)
                while high - low > 1:
                    middle = (low + high) // 2
                    left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
                        rest, int(rest.sum()) * (middle - low) // (high - low), method="marginals")
                    if shard < middle:
                        high, rest = middle, left
                    else:
                        low, rest, first = middle, rest - left, first + left
                taken = np.flatnonzero(rest)
                yield pd.DataFrame({"place": taken, "first": first[taken], "n": rest[taken], "shard": shard})

    return (spark.range(shards).mapInPandas(walk, "place int, first long, n long, shard long")
            .select("place", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("draw"), "shard"))


def draw_mix(docs: DataFrame, weight: Column, share: float = 1.5, most: float = 2.0, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, ``size`` in words, ``source_size``, ``target`` and ``shards``.

    ``shards`` names the output shard of every copy that the mix takes, and is empty for
    a document left out. ``weight`` is evaluated on one row per source. A null text has
    no words; a null source is a source of its own; rows that repeat an id count each
    for themselves. The same rows and seed give the same mix. An empty table gives no
    rows. Other columns are not read.

    The driver holds one number per source.
    """
    rows = materialize(_sized(docs, id_col, text_col, source_col), "mix-rows")
    drawn = _draw(rows, _sources(rows, weight, share, most), seed)
    return drawn.select("doc_id", "size", "source_size", "target", _shards().alias("shards"))


def _sized(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    return docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), words.alias("size"))


def _sources(rows: DataFrame, weight: Column, share: float, most: float) -> DataFrame:
    """One written row per source: its place in order, its name in ``of``, and its size, target and number of blocks."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    sources = (source_targets(sizes, weight, share, most)
               .withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS))
               .withColumn("place", (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1).cast("int")))
    return materialize(sources.select(F.col("source").alias("of"), "source_size", "target", "blocks", "place"), "mix-sources")


def _in_blocks(rows: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Put rows with ``doc_id`` and ``source`` in a random but repeatable ``block`` of their source."""
    return (rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn("chance", F.xxhash64("doc_id", F.lit(seed)))
            .withColumn("block", F.pmod("chance", "blocks")).drop("source", "of"))


def _shards() -> Column:
    """The shards of a document's copies: the first ones that its block was dealt to."""
    return F.coalesce(F.slice("dealt", F.lit(1), F.col("copies")), F.array().cast("array<bigint>"))


def _draw(rows: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add to sized rows how many ``copies`` the mix takes, and the shards to which their block is ``dealt``."""
    placed = _in_blocks(rows, sources, seed)
    in_source = Window.partitionBy("place").orderBy("block")
    blocks = (placed.groupBy("place", "block").agg(F.sum("size").alias("words"))
              .withColumn("before", F.sum("words").over(in_source) - F.col("words")))

    # A source of size s and target t is passed over t / s times; the last pass stops
    # at the document that comes nearest to the target.
    in_block = Window.partitionBy("place", "block").orderBy("chance", "doc_id", "size")
    at = F.col("before") + F.sum("size").over(in_block.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    copies = F.when(F.col("source_size") > 0, F.ceil((F.col("target") - at) / F.col("source_size"))).otherwise(0)

    quotas = [row["draws"] for row in sources.orderBy("place").select(
        (F.col("blocks") * F.ceil(F.try_divide("target", "source_size"))).alias("draws")).collect()]
    quotas = [draws or 0 for draws in quotas]
    dealt = deal_blocks(rows.sparkSession, quotas, max(1, sum(quotas) // SHARD_BLOCKS), seed)
    dealt = (dealt.join(sources.select("place", F.col("blocks").alias("of")), "place")
             .groupBy("place", F.pmod("draw", "of").alias("block"))
             .agg(F.array_sort(F.collect_list(F.struct(F.floor(F.col("draw") / F.col("of")).alias("pass"), "shard")))["shard"].alias("dealt")))
    return (placed.join(blocks.join(dealt, ["place", "block"], "left").drop("words"), ["place", "block"])
            .withColumn("copies", F.greatest(copies, F.lit(0)).cast("int")))


def mix_documents(docs: DataFrame, weight: Column, share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, shard by shard in random order.

    ``docs`` is read twice, for sizes and for texts, and should be a written table. Rows
    that repeat an id within a source are taken equally often.
    """
    rows = materialize(_sized(docs), "mix-rows")
    sources = _sources(rows, weight, share, most)
    # Within a block the number of copies falls once at most, by one. So a row per block
    # says what happens to all its documents, and texts move only once, to their shards.
    blocks = (_draw(rows, sources, seed).groupBy("place", "block")
              .agg(F.max(F.struct("copies", "chance", "doc_id")).alias("last"), F.any_value("dealt").alias("dealt")))
    blocks = materialize(blocks, "mix-blocks")
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    past = F.struct("chance", "doc_id") > F.struct("last.chance", "last.doc_id")
    return (_in_blocks(docs.select(row, "doc_id", "source"), sources, seed).join(blocks, ["place", "block"])
            .withColumn("copies", F.greatest(F.col("last.copies") - past.cast("int"), F.lit(0)))
            .select("row", "doc_id", F.posexplode(_shards()).alias("copy", "shard"))
            .orderBy("shard", F.xxhash64("doc_id", "copy", "shard"), "doc_id").select("row.*"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix of 1.5 times the corpus, with sources weighing 5, 2, 1 in turn."""
    drawn = draw_mix(read_table(spark, tables_dir, "documents"), repeating_weights(5, 2, 1))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")
