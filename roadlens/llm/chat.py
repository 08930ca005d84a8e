"""Chat logs to training texts, without the snapshots of conversations that went on.

A chat service often logs a conversation after every turn, so a log holds each beginning
of a conversation besides its whole. Rolling hashes of the turns identify every beginning;
a conversation that begins a longer one is left out, and of equal ones the smallest id
stays. What is left is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.session import materialize, read_table


def longest_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of each conversation that no other one continues or repeats.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. See ``render_chats`` for
    nulls and repeated rows.
    """
    content = [F.xxhash64(F.lit(seed), "role", "text") for seed in (1, 2)]
    said = turns.select("conv_id", "turn", content[0].alias("x"), content[1].alias("y")).distinct()
    so_far = Window.partitionBy("conv_id").orderBy("turn", "x", "y")
    # Each turn is hashed with its place, so the exclusive or of the turns so far depends on their order.
    rolled = (said.withColumn("length", F.row_number().over(so_far))
              .withColumns({name: F.expr(f"bit_xor(xxhash64(length, {name}))").over(so_far.rowsBetween(Window.unboundedPreceding, 0)) for name in "xy"})
              .withColumn("last", F.lead("length").over(so_far).isNull()).drop("turn"))
    rolled = materialize(rolled, "chat-beginnings")
    whole = rolled.where("last").groupBy("length", "x", "y").agg(F.min("conv_id").alias("conv_id"))
    begun = rolled.where("not last").select("length", "x", "y").distinct()
    return whole.join(begun, ["length", "x", "y"], "left_anti").select("conv_id", F.col("length").alias("n_turns"))


def chat_markup(role: Column, text: Column) -> Column:
    """One turn between markers. Markers that a role or text spells out itself are broken up."""
    plain = lambda value: F.replace(value, F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|start|>"), plain(role), F.lit("\n"), plain(text), F.lit("<|end|>\n"))


def render_chats(turns: DataFrame, markup=chat_markup) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``text`` of each conversation that no other one continues or repeats.

    Turns are ordered by number, those without one first, and those that share one by
    role and text. A repeated row counts once; a null role or text counts as empty. Turns
    with a null id are one conversation. An empty table gives no rows; other columns are
    not read.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    kept = materialize(longest_conversations(turns).select(F.col("conv_id").alias("kept"), "n_turns"), "chats-kept")
    return (turns.join(kept, F.col("conv_id").eqNullSafe(F.col("kept"))).groupBy("conv_id", "n_turns")
            .agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
            .select("conv_id", "n_turns", F.array_join(F.transform("turns", lambda x: markup(x["role"], x["text"])), "").alias("text")))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training text of every conversation that is not the beginning or a copy of another."""
    return render_chats(read_table(spark, tables_dir, "conversations"))
