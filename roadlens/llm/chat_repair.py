"""Repair of conversations whose turns were lost, emptied, cut short, repeated or given a wrong role.

A sound conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn. The cheapest edits that lead there are found by dynamic
programming over the turns. Costs are worked out from the last turn back, but kept at
checkpoints only, about as many as the square root of the number of turns. The way forward
then works out one stretch between checkpoints at a time, and takes the cheapest edits.

Texts take no part in this: a turn counts as its role's initial and its fault. Its text is
only joined in again at the end.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import materialize

#: Costs of the edits: keep (K), give another role (R), delete (D), insert an empty turn (I). A truncated turn that stays adds to them.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: After no turn, a system, a user or an assistant turn: which turn a new or changed one has to be.
_NEXT = (2, 2, 3, 2)
_ROLE = {2: "user", 3: "assistant"}
#: Where a turn that keeps its role leads, by its initial and the turn before.
_KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}

_WHITE_SPACE = " \t\n\v\f\r"


def _with_inserts(costs: list[float]) -> list[float]:
    return [min(costs[k], INSERT + costs[_NEXT[k]], 2 * INSERT + costs[_NEXT[_NEXT[k]]]) for k in range(4)]


#: Cost of a sound end after each kind of last turn.
_END = _with_inserts([0, math.inf, math.inf, 0])


def _before(turn: tuple[str, str | None], after: list[float]) -> list[float]:
    """Cheapest costs from a turn on, by the turn before it, given those from the next turn on."""
    initial, fault = turn
    costs = [DELETE + cost for cost in after]
    if fault in (None, "truncated"):
        extra = TRUNCATED if fault else 0
        for k in range(4):
            costs[k] = min(costs[k], extra + REROLE + after[_NEXT[k]], extra + after[_KEPT[initial, k]] if (initial, k) in _KEPT else math.inf)
    return _with_inserts(costs)


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost and letters of the cheapest edits, and the turns that they leave.

    ``turns`` has each turn's role initial and fault. Of equally cheap edits, those whose
    letters come first in ASCII are taken. A turn that is left has its old place (none if
    inserted) and its new role (none if kept).
    """
    step = max(1, math.isqrt(len(turns)))
    costs, checkpoints = _END, {len(turns): _END}
    for at in range(len(turns) - 1, -1, -1):
        costs = _before(turns[at], costs)
        if at % step == 0:
            checkpoints[at] = costs
    total, state, letters, left = costs[0], 0, [], []
    for begin in range(0, len(turns) + 1, step):
        end = min(begin + step, len(turns))
        stretch = [checkpoints[end]]
        for at in range(end - 1, begin - 1, -1):
            stretch.append(_before(turns[at], stretch[-1]))
        stretch.reverse()
        for at in range(begin, end + (end == len(turns))):
            here = stretch[at - begin]
            last = at == len(turns)
            while last or here[state] != DELETE + stretch[at - begin + 1][state]:
                if here[state] != INSERT + here[_NEXT[state]]:
                    break
                state = _NEXT[state]
                letters.append("I")
                left.append((None, _ROLE[state]))
            else:
                letters.append("D")
                continue
            if last:
                break
            initial, fault = turns[at]
            kept = _KEPT.get((initial, state))
            if kept is not None and here[state] == TRUNCATED * (fault is not None) + stretch[at - begin + 1][kept]:
                state = kept
                letters.append("K")
                left.append((at, None))
            else:
                state = _NEXT[state]
                letters.append("R")
                left.append((at, _ROLE[state]))
        if end == len(turns):
            break
    return int(total), "".join(letters), left


class Repair(NamedTuple):
    """``summary`` has one row per conversation, ``turns`` those of the repaired conversations."""

    summary: DataFrame
    turns: DataFrame


def _faults(turns: DataFrame) -> DataFrame:
    """Place, role initial and first fault of each turn, without its text."""
    said = [F.xxhash64(F.lit(seed), "role", "text") for seed in (1, 2)]
    text = F.rtrim("text", F.lit(_WHITE_SPACE))
    rows = turns.select("conv_id", "turn", "at", F.substring("role", 1, 1).alias("initial"), (text == "").alias("blank"),
                        F.right(text, F.lit(1)).isin(".", "!", "?").alias("ended"), said[0].alias("x"), said[1].alias("y"))
    again = F.row_number().over(Window.partitionBy("conv_id", "x", "y").orderBy("at")) > 1
    return rows.withColumn("again", again).select("conv_id", "turn", "at", "initial", F.when(F.col("blank"), "blank").when(
        F.col("again"), "duplicate").when(~F.col("ended"), "truncated").alias("fault"))


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {"illegal": [], "cost": [], "audit": [], "left": []}
        for rows in batch["rows"]:
            rows = rows.as_py()
            cost, audit, left = cheapest_edits([(row["initial"], row["fault"]) for row in rows])
            pairs = zip(rows, rows[1:], strict=False)
            found["illegal"].append(sum(a["initial"] + b["initial"] not in ("su", "ua", "au") for a, b in pairs))
            found["cost"].append(cost)
            found["audit"].append(audit)
            found["left"].append([{"at": None if place is None else rows[place]["at"], "new_role": role} for place, role in left])
        kinds = {"illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "left": pa.list_(pa.struct({"at": pa.int64(), "new_role": pa.string()}))}
        kept = [name for name in batch.schema.names if name != "rows"]
        yield pa.record_batch([batch[name] for name in kept] + [pa.array(found[name], kind) for name, kind in kinds.items()], [*kept, *kinds])


def repair_conversations(turns: DataFrame) -> Repair:
    """Find the faults of conversations and repair them by the cheapest edits.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The summary has for each
    ``conv_id``: ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` and ``truncated`` (turns by first fault), ``illegal`` (turns
    that cannot follow the one before), ``cost`` and ``audit`` (a letter per edit, see
    ``REROLE``). The repaired turns have ``conv_id``, ``place``, ``role`` and ``text``.

    Blank and repeated turns are deleted. A turn is truncated if it does not end in a
    full stop, exclamation or question mark. Turns are ordered by number, those without
    one first, and those that share one by role and text. A null role or text counts as
    one space. Turns with a null id are one conversation. An empty table gives no rows;
    other columns are not read.

    Only the faults of a conversation have to fit in a task, not its texts.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    # Ids that rise from task to task give each turn its place, also where tasks share a conversation.
    rows = materialize(rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
                       .withColumn("at", F.monotonically_increasing_id()), "chat-turns")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long")
    found = _faults(rows).groupBy("conv_id").agg(gaps.alias("gaps"), count("blank"), count("duplicate"), count("truncated"),
                                                 F.array_sort(F.collect_list(F.struct("at", "initial", "fault"))).alias("rows"))
    kind = found.schema["conv_id"].dataType.simpleString()
    edited = materialize(found.mapInArrow(
        _edit, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
               "left array<struct<at:long,new_role:string>>"), "chat-edits")
    left = edited.select("conv_id", F.posexplode("left").alias("place", "edit")).select("conv_id", "place", "edit.*")
    old = rows.select("at", "role", "text")
    repaired = left.join(old, "at", "left").select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(edited.drop("left"), repaired)


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines; the rows of one follow each other."""
    current, digest = None, None
    for batch in batches:
        ids, done = batch["conv_id"].to_pylist(), []
        for conv_id, line in zip(ids, batch["line"], strict=True):
            if digest is None or conv_id != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.as_buffer())
        yield pa.record_batch([pa.array([row[0] for row in done], batch["conv_id"].type), pa.array([row[1] for row in done], pa.string())],
                              ["conv_id", "sha256"])
    if digest is not None:
        yield pa.record_batch([pa.array([current], batch["conv_id"].type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the lines ``role:text`` of each conversation, which stream through a task in order."""
    lines = turns.select("conv_id", "place", F.encode(F.concat("role", F.lit(":"), "text"), "utf-8").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(_hash_lines, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The summary of ``repair_conversations`` and ``repaired_sha256`` for each ``conv_id`` of ``conversations``.

    One without any turns has zeros, an empty audit and the hash of an empty text.
    """
    repair = repair_conversations(turns)
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    hashes = conversation_hashes(repair.turns).select(F.col("conv_id").alias("hashed"), "sha256")
    found = (ids.join(repair.summary, F.col("id").eqNullSafe(F.col("conv_id")), "left")
             .join(hashes, F.col("id").eqNullSafe(F.col("hashed")), "left"))
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(F.col("id").alias("conv_id"), *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in numbers],
                        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
