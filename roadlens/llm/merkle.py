"""Merkle manifest of a dataset, and proofs that its rows belong to it.

Each row is a leaf, hashed from its values. The leaves of a part of the dataset (say, a
language) form a binary tree in the order of their ids; the parts' roots form one more
tree, whose root stands for the whole dataset. A proof of a row is the list of hashes
that lead from its leaf to this root.

Leaves are dealt to blocks that are whole subtrees, so each block hashes its own
inside. Only the nodes above the blocks are stored. To prove its leaves, a block works
out which nodes it lacks (those beside the way from its top to the root, once for all its
leaves), fetches these together, derives all others from its leaves, and writes out the
proof of each leaf.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.operators.ordering import ordinal
from roadlens.session import materialize

#: Levels of the tree inside a block, which has up to 2 ** LEVELS leaves.
LEVELS = 12
#: Number of the tree of the parts' roots.
TOP = -1


def leaf_hash(*values: Column) -> Column:
    """Hash of a row. Each value counts with its length in bytes, so that neighbours cannot trade characters; null is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def _digest(*hashes: str) -> str:
    return hashlib.sha256("".join(hashes).encode()).hexdigest()


def _levels(hashes: list[str], n_levels: int) -> list[list[str]]:
    """A subtree from its leaves up. A last node without a partner is hashed alone."""
    levels = [hashes]
    for _ in range(n_levels):
        below = levels[-1]
        levels.append([_digest(*below[k:k + 2]) for k in range(0, len(below), 2)])
    return levels


def _height(size: int) -> int:
    return (size - 1).bit_length()


def _column_height(size: Column) -> Column:
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def _hash_blocks(nodes: DataFrame, level: int, inner: bool) -> DataFrame:
    """The top of each block of nodes of one level; with ``inner`` all nodes of the block."""

    def hash_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        tree, size, first = (block[name][0].as_py() for name in ("tree", "size", "at"))
        levels = _levels(block["hash"].to_pylist(), min(LEVELS, _height(size) - level))
        rows = [(level + k, (first >> k) + j, digest) for k, nodes in enumerate(levels) if inner or k == len(levels) - 1 for j, digest in enumerate(nodes)]
        return pa.table({"tree": pa.array([tree] * len(rows), pa.int64()), "size": pa.array([size] * len(rows), pa.int64()),
                         "level": pa.array([row[0] for row in rows], pa.int32()), "at": pa.array([row[1] for row in rows], pa.int64()),
                         "hash": pa.array([row[2] for row in rows], pa.string())})

    return (nodes.select("tree", "size", "at", "hash").groupBy("tree", F.shiftright("at", LEVELS).alias("block"))
            .applyInArrow(hash_block, "tree long, size long, level int, at long, hash string"))


def _upper_nodes(leaves: DataFrame, highest: int, inner: bool) -> DataFrame:
    """Nodes of trees of ``tree``, ``size``, ``at`` and ``hash`` above their blocks; with ``inner`` all nodes.

    ``highest`` is the height of the largest tree. Each round hashes ``LEVELS`` levels.
    """
    tops = materialize(_hash_blocks(leaves, 0, inner), "merkle-nodes")
    nodes = tops
    for level in range(LEVELS, highest, LEVELS):
        begun = tops.where((F.col("level") == level) & (_column_height(F.col("size")) > level))
        tops = materialize(_hash_blocks(begun, level, True).where(F.col("level") > level), "merkle-nodes")
        nodes = nodes.unionByName(tops)
    return nodes


def _lacking(blocks: DataFrame, n_parts: int) -> DataFrame:
    """Coordinates of the nodes that each block needs from outside, in the order of use, and whether they stand left."""

    def beside(tree: Column, at: Column, size: Column, lowest: int, step: int) -> Column:
        levels = F.when(_column_height(size) > lowest, F.sequence(F.lit(lowest), _column_height(size) - 1)).otherwise(F.array().cast("array<int>"))
        # An odd place has its partner on the left.
        nodes = F.transform(levels, lambda level: F.struct(
            (level + step).alias("step"), tree.alias("of"), level.alias("level"),
            F.call_function("shiftright", at, level - lowest).bitwiseXOR(F.lit(1)).alias("place")))
        return F.filter(nodes, lambda x: x["place"] <= F.call_function("shiftright", size - 1, x["level"]))

    path = F.concat(beside(F.col("tree"), F.col("block"), F.col("size"), LEVELS, 0),
                    beside(F.lit(TOP).cast("long"), F.col("tree"), F.lit(n_parts).cast("long"), 0, 64))
    return blocks.select("tree", "block", F.explode(path).alias("node")).select("tree", "block", "node.*")


def _prove_blocks(leaves: DataFrame, fetched: DataFrame, n_parts: int) -> DataFrame:
    """Proofs of all leaves; ``fetched`` has the nodes that each block lacks."""

    def prove(block: pa.Table, outside: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        tree, size, first = (block[name][0].as_py() for name in ("tree", "size", "at"))
        inside = min(LEVELS, _height(size))
        levels = _levels(block["leaf"].to_pylist(), inside)
        beyond = {step: digest for step, digest in zip(outside["step"].to_pylist(), outside["hash"].to_pylist(), strict=True)}
        # Steps from the block's top to the root: the partner, if any, and whether it stands left.
        way = [(beyond.get(level), first >> level & 1) for level in range(inside, _height(size))]
        way += [(beyond.get(64 + level), tree >> level & 1) for level in range(_height(n_parts))]

        def climb(digest: str, steps: list) -> str:
            for partner, left in steps:
                digest = _digest(digest) if partner is None else _digest(partner, digest) if left else _digest(digest, partner)
            return digest

        subroot = climb(levels[-1][0], way[:_height(size) - inside])
        root = climb(subroot, way[_height(size) - inside:])
        proofs, folded = [], []
        for k, received in enumerate(block["received"].to_pylist()):
            steps = []
            for level in range(inside):
                partner = k >> level ^ 1
                steps.append((levels[level][partner] if partner < len(levels[level]) else None, k >> level & 1))
            steps += way
            proofs.append(_digest(*[partner for partner, _ in steps if partner is not None]))
            folded.append(climb(received, steps))
        n = len(proofs)
        return pa.table({"doc_id": block["doc_id"], "leaf": block["leaf"], "subroot": [subroot] * n, "root": [root] * n,
                         "proof_sha256": proofs, "folded_root": folded})

    schema = f"doc_id {leaves.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(prove, schema)


def audit(rows: DataFrame) -> DataFrame:
    """Prove every row of a dataset, and check a received copy of it against the manifest.

    ``rows`` has ``doc_id``, ``part``, ``leaf`` (the hash of the original row) and
    ``received`` (that of the row as received, or ``leaf`` again). Returns for each row
    ``doc_id``, ``leaf``, ``subroot`` (root of its part), ``root``, ``proof_sha256`` (hash
    of the proof), ``folded_root`` (what the received leaf and the proof lead to) and
    ``verified`` (whether that is the root).

    Parts and ids are in ascending order, null first; rows that share an id are leaves of
    their own, in the order of their hashes. An empty table gives no rows; other columns
    are not read.
    """
    order = ["part", "doc_id", "leaf", "received"]
    placed = materialize(ordinal(rows.select(*order), order, "place"), "merkle-places")
    parts = placed.groupBy("part").agg(F.min("place").alias("begin"), F.count(F.lit(1)).alias("size"))
    parts = materialize(ordinal(parts, ["begin"], "tree"), "merkle-parts")
    n_parts, largest = parts.agg(F.count(F.lit(1)), F.max("size")).first()
    if not n_parts:
        return placed.select("doc_id", "leaf", *[F.lit("").alias(name) for name in ("subroot", "root", "proof_sha256", "folded_root")], F.lit(True).alias("verified"))
    at = F.col("place") - F.col("begin")
    leaves = materialize(
        placed.alias("a").join(parts.alias("b"), F.col("a.part").eqNullSafe(F.col("b.part")))
        .select("doc_id", "leaf", "received", F.col("tree").cast("long").alias("tree"), "size", at.alias("at"), F.shiftright(at, LEVELS).alias("block")),
        "merkle-leaves")
    nodes = _upper_nodes(leaves.withColumnRenamed("leaf", "hash"), _height(largest), False)
    subroots = nodes.where(F.col("level") == _column_height(F.col("size")))
    top = _upper_nodes(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(n_parts).cast("long").alias("size"), F.col("tree").alias("at"), "hash"),
                       _height(n_parts), True)
    stored = nodes.unionByName(top).select(F.col("tree").alias("of"), "level", F.col("at").alias("place"), "hash")
    fetched = _lacking(leaves.select("tree", "block", "size").distinct(), n_parts).join(stored, ["of", "level", "place"])
    proofs = _prove_blocks(leaves, materialize(fetched.select("tree", "block", "step", "hash"), "merkle-fetched"), n_parts)
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
