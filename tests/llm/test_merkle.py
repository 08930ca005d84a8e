import hashlib

import pytest
from pyspark.sql import functions as F

from roadlens.llm import merkle


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(hashes):
    """Root of a tree and the proof of each leaf, as pairs of partner (or None) and whether it stands left."""
    level, proofs, owners = list(hashes), [[] for _ in hashes], [[k] for k in range(len(hashes))]
    while len(level) > 1:
        for k, mine in enumerate(owners):
            for leaf in mine:
                proofs[leaf].append((level[k ^ 1] if k ^ 1 < len(level) else None, k & 1))
        level = [H(*level[k:k + 2]) for k in range(0, len(level), 2)]
        owners = [sum(owners[k:k + 2], []) for k in range(0, len(owners), 2)]
    return level[0], proofs


def by_hand(rows):
    """``rows``: (id, part, leaf, received). Nulls come first."""
    order = lambda value: (value is not None, value if value is not None else 0)
    parts = {}
    for row in sorted(rows, key=lambda row: (order(row[0]), row[2], row[3])):
        parts.setdefault(row[1], []).append(row)
    names = sorted(parts, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([row[2] for row in parts[name]]) for name in names]
    root, tops = tree([subroot for subroot, _ in trees])
    out = []
    for name, (subroot, proofs), top in zip(names, trees, tops, strict=True):
        for row, proof in zip(parts[name], proofs, strict=True):
            digest = row[3]
            for partner, left in proof + top:
                digest = H(digest) if partner is None else H(partner, digest) if left else H(digest, partner)
            out.append((row[0], row[2], subroot, root, H(*[partner for partner, _ in proof + top if partner]), digest, digest == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_proofs_are_those_of_the_whole_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    sizes = {"a": 1, "b": 2, None: 13, "é": 16, "z": 33}
    rows = [(k if k != 5 else None, part, H(f"{part}{k}"), H(f"{part}{k}", "x" * (k % 4 == 1))) for part, size in sizes.items() for k in range(size)]
    rows += rows[-1:] * 2  # a row that repeats
    found = merkle.audit(spark.createDataFrame(rows, "doc_id long, part string, leaf string, received string")).collect()
    assert sorted(map(tuple, found), key=repr) == by_hand(rows)


def test_odd_tables(spark, odd, empty):
    def leaves(docs):
        leaf = merkle.leaf_hash(F.col("doc_id"), F.col("text"))
        return docs.select("doc_id", F.col("source").alias("part"), leaf.alias("leaf"), leaf.alias("received"), "size")

    found = merkle.audit(leaves(odd)).collect()
    assert len(found) == odd.count() and all(row.verified for row in found) and len({row.root for row in found}) == 1
    assert merkle.audit(leaves(empty)).count() == 0
    one = merkle.audit(leaves(odd.where("doc_id = 1"))).first()
    assert one.leaf == one.root == one.subroot == H("1:1-") and one.proof_sha256 == H()
