"""Near-duplicate documents by an LSH forest over MinHash signatures.

A text is the set of its five-word shingles. Its signature is cut into several labels,
one per tree. Sorting a tree's labels puts similar documents next to each other, so each
document is a candidate with its neighbours in every order, as long as their labels
share a prefix. Where many documents are alike, the nearest ones share longer prefixes,
so the depth adapts to each region.

Candidates are confirmed on the full sets. A pair whose documents are already linked
through others is skipped, as it cannot change the groups.

Neighbours alone can miss a link amid many documents that are alike but not linked with
each other. So every run of documents that share a prefix, and are not all in one group
by then, is searched in full: first against its document with the most links, then all
that is left in tiles. In the end, any two documents that share a prefix in some tree
have been compared or are in one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.arrays import release_memory
from roadlens.llm.text import mix, text_slices, word_hashes
from roadlens.operators.components import connected_components
from roadlens.session import materialize, read_table

TREES, DEPTH = 16, 8
#: Neighbours looked at on each side.
NEIGHBOURS = 2
#: Shingles and documents in each of the two parts of a run that meet in a tile.
PART_SHINGLES, PART_DOCS = 1 << 19, 1024

_rng = np.random.default_rng(20)
_FACTORS = (_rng.integers(0, 1 << 63, (TREES * DEPTH, 1), np.uint64) << np.uint64(1)) | np.uint64(1)
_TERMS = _rng.integers(0, 1 << 63, (TREES * DEPTH, 1), np.uint64)


def shingle_sets(texts: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has one shingle of all its words; one without
    words has none.
    """
    factors = [np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64)) for k in range(words)]
    for _, _, data, offsets in text_slices(texts, 1 << 19):
        hashes, firsts = word_hashes(data, offsets)
        n = max(0, len(hashes) - words + 1)
        runs = np.zeros(n, np.uint64)
        for k, factor in enumerate(factors):
            runs += hashes[k:k + n] * factor
        runs = mix(runs)
        for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            if last - first >= words:
                yield np.unique(runs[first:last - words + 1])
            elif last > first:
                short = (hashes[first:last] * np.array(factors[:last - first])).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(last - first)]))
            else:
                yield np.zeros(0, np.uint64)


def _labels(shingles: np.ndarray) -> list[bytes]:
    """One label per tree, whose byte order is the order of its MinHash values."""
    least = np.full(TREES * DEPTH, np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[k:k + 4096] * _FACTORS + _TERMS).min(axis=1), out=least)
    data, size = (least >> np.uint64(32)).astype(">u4").tobytes(), 4 * DEPTH
    return [data[k:k + size] for k in range(0, len(data), size)]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signature of each text; equal sets share a ``set_key``."""
    for batch in batches:
        sizes, keys, labels = [], [], []
        for doc_id, own in zip(batch.column(0), shingle_sets(batch.column(1)), strict=True):
            sizes.append(len(own))
            mixed = mix(own ^ np.uint64(0x5851F42D4C957F2D))
            keys.append(np.array([own.sum(dtype=np.uint64), mixed.sum(dtype=np.uint64)]).tobytes() if len(own) else str(doc_id).encode())
            labels.append(_labels(own) if len(own) else [])
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                               pa.array(labels, pa.list_(pa.binary()))], names=["doc_id", "n_shingles", "set_key", "labels"])
    release_memory()


def _least_depth(percent: int) -> int:
    """Label parts to share at least: as many as leave 1 in 4,000 pairs at the threshold without such a prefix in any tree."""
    return max([1, *(k for k in range(2, DEPTH + 1) if (1 - (percent / 100) ** k) ** TREES < 1 / 4000)])


def _neighbours(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Pairs of close rows in sorted order whose labels share a prefix, with its length."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([kept, table]) if kept is not None else table
        kept_rows, kept = (len(kept) if kept is not None else 0), table.slice(max(0, len(table) - NEIGHBOURS))
        tree, ids = table["tree"].to_numpy(), table["doc_id"].to_numpy()
        labels = np.frombuffer(b"".join(table["label"].to_pylist()), np.uint32).reshape(len(table), DEPTH)
        for step in range(1, NEIGHBOURS + 1):
            here = np.arange(max(step, kept_rows), len(table))
            shared = np.logical_and.accumulate(labels[here] == labels[here - step], axis=1).sum(axis=1)
            close = (shared >= depth) & (tree[here] == tree[here - step])
            a, b = ids[here[close]], ids[here[close] - step]
            yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(shared[close].astype(np.int64))], names=["a", "b", "shared"])
    release_memory()


def _confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap by ``percent`` of their union at least."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for one, other in zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3)), strict=True):
                common = len(np.intersect1d(one, other, assume_unique=True))
                good.append(100 * common >= percent * (len(one) + len(other) - common))
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["src", "dst"]).filter(pa.array(good, pa.bool_()))
        release_memory()

    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b"))
    return both.select("a", "b", "a_text", "b_text").mapInArrow(check, "src long, dst long")


def _open_runs(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of runs that are in more than one component yet. Of runs with the same documents, one is taken."""
    own = members.join(labels, members["doc_id"] == labels["node"]).select("run", "doc_id", "n_shingles", "component")
    runs = (own.groupBy("run").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n_shingles").alias("n_all"), F.bit_xor(F.xxhash64("doc_id")).alias("content"),
                                   F.min("component").alias("least"), F.max("component").alias("most"))
            .where("least <> most").dropDuplicates(["n_docs", "content"]).select("run", "n_docs", "n_all"))
    return materialize(own.join(runs, "run"), "open-runs")


def _hub_pairs(members: DataFrame, links: DataFrame) -> DataFrame:
    """Each document of a run with that of the most links, if they are in different components."""
    degrees = links.select(F.explode(F.array("src", "dst")).alias("doc_id")).groupBy("doc_id").agg(F.count(F.lit(1)).alias("degree"))
    hubs = members.join(degrees, "doc_id").groupBy("run").agg(F.max(F.struct("degree", "doc_id", "component")).alias("hub"))
    return (members.join(hubs, "run").where("component <> hub.component")
            .select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")).distinct())


def _tile_links(tile: pa.Table, percent: int) -> pa.Table:
    """Links between the components of a tile, as many as it takes to join those that belong together."""
    sets = list(shingle_sets(tile["text"].combine_chunks()))
    sizes = np.array([len(own) for own in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, places = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(places)[places] > 1
    # A linked document has at least this share of its own shingles in common with another.
    able = 100 * np.bincount(owner[shared], minlength=len(sets)) >= percent * sizes
    chosen = shared & able[owner]
    rows, sizes = (np.cumsum(able) - 1)[owner[chosen]], sizes[able]
    ids, group = tile["doc_id"].to_numpy()[able], tile["component"].to_numpy()[able]
    src, dst = [], []
    if len(np.unique(group)) > 1:
        _, places = np.unique(places[chosen], return_inverse=True)
        order = np.argsort(places, kind="stable")
        rows, places = rows[order], places[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for first in range(0, int(places[-1]) + 1, 2048):
            part = slice(*np.searchsorted(places, [first, first + 2048]))
            has = np.zeros((len(ids), 2048), np.float32)
            has[rows[part], places[part] - first] = 1
            common += has @ has.T
        for k in range(len(ids)):
            both = common[k].astype(np.int64)
            near = np.flatnonzero((100 * both >= percent * (sizes[k] + sizes - both)) & (group != group[k]))
            others, firsts = np.unique(group[near], return_index=True)
            src += [ids[k]] * len(others)
            dst += ids[near[firsts]].tolist()
            group = np.where(np.isin(group, others), group[k], group)
    return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})


def _search_runs(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between documents of different components in a run. A long run is cut into parts, any two of which meet."""
    parts = F.ceil(F.greatest(F.col("n_all") / PART_SHINGLES, F.col("n_docs") / PART_DOCS))
    dealt = (members.withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("doc_id", "run"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).where("parts = 1 or own <> other")
             .select("run", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "doc_id", "component"))

    def search(tile: pa.Table) -> pa.Table:
        found = _tile_links(tile, percent)
        release_memory()
        return found

    return dealt.join(texts, "doc_id").groupBy("run", "one", "two").applyInArrow(search, "src long, dst long")


def _join_groups(labels: DataFrame | None, nodes: DataFrame, found: DataFrame) -> DataFrame:
    """Components after new links. Once there are some, only those that a link joins are looked at."""
    if labels is None:
        return connected_components(nodes, found)
    side = lambda end: labels.select(F.col("node").alias(f"{end}_node"), F.col("component").alias(f"{end}_component"))
    joined = materialize(found.join(side("src"), F.col("src") == F.col("src_node")).join(side("dst"), F.col("dst") == F.col("dst_node"))
                         .where("src_component <> dst_component").select(F.col("src_component").alias("src"), F.col("dst_component").alias("dst")).distinct(),
                         "joined-groups")
    moved = connected_components(joined.select(F.explode(F.array("src", "dst")).alias("node")), joined)
    moved = moved.where("node <> component").select(F.col("node").alias("component"), F.col("component").alias("further"))
    return materialize(labels.join(moved, "component", "left").select("node", F.coalesce("further", "component").alias("component")), "near-labels")


def group_near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Documents are linked if their sets of five-word shingles share ``percent`` of their
    union; ``component_id`` is the smallest id that links reach, and that document is
    kept. A null or empty text is linked with nothing. A row with a null id is linked
    with nothing and kept. Rows that repeat an id are one document with several texts.
    An empty table gives no rows; other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = materialize(texts.mapInArrow(_sign, "doc_id long, n_shingles long, set_key binary, labels array<binary>"), "signatures")
    sets = materialize(signed.where("doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("node")), "shingle-sets")
    first = F.col("doc_id") == F.col("node")
    # min_by would shuffle every signature; a semi join on the pair (set, id) keeps them apart.
    forest = (signed.where("n_shingles > 0").join(sets, "set_key").where(first).dropDuplicates(["set_key"])
              .select("doc_id", "n_shingles", F.posexplode("labels").alias("tree", "label")))
    depth = _least_depth(percent)
    run = F.xxhash64("tree", F.substring("label", 1, 4 * depth))
    members = materialize(forest.select("doc_id", "n_shingles", run.alias("run")), "near-runs")
    members = materialize(members.join(members.groupBy("run").count().where("count > 1"), "run", "left_semi"), "near-runs")
    near = forest.select("doc_id", "tree", "label").orderBy("tree", "label", "doc_id").mapInArrow(lambda rows: _neighbours(rows, depth), "a long, b long, shared long")
    open_pairs = materialize(near.where("a < b").groupBy("a", "b").agg(F.sum("shared").alias("shared")), "near-pairs")
    nodes = materialize(members.select(F.col("doc_id").alias("node")).distinct(), "near-nodes")
    texts = materialize(texts.join(nodes, texts["doc_id"] == nodes["node"], "left_semi"), "near-texts")

    links = labels = None
    for width in (2, None):  # the most alike first; the last round takes every pair that is left
        best = Window.partitionBy("end").orderBy(F.desc("shared"), "a", "b")
        chosen = open_pairs
        if width:
            chosen = (open_pairs.withColumn("end", F.explode(F.array("a", "b"))).withColumn("place", F.row_number().over(best))
                      .where(F.col("place") <= width).select("a", "b").distinct())
        chosen = materialize(chosen.select("a", "b"), "chosen-pairs")
        found = materialize(_confirm(chosen, texts, percent), "near-links")
        links = found if links is None else links.unionByName(found)
        labels = _join_groups(labels, nodes, found)
        if not width:
            break
        side = lambda end: labels.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component"))
        open_pairs = materialize(open_pairs.join(chosen, ["a", "b"], "left_anti").join(side("a"), "a").join(side("b"), "b")
                                 .where("a_component <> b_component").select("a", "b", "shared"), "near-pairs")
        if open_pairs.isEmpty():
            break
    for search in (lambda runs: _confirm(_hub_pairs(runs.where(F.col("n_docs") > NEIGHBOURS + 1), links), texts, percent),
                   lambda runs: _search_runs(runs, texts, percent)):
        found = materialize(search(_open_runs(members, labels)), "near-links")
        if not found.isEmpty():
            links = links.unionByName(found)
            labels = _join_groups(labels, nodes, found)
    groups = materialize(sets.join(labels, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id")), "near-groups")
    return (signed.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The rows of ``docs`` without those that ``group_near_duplicates`` does not keep.

    Rows with a null id, or a null or empty text, stay. An empty table gives no rows.
    """
    lost = materialize(group_near_duplicates(docs, percent).where("not kept").select("doc_id").distinct(), "near-copies")
    return docs.join(lost, "doc_id", "left_anti").select(*[f"`{name}`" for name in docs.columns])


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, whose shingle sets overlap by 85 % or more."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"))
