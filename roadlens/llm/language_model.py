"""Scoring texts with a context-tree weighting model learnt from a corpus.

The corpus is packed into blocks of documents. A block lists its distinct grams (a byte
with the bytes before it, see ``context_tree``) and words with their counts in training
documents. These lists are cut into buckets: all contexts that end alike are in the same
one, so each bucket holds whole subtrees and is weighted by itself. Only the two lowest
depths, a few thousand numbers whatever the corpus, are put together on the driver. The
code lengths then go back to the blocks that asked for them, where whole texts are read
byte by byte. No task holds more than the lists of some blocks for one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import context_tree
from roadlens.llm.arrays import pack, sums, unpack
from roadlens.llm.text import text_slices, word_hashes
from roadlens.llm.toxicity import part
from roadlens.session import materialize, read_table

#: Context bytes; text bytes in a block; and blocks whose lists meet in one task.
DEPTH, BLOCK_BYTES, MEETING = 5, 1 << 24, 64
#: Keys of words lie above those of grams. Buckets are the leading bits of either.
_WORD, _GRAM_SHIFT, _WORD_SHIFT = 1 << 62, 8 * DEPTH + 8 - 12, 62 - 8


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The grams of each text and of the zero byte that ends it; zeros stand before its start."""
    gap = DEPTH + 1
    sizes = np.diff(offsets)
    padded = np.zeros(len(data) + gap * len(sizes) + DEPTH, np.int64)
    inside = np.repeat(np.arange(len(sizes)) * gap + DEPTH, sizes) + np.arange(len(data))
    padded[inside] = data
    grams = padded[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        grams |= padded[DEPTH - back:len(padded) - back] << (8 * (DEPTH + 1 - back))
    own = np.ones(len(grams), bool)
    ends = offsets[1:] + np.arange(len(sizes)) * gap
    own[(ends[:, None] + np.arange(1, gap)).ravel()] = False
    return grams[own[:len(grams)]]


def _word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, firsts = word_hashes(data, offsets)
    return (hashes >> np.uint64(2)).astype(np.int64) | _WORD, np.diff(firsts)


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    found, places = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(places, np.concatenate(counts), len(found)).astype(np.int64)


def _bucket(keys: np.ndarray) -> np.ndarray:
    return np.where(keys < _WORD, keys >> _GRAM_SHIFT, 4096 + ((keys - _WORD) >> (_WORD_SHIFT)))


def _value_kind(bucket: int) -> type:
    """Code lengths need less room than exact counts of words."""
    return np.float32 if bucket < 4096 else float


class _Places:
    """Finds keys in a sorted list: a hash table with open addressing, for whole arrays at a time."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys, self.bits = keys, max(4, int(len(keys)).bit_length() + 1)
        self.slots = np.full(1 << self.bits, -1, np.int32)
        left, slot = np.arange(len(keys), dtype=np.int32), self._slot(keys)
        while len(left):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = left[free]
            lost = self.slots[slot] != left
            left, slot = left[lost], (slot[lost] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slot(keys)
        found = self.slots[slot]
        wrong = np.flatnonzero(self.keys[found] != keys)
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) & ((1 << self.bits) - 1)
            found[wrong] = self.slots[slot[wrong]]
            wrong = wrong[self.keys[found[wrong]] != keys[wrong]]
        return found


def _pack_corpus(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks: one row with the documents (bucket null) and one for each bucket of the keys."""
    names = ["block", "bucket", "doc_id", "held_out", "texts", "keys", "counts"]
    rows, texts, size, keys, counts = [], [], 0, [], []

    def close() -> pa.RecordBatch:
        block = int(np.random.default_rng().integers(1 << 62))
        found, n = _merge(keys, counts)
        buckets, firsts = np.unique(_bucket(found), return_index=True)
        parts = list(zip(np.split(found, firsts[1:]), np.split(n, firsts[1:]), strict=True))
        ids, held = zip(*rows, strict=True)
        data = pa.concat_arrays(texts)
        return pa.record_batch([
            pa.array([block] * (len(parts) + 1), pa.int64()), pa.array([None, *buckets.tolist()], pa.int64()),
            pa.array([ids] + [None] * len(parts), pa.list_(pa.int64())), pa.array([held] + [None] * len(parts), pa.list_(pa.bool_())),
            pa.array([_store_texts(data)] + [None] * len(parts), pa.binary()),
            pa.array([pack(np.diff(found, prepend=0))] + [pack(np.diff(x, prepend=0)) for x, _ in parts], pa.binary()),
            pa.array([None] + [pack(x) for _, x in parts], pa.binary())], names=names)

    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(2), 1 << 20):
            held = batch.column(1)[first:last].to_numpy(zero_copy_only=False)
            grams, (words, n_words) = _grams(data, offsets), _word_keys(data, offsets)
            for own, lengths in ((grams, np.diff(offsets) + 1), (words, n_words)):
                unseen = np.repeat(held, lengths)
                for chosen, seen in ((own[~unseen], 1), (own[unseen], 0)):
                    found, n = np.unique(chosen, return_counts=True)
                    keys.append(found)
                    counts.append(n * seen)
            if len(keys) > 16:  # so that the lists never take much more room than the block's distinct keys
                keys, counts = ([merged] for merged in _merge(keys, counts))
            rows += zip(batch.column(0)[first:last].to_pylist(), held.tolist(), strict=True)
            texts.append(batch.column(2)[first:last])
            size += len(data)
            if size >= BLOCK_BYTES:
                yield close()
                rows, texts, size, keys, counts = [], [], 0, [], []
    if rows:
        yield close()
    pa.default_memory_pool().release_unused()  # the worker stays for other tasks


def _store_texts(texts: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.schema([("text", texts.type)]), options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(pa.record_batch([texts], names=["text"]))
    return sink.getvalue().to_pybytes()


def _levels(grams: np.ndarray, counts: np.ndarray, depth: int, last: int) -> tuple[list, list, list, list, np.ndarray, np.ndarray]:
    """Levels from ``depth`` to ``last`` with their shares, the way from each to the next, and the sums and grams below ``last``."""
    levels, shares, ways, weighted = [], [], [], None
    while True:
        own = context_tree.level(grams, counts)
        weighted, share = context_tree.weigh(own, context_tree.gather(levels[-1], weighted, ways[-1], own) if levels else None)
        levels.append(own)
        shares.append(share)
        short, n, way = context_tree.shorten(grams, counts, depth)
        ways.append(way)
        if depth == last:
            return levels, shares, ways, weighted, short, n
        grams, counts, depth = short, n, depth - 1


def _subtree(group: pa.Table) -> pa.Table:
    """Merge the counts of a bucket, and weigh its nodes up to a depth of two."""
    keys, counts = _merge([np.cumsum(unpack(x, np.int64)) for x in group["keys"].to_pylist()],
                          [unpack(x, np.int64) for x in group["counts"].to_pylist()])
    short = n = np.zeros(0, np.int64)
    below = np.zeros(0)
    if keys[0] < _WORD:
        levels, _, ways, weighted, short, n = _levels(keys, counts, DEPTH, 2)
        below = np.concatenate(context_tree.gather(levels[-1], weighted, ways[-1], context_tree.level(short, n)))
    return pa.table({"bucket": group["bucket"][:1], "keys": [pack(np.diff(keys, prepend=0))], "counts": [pack(counts)],
                     "short": [short.tobytes()], "short_counts": [n.tobytes()], "below": [below.tobytes()],
                     "total": [int(counts.sum()) if keys[0] >= _WORD else 0], "distinct": [int((counts > 0).sum()) if keys[0] >= _WORD else 0]})


def _join_buckets(group: pa.Table) -> pa.Table:
    """The counts of some blocks for one bucket, added up."""
    keys, counts = _merge([np.cumsum(unpack(x, np.int64)) for x in group["keys"].to_pylist()],
                          [unpack(x, np.int64) for x in group["counts"].to_pylist()])
    return pa.table({"bucket": group["bucket"][:1], "keys": [pack(np.diff(keys, prepend=0))], "counts": [pack(counts)]})


class _Top:
    """The two lowest depths, from what the buckets report."""

    def __init__(self, rows: list) -> None:
        grams, counts = [np.frombuffer(row["short"], np.int64) for row in rows], [np.frombuffer(row["short_counts"], np.int64) for row in rows]
        self.grams, total = _merge(grams, counts)
        one = context_tree.level(self.grams, total)
        below = [np.zeros(len(firsts)) for firsts in one.firsts]
        for row, own, n in zip(rows, grams, counts, strict=True):
            places, sent = np.searchsorted(self.grams, own), np.frombuffer(row["below"], float)
            for bit, firsts in enumerate(context_tree.level(own, n).firsts):
                np.add.at(below[bit], one.nodes[bit][places[firsts]], sent[:len(firsts)])
                sent = sent[len(firsts):]
        weighted, share = context_tree.weigh(one, below)
        short, n, self.way = context_tree.shorten(self.grams, total, 1)
        zero = context_tree.level(short, n)
        self.levels, self.shares = (one, zero), (share, context_tree.weigh(zero, context_tree.gather(one, weighted, self.way, zero))[1])

    def finish(self, grams: np.ndarray, short: np.ndarray, way: np.ndarray, longer: np.ndarray) -> np.ndarray:
        way = np.searchsorted(self.grams, short)[way]
        longer = context_tree.predict(self.levels[0], self.shares[0], grams, way, longer)
        found = context_tree.predict(self.levels[1], self.shares[1], grams, self.way[way], longer)
        return np.where(np.isnan(found), 0.5, found)  # without any training text all bits are even


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of all documents that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_bytes``, ``score``, and for comparison a word
    model: ``n_tokens`` (words and an end), ``n_known`` (those seen in training),
    ``train_tokens`` and ``base_score``. A score covers the bytes of the text and its end.
    A null text counts as empty. Null and repeated ids are scored like others, an empty
    table gives no rows, and other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blocks = materialize(rows.mapInArrow(_pack_corpus, "block long, bucket long, doc_id array<long>, held_out array<boolean>, texts binary, keys binary, counts binary"), "text-blocks")
    lists, whole = blocks.where("bucket is not null"), blocks.where("bucket is null")
    ends, n_blocks = whole.agg(F.coalesce(F.sum(F.size(F.filter("held_out", lambda x: ~x))), F.lit(0)), F.count(F.lit(1))).first()
    meetings = -(-n_blocks // MEETING) or 1
    meeting = F.pmod("block", F.lit(meetings))

    merged = (lists.select("bucket", meeting.alias("meeting"), "keys", "counts").groupBy("bucket", "meeting")
              .applyInArrow(_join_buckets, "bucket long, keys binary, counts binary"))
    trees = materialize(merged.groupBy("bucket").applyInArrow(_subtree, "bucket long, keys binary, counts binary, short binary, short_counts binary, below binary, total long, distinct long"), "context-trees")
    total, distinct = trees.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    total, distinct = total + ends, distinct + (ends > 0)
    reports = trees.where("bucket < 4096").select("short", "short_counts", "below").collect()  # 65,536 grams at most
    top = _Top(reports) if reports else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Log10 probability of each gram; for words their counts."""
        for batch in batches:
            values = []
            for data, n in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                keys, counts = np.cumsum(unpack(data, np.int64)), unpack(n, np.int64)
                if keys[0] < _WORD:
                    levels, shares, ways, _, short, _ = _levels(keys, counts, DEPTH, 2)
                    longer, way = None, np.arange(len(keys))
                    for own, share, step in zip(levels, shares, ways, strict=True):
                        longer = context_tree.predict(own, share, keys, way, longer)
                        way = step[way]
                    counts = np.log10(top.finish(keys, short, way, longer)).sum(axis=0)
                values.append(pack(counts.astype(float)))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(values, pa.binary())], names=["bucket", "keys", "values"])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        """The values that each block asked for."""
        found, kind = [], float
        if len(asked):
            kind = _value_kind(asked["bucket"][0].as_py())
            keys, values = np.cumsum(unpack(known["keys"][0].as_py(), np.int64)), unpack(known["values"][0].as_py(), float)
            found = [values[np.searchsorted(keys, np.cumsum(unpack(x, np.int64)))] for x in asked["keys"].to_pylist()]
        return pa.table({"block": asked["block"], "bucket": asked["bucket"], "values": pa.array([pack(x.astype(kind)) for x in found], pa.binary())})

    values = trees.select("bucket", "keys", "counts").mapInArrow(predict, "bucket long, keys binary, values binary")
    values = values.withColumn("meeting", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(meetings - 1).cast("long"))))
    answers = (lists.select("block", "bucket", "keys", meeting.alias("meeting")).groupBy("bucket", "meeting")
               .cogroup(values.groupBy("bucket", "meeting")).applyInArrow(answer, "block long, bucket long, values binary")
               .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "values"))).alias("values")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        below = np.log10(total + 0.1 * (distinct + 1))
        for batch in batches:
            for row in range(batch.num_rows):
                ids, held, texts, keys, found = (column[row] for column in batch.columns)
                keys = np.cumsum(unpack(keys.as_py(), np.int64))
                found = [unpack(x["values"], _value_kind(x["bucket"])) for x in found.as_py()]
                n_grams = int(np.searchsorted(keys, _WORD))
                grams, words = _Places(keys[:n_grams]), _Places(keys[n_grams:])
                found = np.concatenate(found)
                likely, seen = found[:n_grams], found[n_grams:]
                texts = pa.ipc.open_stream(texts.as_py()).read_all()["text"].combine_chunks()
                for first, last, data, offsets in text_slices(texts, 1 << 20):
                    scores = sums(likely[grams.find(_grams(data, offsets))].astype(float), np.diff(offsets) + 1)
                    own, n_words = _word_keys(data, offsets)
                    counts = seen[words.find(own)] if len(own) else np.zeros(0)
                    base = sums(np.log10(counts + 0.1) - below, n_words) + np.log10(ends + 0.1) - below
                    yield pa.record_batch([ids.values[first:last], held.values[first:last], pa.array(np.diff(offsets)), pa.array(scores), pa.array(n_words + 1),
                                           pa.array(sums((counts > 0).astype(np.int64), n_words) + int(ends > 0)), pa.array(np.full(last - first, total)), pa.array(base)],
                                          names=["doc_id", "held_out", "n_bytes", "score", "n_tokens", "n_known", "train_tokens", "base_score"])

    return (whole.select("block", "doc_id", "held_out", "texts", "keys").join(answers, "block")
            .select("doc_id", "held_out", "texts", "keys", "values")
            .mapInArrow(score, "doc_id long, held_out boolean, n_bytes long, score double, n_tokens long, n_known long, train_tokens long, base_score double"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a tenth of the ids is held out of training."""
    return score_texts(read_table(spark, tables_dir, "documents"), part("doc_id", 10) == 0)
