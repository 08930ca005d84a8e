"""Documents as blocks of numbered words, and numbers worked out once per distinct word.

A tokenizer first cuts a text into pre-tokens ("words" here) and then handles each by
itself. So the costly part is done once per distinct word of the whole corpus. To bring
the results back without a row for every word of every document, documents are packed
into blocks: a block lists its distinct words once, and its documents refer to them by
number. The lists are cut into buckets by a hash of the word and joined to the results
bucket by bucket.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.arrays import pack, ragged, release_memory, unpack
from roadlens.session import materialize

#: How byte-level tokenizers cut texts into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A block is closed at so many characters of text; a longer text is a block of its own.
BLOCK_CHARS = 1 << 24
#: Parts of a block's word list, and blocks whose lists meet in one task.
BUCKETS, MEETING = 256, 64

_BLOCK = pa.schema([("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("n_bytes", pa.list_(pa.int64())),
                    ("n_codes", pa.list_(pa.int32())), ("codes", pa.binary()), ("counts", pa.binary()), ("order", pa.binary()),
                    ("lists", pa.list_(pa.struct([("bucket", pa.int64()), ("words", pa.binary())])))])


def _pack_words(words: list[str]) -> bytes:
    return pack(np.frombuffer(json.dumps(words, ensure_ascii=False).encode(), np.uint8))


def _unpack_words(data: bytes) -> list[str]:
    return json.loads(unpack(data, np.uint8).tobytes())


def _bucket_lists(words: list[str]) -> tuple[np.ndarray, list[dict]]:
    """The word lists of all buckets, and the number of each word in the order of these lists."""
    buckets = np.fromiter((crc32(word.encode()) % BUCKETS for word in words), np.int64, len(words))
    order = np.argsort(buckets, kind="stable")
    found, firsts = np.unique(buckets[order], return_index=True)
    return order.astype(np.uint32), [{"bucket": int(bucket), "words": _pack_words([words[k] for k in own])}
                                     for bucket, own in zip(found, np.split(order, firsts[1:]), strict=True)] if words else []


def pack_blocks(docs: DataFrame, distinct: bool, kept_whole: tuple[str, ...] = (), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write documents as blocks and return the table.

    With ``distinct`` a document lists each of its words once with its count, otherwise
    its words in order. ``kept_whole`` are strings that are words wherever they occur.
    """
    special = regex.compile("(" + "|".join(map(regex.escape, kept_whole)) + ")") if kept_whole else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(SPLIT_PATTERN).findall
        rows, chars, index = [], 0, defaultdict(count().__next__)

        def close() -> pa.RecordBatch:
            ids, sizes, codes, counts = zip(*rows, strict=True)
            lengths, words, codes = [len(x) for x in codes], list(index), np.concatenate(codes)
            order, lists = _bucket_lists(words)
            values = [int(np.random.default_rng().integers(1 << 62)), ids, sizes, lengths, pack(codes),
                      pack(np.concatenate(counts).astype(np.uint32)) if distinct else None, pack(order), lists]
            return pa.record_batch([pa.array([x], field.type) for x, field in zip(values, _BLOCK, strict=True)], schema=_BLOCK)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py() or ""
                if special:
                    words = [w for k, part in enumerate(special.split(text)) for w in ([part] if k % 2 else find(part))]
                else:
                    words = find(text)
                codes, counts = np.fromiter(map(index.__getitem__, words), np.uint32, len(words)), None
                if distinct:
                    codes, counts = np.unique(codes, return_counts=True)
                rows.append((doc_id, len(text.encode()), codes, counts))
                chars += len(text)
                if chars >= BLOCK_CHARS:
                    yield close()
                    rows, chars, index = [], 0, defaultdict(count().__next__)
        if rows:
            yield close()
        release_memory()

    types = ("block long, doc_id array<long>, n_bytes array<long>, n_codes array<int>, codes binary, counts binary, "
             "order binary, lists array<struct<bucket: long, words: binary>>")
    return materialize(docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, types), "word-blocks")


def with_word_numbers(blocks: DataFrame, numbers_of: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Add to each block the ``answers`` for its words, which ``read_numbers`` reads.

    ``numbers_of`` gets lists of words in tasks and returns the numbers of all of them in
    one array, and how many each has. It sees every distinct word of the corpus once.
    """

    def merge(group: pa.Table) -> pa.Table:
        words = sorted(set().union(*map(_unpack_words, group["words"].to_pylist())))
        return pa.table({"bucket": group["bucket"][:1], "words": [_pack_words(words)]})

    def work_out(group: pa.Table) -> pa.Table:
        merged = merge(group)
        numbers, lengths = numbers_of(_unpack_words(merged["words"][0].as_py()))
        return merged.append_column("numbers", [[pack(numbers.astype(np.uint32))]]).append_column("lengths", [[pack(lengths.astype(np.uint32))]])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        found = []
        if len(asked):
            places = {word: place for place, word in enumerate(_unpack_words(known["words"][0].as_py()))}
            numbers, lengths = unpack(known["numbers"][0].as_py(), np.uint32), unpack(known["lengths"][0].as_py(), np.uint32).astype(np.int64)
            starts = np.cumsum(lengths) - lengths
            for words in asked["words"].to_pylist():
                own = np.array([places[word] for word in _unpack_words(words)])
                found.append((pack(ragged(numbers, starts[own], lengths[own])), pack(lengths[own].astype(np.uint32))))
        return pa.table({"block": asked["block"], "bucket": asked["bucket"], "numbers": pa.array([x for x, _ in found], pa.binary()),
                         "lengths": pa.array([x for _, x in found], pa.binary())})

    meetings = -(-blocks.count() // MEETING) or 1
    lists = blocks.select("block", F.pmod("block", F.lit(meetings)).alias("meeting"), F.inline("lists"))
    known = (lists.groupBy("bucket", "meeting").applyInArrow(merge, "bucket long, words binary")
             .groupBy("bucket").applyInArrow(work_out, "bucket long, words binary, numbers binary, lengths binary")
             .withColumn("meeting", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(meetings - 1).cast("long")))))
    answers = (lists.groupBy("bucket", "meeting").cogroup(known.groupBy("bucket", "meeting"))
               .applyInArrow(answer, "block long, bucket long, numbers binary, lengths binary")
               .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "numbers", "lengths"))).alias("answers")))
    return blocks.drop("lists").join(answers, "block", "left")


def read_numbers(order: pa.Scalar, answers: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers of a block's words, and for each word by its number where they start and how many there are."""
    answers = answers.as_py() or []
    numbers = np.concatenate([np.zeros(0, np.uint32)] + [unpack(x["numbers"], np.uint32) for x in answers])
    listed = np.concatenate([np.zeros(0, np.uint32)] + [unpack(x["lengths"], np.uint32) for x in answers]).astype(np.int64)
    order, starts, lengths = unpack(order.as_py(), np.uint32), np.zeros(len(listed), np.int64), np.zeros(len(listed), np.int64)
    starts[order], lengths[order] = np.cumsum(listed) - listed, listed
    return numbers, starts, lengths
