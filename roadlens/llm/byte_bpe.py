"""Byte-level BPE: encoding by ranked merges over distinct words, and decoding.

The merges of a word depend on its bytes alone, so a task folds each distinct word that
it meets once, and looks it up from then on. Texts are encoded where they are read:
nothing is shuffled or written between.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.arrays import ragged, release_memory
from roadlens.llm.pretokens import SPLIT_PATTERN
from roadlens.session import read_table

#: A task forgets its words beyond so many and folds them anew, and passes rows on at so many ids, both for memory alone.
MOST_WORDS, MOST_IDS = 1 << 19, 1 << 20
#: Bytes from which a heap finds the next pair of a word faster than a look at all pairs.
LONG_WORD = 100
_NONE = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ids by their bytes, from a file of base64 tokens and ranks."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: neighbouring pieces merge, the pair of lowest rank first, the leftmost of equals."""
    if word in ranks:
        return [ranks[word]]
    if len(word) >= LONG_WORD:
        return _merge_long_word(word, ranks)
    cuts = list(range(len(word) + 1))
    pairs = [ranks.get(word[i:i + 2], _NONE) for i in cuts[:-2]]
    while pairs and (lowest := min(pairs)) < _NONE:
        at = pairs.index(lowest)
        del pairs[at], cuts[at + 1]
        for left in (at - 1, at):
            if 0 <= left < len(pairs):
                pairs[left] = ranks.get(word[cuts[left]:cuts[left + 2]], _NONE)
    return [ranks[word[begin:end]] for begin, end in pairwise(cuts)]


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    n = len(word)
    ends = list(range(1, n + 1))  # end of the piece that begins at each place; 0 once it is merged away
    before = list(range(-1, n))
    pairs = [(ranks[word[i:i + 2]], i, i + 2) for i in range(n - 1) if word[i:i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, begin, end = heappop(pairs)
        middle = ends[begin]
        if not middle or middle >= n or ends[middle] != end:
            continue  # one of the two pieces has merged meanwhile
        ends[begin], ends[middle], before[end] = end, 0, begin
        for left, right in ((before[begin], end), (begin, ends[end] if end < n else 0)):
            if left >= 0 and right and (rank := ranks.get(word[left:right])) is not None:
                heappush(pairs, (rank, left, right))
    return [ranks[word[begin:end]] for begin, end in enumerate(ends) if end]


class WordIds(dict):
    """Numbers of the distinct words met so far; the ids of a new word are added to those of the others."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.ids, self.ends = ranks, array("I"), array("q", [0])

    def __missing__(self, word: str) -> int:
        self.ids.extend(merge_word(word.encode(), self.ranks))
        self.ends.append(len(self.ids))
        number = self[word] = len(self.ends) - 2
        return number

    def look_up(self, words: list[str]) -> np.ndarray:
        """The ids of all words, one after the other."""
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        ends = np.frombuffer(self.ends, np.int64)
        return ragged(np.frombuffer(self.ids, np.uint32), ends[numbers], ends[numbers + 1] - ends[numbers]) if len(numbers) else np.zeros(0, np.uint32)


def _piece_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens by id in one array, where each starts and its length."""
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    lengths = np.array([len(piece) for piece in pieces], np.int64)
    return np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(lengths) - lengths, lengths


def _hash(codes: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray], cut: int = 0) -> str:
    """SHA-256 of the pieces of all codes, without the last ``cut`` bytes."""
    flat, starts, lengths = table
    joined = ragged(flat, starts[codes], lengths[codes])
    return hashlib.sha256(joined[:max(0, len(joined) - cut)]).hexdigest()


def _join_pieces(ids: pa.ListArray, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.Array:
    flat, starts, lengths = table
    own = [one.values.to_numpy() if one.is_valid else None for one in ids]
    return pa.array([None if one is None else ragged(flat, starts[one], lengths[one]).tobytes() for one in own], pa.binary())


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for: their pieces, one after the other. Null ids give null."""
    table = _piece_table(ranks)

    @F.arrow_udf("binary")
    def join_pieces(column: pa.Array) -> pa.Array:
        return _join_pieces(column, table)

    return join_pieces(ids)


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
           with_ids: bool = True, with_hashes: bool = False) -> DataFrame:
    """``doc_id`` and token ``ids`` of every row, without special tokens.

    ``with_hashes`` adds ``n_tokens`` and the SHA-256 of the ids, written as decimal
    numbers between commas, and of the bytes that they decode to. ``with_ids=False``
    leaves out the ids themselves.
    A null or empty text has no ids. Null and repeated ids of rows are returned like
    others, an empty table gives no rows, and other columns are not read.
    """

    columns = ["doc_id long"] + ["ids array<int>"] * with_ids + ["n_tokens long, ids_sha256 string, decoded_sha256 string"] * with_hashes
    if with_hashes:
        pieces = _piece_table(ranks)
        numbers = _piece_table({f"{rank},".encode(): rank for rank in ranks.values()})

    def as_batch(doc_ids: pa.Array, found: list[np.ndarray], hashes: list[tuple[str, str]]) -> pa.RecordBatch:
        sizes = np.array([len(own) for own in found])
        batch = {"doc_id": doc_ids}
        if with_ids:
            batch["ids"] = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                                    pa.array(np.concatenate(found).astype(np.int32)))
        if with_hashes:
            of_ids, of_bytes = zip(*hashes, strict=True)
            batch |= {"n_tokens": pa.array(sizes), "ids_sha256": pa.array(of_ids), "decoded_sha256": pa.array(of_bytes)}
        return pa.RecordBatch.from_pydict(batch)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, words = regex.compile(SPLIT_PATTERN).findall, WordIds(ranks)
        for batch in batches:
            found, hashes, first, n_ids = [], [], 0, 0
            for row, text in enumerate(batch.column(1), 1):
                ids = words.look_up(split(text.as_py() or ""))
                found.append(ids)
                if with_hashes:
                    hashes.append((_hash(ids, numbers, 1), _hash(ids, pieces)))
                n_ids += len(ids)
                if n_ids >= MOST_IDS or row == batch.num_rows:
                    yield as_batch(batch.column(0)[first:row], found, hashes)
                    found, hashes, first, n_ids = [], [], row, 0
                if len(words) > MOST_WORDS:
                    words = WordIds(ranks)
        release_memory()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, ", ".join(columns))


def round_trip(docs: DataFrame, rank_file: str, with_ids: bool = False) -> DataFrame:
    """Encode and decode every row: ``doc_id``, ``n_tokens`` and SHA-256 of the listed ids and of the decoded bytes.

    ``with_ids`` adds the ``ids`` themselves.
    """
    return encode(docs, read_ranks(rank_file), with_ids=with_ids, with_hashes=True)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Round trip of every document through the vocabulary for many languages."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trip(read_table(spark, tables_dir, "documents"), path)
