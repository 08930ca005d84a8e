"""Token counts per document without encoding any document.

Every distinct pre-token is encoded once. A document's count is the sum, over its
distinct pre-tokens, of their token counts times how often they occur.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.arrays import sums, unpack
from roadlens.llm.pretokens import pack_blocks, read_numbers, with_word_numbers
from roadlens.session import read_table


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row.

    ``tokenizer_file`` is a byte-level BPE tokenizer of the ``tokenizers`` library,
    read by the driver. No begin, end or padding tokens are added; special tokens
    spelled out in a text count as one. A null text counts as empty, with 0 tokens.
    Null and repeated ids are returned like others, an empty table gives no rows, and
    other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    special = tuple(token["content"] for token in json.loads(definition)["added_tokens"])
    loaded = []

    def numbers_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not loaded:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            loaded.append(Tokenizer.from_str(definition))
            loaded[0].no_truncation()
            loaded[0].no_padding()
        return np.array([len(x) for x in loaded[0].encode_batch_fast(words, add_special_tokens=False)]), np.ones(len(words))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, n_bytes, sizes, codes, counts, order, answers = (column[row] for column in batch.columns)
                numbers, starts, _ = read_numbers(order, answers)
                pieces = numbers[starts[unpack(codes.as_py(), np.uint32)]] * unpack(counts.as_py(), np.uint32).astype(np.int64)
                n_tokens = sums(pieces, sizes.values.to_numpy().astype(np.int64))
                yield pa.record_batch([ids.values, n_bytes.values, pa.array(n_tokens)], names=["doc_id", "n_bytes", "n_tokens"])

    blocks = with_word_numbers(pack_blocks(docs, True, special, id_col, text_col), numbers_of)
    return (blocks.select("doc_id", "n_bytes", "n_codes", "codes", "counts", "order", "answers")
            .mapInArrow(add_up, "doc_id long, n_bytes long, n_tokens long"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Token count of every document, and whether it is over ``limit``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, tables_dir, "documents"), path).withColumn("over_limit", F.col("n_tokens") > limit)
