"""Toxicity scores from a linear classifier over character n-grams.

A text is the set of its lower-cased character n-grams. Each n-gram is scaled by its naive
Bayes log-count ratio, which says how much likelier it is in toxic texts, and a logistic
regression weighs the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.arrays import release_memory
from roadlens.session import materialize, read_table

#: Lengths of the n-grams, and the bits of their hashes.
LENGTHS, BITS = (3, 4, 5), 20


class Model(NamedTuple):
    """Weight of every hashed n-gram and the intercept, on the scale of log odds."""

    weights: np.ndarray
    intercept: float


def ngrams(text: str | None) -> np.ndarray:
    """Distinct hashed n-grams of a text between two spaces; a null text counts as empty."""
    letters = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes, found = letters, [np.zeros(0, np.uint32)]
    for n in range(2, max(LENGTHS) + 1):
        if n > len(letters):
            break
        hashes = hashes[:-1] * np.uint32(0x01000193) + letters[n - 1:]
        if n in LENGTHS:
            found.append((hashes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    return np.unique(np.concatenate(found))


def _fit(features: list[np.ndarray], toxic: np.ndarray, steps: int, rate: float, penalty: float, least_texts: int, least_ratio: float) -> Model:
    """Fit to the n-grams of each text; the list is used up."""
    size = 1 << BITS
    n, positive = len(toxic), toxic.sum()
    if positive in (0, n):
        return Model(np.zeros(size, np.float32), float(np.log((positive + 1) / (n - positive + 1))))
    counts = np.zeros((2, size))
    for own, label in zip(features, toxic.astype(int), strict=True):
        counts[label, own] += 1
    ratio = np.log((counts[1] + 1) / (positive + 2)) - np.log((counts[0] + 1) / (n - positive + 2))
    ratio[(counts.sum(axis=0) < least_texts) | (np.abs(ratio) < least_ratio)] = 0
    used = np.flatnonzero(ratio)
    places = np.full(size, -1, np.int32)
    places[used] = np.arange(len(used))
    for k, own in enumerate(features):  # in place, as the lists of all n-grams take much memory
        own = places[own]
        features[k] = own[own >= 0]
    rows, columns = np.repeat(np.arange(n), [len(own) for own in features]), np.concatenate(features, dtype=np.int64)
    features.clear()

    weights, scale = np.append(np.zeros(len(used)), np.log(positive / (n - positive))), ratio[used]
    mean, square = np.zeros(len(weights)), np.zeros(len(weights))
    for step in range(1, steps + 1):
        odds = np.bincount(rows, (weights[:-1] * scale)[columns], n) + weights[-1]
        error = (1 / (1 + np.exp(-odds)) - toxic) / n
        slope = np.append(np.bincount(columns, error[rows], len(used)) * scale + penalty * weights[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    whole = np.zeros(size, np.float32)
    whole[used] = weights[:-1] * scale
    return Model(whole, float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, most: int = 10_000, steps: int = 60, rate: float = 0.01, penalty: float = 1e-6,
          least_texts: int = 3, least_ratio: float = 0.5, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit the classifier on documents that ``labels`` marks with 0 or 1.

    At most ``most`` labelled ids are used, chosen by a hash of the id, so one task can
    hold them. The classifier uses the n-grams that occur in ``least_texts`` of them and
    whose log-count ratio is ``least_ratio`` or more either way: rare n-grams and those as
    frequent in both classes add time and noise. Rows without an id or label are left out. With labels of one class only,
    or none, every text gets the same score.
    """
    chosen = (labels.select(F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("label")).dropna()
              .groupBy("labelled").agg(F.max("label").alias("label")).orderBy(F.xxhash64("labelled"), "labelled").limit(most))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("label", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([ngrams(text.as_py()).tobytes() for text in batch.column(1)], pa.binary())],
                                  names=["label", "features"])
        release_memory()

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, toxic = [], []
        for batch in batches:
            toxic += batch.column(0).to_pylist()
            features += [np.frombuffer(own.as_buffer(), np.uint32) for own in batch.column(1)]  # views, no copies
        model = _fit(features, np.array(toxic, float), steps, rate, penalty, least_texts, least_ratio)
        yield pa.record_batch([pa.array([model.weights.tobytes()]), pa.array([model.intercept])], names=["weights", "intercept"])
        del features, batch
        release_memory()

    sample = materialize(rows.mapInArrow(extract, "label int, features binary"), "toxicity-sample")
    found = sample.repartition(1).mapInArrow(fit, "weights binary, intercept double").collect()
    return Model(np.frombuffer(found[0]["weights"], np.float32), found[0]["intercept"])


def toxicity(text: Column, model: Model) -> Column:
    """How likely a text is toxic, from 0 to 1. A null or empty text has a score too."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            odds = np.array([model.weights[ngrams(one.as_py())].sum(dtype=float) for one in texts]) + model.intercept
            yield pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))
        release_memory()

    return score(text)


def part(id_col: str, parts: int) -> Column:
    """A repeatable part from 0 for each id, by the CRC-32 of its decimal form. A null id is in part 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts, F.lit(0))


def train_on_labels(spark: SparkSession, tables_dir: str, docs: DataFrame) -> Model:
    """Train on the labelled documents but for a quarter of the ids, which stays for evaluation."""
    return train(docs, read_table(spark, tables_dir, "labels").where(part("doc_id", 4) != 2))


def toxicity_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score of every document, whether it is toxic by ``threshold``, and whether its id was held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    scores = docs.select("doc_id", (part("doc_id", 4) == 2).alias("held_out"),
                         toxicity(F.col("text"), train_on_labels(spark, tables_dir, docs)).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose score is below ``threshold``."""
    return docs.where(toxicity(F.col("text"), model) < threshold)
