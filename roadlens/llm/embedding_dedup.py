"""Near-duplicate vectors by cosine, compared in tiles along principal axes.

Vectors are brought to length one and turned to their principal axes, so that the first
coordinates hold most of each product. Sorted by the first of them, they fall into tiles,
and two tiles are only compared if their coordinates are close enough for the threshold.
Within a pair of tiles, products grow a few axes at a time; what the other axes can add
is bounded by the lengths of the remaining parts, and a pair that cannot reach the
threshold any more is left. What remains is confirmed on the vectors as given.

Equal vectors are compared once. Tiles return link counts and, instead of all links, a
star for each of their groups, so that a large group of copies stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.components import connected_components
from roadlens.session import materialize, read_table

#: Vectors in a tile of a small table, axes added at a time, and vectors from which the axes are taken.
TILE_ROWS, AXES, AXIS_ROWS = 4096, 16, 4096
#: Tiles of a small table, and bytes in a tile of a large one. Fewer, larger tiles mean fewer copies of each vector.
SMALL_TILES, TILE_BYTES = 12, 1 << 24
#: Products held at a time, and numbers in the vectors of the pairs looked at together.
PRODUCTS, PAIR_NUMBERS = 1 << 20, 1 << 22


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors kept as bytes, with zeros up to ``width``."""
    rows = np.zeros((len(column), width))
    for row, data in enumerate(column):
        own = np.frombuffer(data.as_py(), float)
        rows[row, :len(own)] = own
    return rows


def _as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes; null for one that has no direction or is not complete."""
    for batch in batches:
        found = []
        for vector in batch.column(1):
            own = np.array(vector.as_py() if vector.is_valid else [], float) + 0.0  # turns -0.0 into 0.0
            found.append(own.tobytes() if len(own) and np.isfinite(own).all() and own.any() else None)
        yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], names=["vec_id", "vector"])


def _stars(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest one in its group under the links ``a``-``b``."""
    group = np.arange(n)
    while True:
        least, new = np.minimum(group[a], group[b]), group.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == group).all():
            return group
        group = new


def close_pairs(one: np.ndarray, other: np.ndarray, axes: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the unit vectors of two tiles whose cosine reaches the threshold, some rows at a time."""
    turned, others = one @ axes, other @ axes
    rest = lambda vectors, k: np.sqrt((vectors[:, k:] ** 2).sum(axis=1))
    others_rest, rows, pairs = rest(others, AXES), max(1, PRODUCTS // max(1, len(other))), max(1, PAIR_NUMBERS // one.shape[1])
    for first in range(0, len(one), rows):
        strip = turned[first:first + rows]
        products = strip[:, :AXES] @ others[:, :AXES].T
        close = np.nonzero(products + np.outer(rest(strip, AXES), others_rest) >= threshold - 1e-9)
        for start in range(0, len(close[0]), pairs):
            a, b = (ends[start:start + pairs] for ends in close)
            sums = products[a, b]
            for k in range(AXES, axes.shape[1], AXES):
                sums = sums + np.einsum("ij,ij->i", strip[a, k:k + AXES], others[b, k:k + AXES])
                near = sums + rest(strip[a], k + AXES) * rest(others[b], k + AXES) >= threshold - 1e-9
                a, b, sums = a[near], b[near], sums[near]
            near = np.einsum("ij,ij->i", one[first + a], other[b]) >= threshold
            if near.any():
                yield first + a[near], b[near]


def group_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Vectors are linked if their cosine is ``threshold`` (above 0) or more. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id that links
    reach. A vector that is null, empty or zero, or has a component that is null or not
    finite, is linked with nothing. So is a row with a null id, which is kept. A shorter
    vector is compared as if zeros followed. Of rows that repeat an id and a vector each
    counts. An empty table gives no rows; other columns are not read.
    """
    spark = vectors.sparkSession
    rows = materialize(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>"))
                       .mapInArrow(_as_bytes, "vec_id long, vector binary"), "vectors")
    classes = materialize(rows.dropna().groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("size")), "vector-classes")
    n, width = classes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.length("vector")), F.lit(8)) / 8).first()
    width, reach = int(width), np.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9
    tiles = max(1, min(SMALL_TILES, -(-n // TILE_ROWS)), -(-n * width * 8 // TILE_BYTES))

    # The axes only decide how soon a comparison can stop, so a sample is enough.
    sample = classes.select("vector").orderBy(F.xxhash64("vector")).limit(AXIS_ROWS).toArrow()["vector"]
    sample = _unit(_matrix(sample, width)) if n else np.zeros((1, width))
    axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = _unit(_matrix(batch.column(0), width)) @ axes[:, 0]
            yield pa.record_batch([*batch.columns, pa.array(first)], names=["vector", "node", "size", "first"])

    placed = materialize(classes.mapInArrow(place, "vector binary, node long, size long, first double"), "vector-places")
    cuts = np.unique(placed.agg(F.percentile_approx("first", [k / tiles for k in range(1, tiles)], 100 * tiles)).first()[0] or []) if tiles > 1 else np.zeros(0)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The tile of each vector, and the first and last tile that it may have links with."""
        for batch in batches:
            first = batch.column(3).to_numpy()
            places = [pa.array(np.searchsorted(cuts, at, "right")) for at in (first, first - reach, first + reach)]
            yield pa.record_batch([*places, *batch.columns[:3]], names=["tile", "from", "to", "vector", "node", "size"])

    def compare(group: pa.Table) -> pa.Table:
        nodes, sizes, tile = (group[name].to_numpy() for name in ("node", "size", "tile"))
        units = _unit(_matrix(group["vector"], width))
        same = group["low"][0] == group["high"][0]
        one = np.arange(len(nodes)) if same else np.flatnonzero(tile == group["low"][0].as_py())
        other = one if same else np.flatnonzero(tile == group["high"][0].as_py())
        counts, links = np.zeros(len(nodes), np.int64), [np.zeros((2, 0), np.int64)]
        for a, b in close_pairs(units[one], units[other], axes, threshold):
            a, b = one[a], other[b]
            if same:
                a, b = a[a < b], b[a < b]
            counts += np.bincount(a, sizes[b], len(nodes)).astype(np.int64) + np.bincount(b, sizes[a], len(nodes)).astype(np.int64)
            links.append(np.array([a, b]))
            if sum(part.shape[1] for part in links) > PRODUCTS:
                group_of = _stars(*np.concatenate(links, axis=1), len(nodes))
                linked = np.flatnonzero(group_of != np.arange(len(nodes)))
                links = [np.array([linked, group_of[linked]])]
        group_of = _stars(*np.concatenate(links, axis=1), len(nodes))
        found = np.flatnonzero(counts)
        return pa.table({"src": nodes[found], "dst": nodes[group_of[found]], "n": counts[found]})

    # Spark makes the copies for the tiles one by one; a batch with all of them would grow with the table.
    sent = (placed.mapInArrow(send, "tile long, from long, to long, vector binary, node long, size long")
            .withColumn("other", F.explode(F.sequence("from", "to")))
            .select(F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "vector", "node", "size"))
    links = materialize(sent.groupBy("low", "high").applyInArrow(compare, "src long, dst long, n long"), "vector-links")
    counts = links.groupBy(F.col("src").alias("node")).agg(F.sum("n").alias("n"))
    labels = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links)
    groups = materialize(classes.join(counts, "node", "left").join(labels, "node", "left")
                         .select("vector", (F.coalesce("n", F.lit(0)) + F.col("size") - 1).alias("n_links"),
                                 F.coalesce("component", "node").alias("component_id")), "vector-groups")
    linked = F.col("vec_id").isNotNull()
    return (rows.join(groups, "vector", "left")
            .select("vec_id", F.when(linked, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
                    F.when(linked, F.coalesce("component_id", "vec_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors whose cosine is 0.9 or more, whatever their labels."""
    return group_vectors(read_table(spark, tables_dir, "embeddings"))
