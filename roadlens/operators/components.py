"""Connected components of an undirected graph held as an edge DataFrame.

Each node points to the smallest id among itself and its neighbours. Following these
pointers to their end (each pass doubles the length of the way) gathers nodes in groups
around small ids. A group then becomes one node, and links within it fall away. This
repeats until no link is left, with far fewer nodes each time, so that all rounds together
take little more than the first. Nodes without links take no part. Only joins and
aggregates are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import ensure_checkpoint_dir, materialize

#: Links up to which Spark may send a table of nodes to every executor. Files of ids are much smaller than the tables in memory.
SMALL = 100_000


def _sent(table: DataFrame, small: bool) -> DataFrame:
    return table if small else table.hint("merge")


def _follow(ways: DataFrame, further: DataFrame, small: bool) -> DataFrame:
    """Each node with the component that its own component has in ``further``, if any."""
    further = _sent(further.select(F.col("node").alias("component"), F.col("component").alias("further")), small)
    return ways.join(further, "component", "left").select("node", F.coalesce("further", "component").alias("component"), F.col("further").isNotNull().alias("moved"))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component label (smallest node id in the component) for every node.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``. Returns
    ``node`` and ``component``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)

    def both_ways(links: DataFrame) -> tuple[DataFrame, int]:
        ends = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("link")
        links = materialize(links.where("src <> dst").select(ends).select("link.*").distinct(), "components-edges")
        return links, links.count()

    links, left = both_ways(edges.select("src", "dst"))
    rounds = []
    while left and len(rounds) < max_rounds:
        small = left <= SMALL
        ways = materialize(links.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("near"))
                           .select("node", F.least("node", "near").alias("component"), F.lit(True).alias("moved")), "components-labels")
        while not ways.where("moved").isEmpty():
            ways = materialize(_follow(ways, ways.where("node <> component"), small), "components-labels")  # one that is its own component leads nowhere
        rounds.append((ways, small))
        side = lambda end: _sent(ways.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group")), small)
        links, left = both_ways(links.where("src < dst").join(side("src"), "src").join(side("dst"), "dst")
                                .select(F.col("src_group").alias("src"), F.col("dst_group").alias("dst")))
    if left:
        raise RuntimeError("connected components did not converge")
    nodes = nodes.select("node").distinct()
    if not rounds:
        return materialize(nodes.withColumn("component", F.col("node")), "components-labels")
    labels, small = rounds.pop()
    while rounds:
        ways, small = rounds.pop()
        labels = _follow(ways, labels, small)
    labels = _sent(labels.select("node", "component"), small)
    return materialize(nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component")), "components-labels")
