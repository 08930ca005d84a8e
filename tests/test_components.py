import random

from roadlens.operators import components
from roadlens.operators.components import connected_components


def test_long_path_and_star(spark):
    # A path of 2,000 links, a star of 50 links around link 10_000 and three single links.
    path = [(i, i + 1) for i in range(1, 2000)]
    star = [(10_000, 10_000 + k) for k in range(1, 51)]
    edges = spark.createDataFrame(path + star, "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in list(range(1, 2001)) + [10_000 + k for k in range(51)] + [7_000, 7_001, 7_002]],
                                  "node long")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges, max_rounds=40).collect()}
    assert all(got[i] == 1 for i in range(1, 2001))
    assert all(got[10_000 + k] == 10_000 for k in range(51))
    assert got[7_001] == 7_001 and len(got) == 2000 + 51 + 3


def test_large_graphs_are_not_sent_to_executors(spark, monkeypatch):
    rng = random.Random(2)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    group = list(range(400))
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    joins = []
    written = components.materialize

    def noted(frame, label):
        joins.append(frame._jdf.queryExecution().executedPlan().toString())
        return written(frame, label)

    monkeypatch.setattr(components, "materialize", noted)
    monkeypatch.setattr(components, "SMALL", 0, raising=False)
    found = connected_components(spark.range(400).toDF("node"), spark.createDataFrame(links, "src long, dst long"))
    assert {row.node: row.component for row in found.collect()} == dict(enumerate(group))
    assert any("SortMergeJoin" in plan for plan in joins) and not any("Broadcast" in plan for plan in joins)
