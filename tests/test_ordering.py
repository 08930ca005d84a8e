from roadlens.operators.ordering import ordinal


def test_ordinal_is_dense_and_ordered(spark):
    rows = [(i % 7, f"f{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string")
    got = sorted((r["a"], r["b"], r["ordinal"]) for r in ordinal(df, ["a", "b"], partitions=6).collect())
    assert [g[2] for g in got] == list(range(500))


def test_ordinal_single_row_and_empty(spark):
    one = spark.createDataFrame([(1, "x")], "a int, b string")
    assert [r["ordinal"] for r in ordinal(one, ["a", "b"]).collect()] == [0]
    empty = spark.createDataFrame([], "a int, b string")
    assert ordinal(empty, ["a", "b"]).count() == 0
