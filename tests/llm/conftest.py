import pytest

from roadlens.session import build_session

#: Documents made up for the tests: id, text, source, and a column that no operator knows.
ODD = [(1, None, "a", 0), (2, "", "a", 0), (3, "one two", None, 0), (3, "one two", None, 0), (None, "one two", "b", 0), (None, None, None, 0),
       (4, "ONE  two\n", "b", 0), (5, "x" * 5000, "b", 0), (6, "word " * 3000, "b", 0), (7, "blåbær 日本語 <|endoftext|> ''s", "c", 0)]


@pytest.fixture(scope="session")
def spark():
    return build_session(master="local[4]", shuffle_partitions=4)


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, source string, size int")


@pytest.fixture(scope="session")
def empty(odd):
    return odd.limit(0)
