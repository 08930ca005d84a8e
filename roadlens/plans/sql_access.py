"""Caller-supplied SQL over the stored tables, and relational-database transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.session import read_table

STORED_TABLES = ("speed_limit_snapshot", "incident_store", "fetch_runs", "road_pages", "incident_csv")

INCIDENTS_PER_YEAR_SQL = "SELECT year, COUNT(*) AS incidents FROM incident_store GROUP BY year"


def register_tables(spark: SparkSession, tables_dir: str, tables=STORED_TABLES) -> None:
    """Expose the stored tables as temporary views under their own names."""
    for name in tables:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def ad_hoc_sql(spark: SparkSession, tables_dir: str, sql: str = INCIDENTS_PER_YEAR_SQL,
               on_error: str = "raise") -> DataFrame:
    """Run SQL text over the stored tables and return the result.

    Errors raise by default. ``on_error="empty"`` returns an empty result instead, for
    callers that treat a failed query as no rows.
    """
    register_tables(spark, tables_dir)
    try:
        return spark.sql(sql)
    except Exception:
        if on_error == "empty":
            return spark.createDataFrame([], "result string")
        raise


def export_table(df: DataFrame, url: str, table: str, mode: str = "append",
                 properties: dict | None = None, batch_size: int = 1000, num_partitions: int | None = None) -> None:
    """Write a table to a schema-qualified table of a relational database over JDBC.

    Rows go in batches of ``batch_size`` per statement; ``num_partitions`` caps the
    number of concurrent connections. ``mode`` is "append" or "overwrite" (replace).
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def read_table_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 1,
                    properties: dict | None = None) -> DataFrame:
    """Read a table or a query result over JDBC, split into parallel ranges of a numeric column."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url)
    if table is not None:
        reader = reader.option("dbtable", table)
    else:
        source = f"({query}) q" if partition_column else query
        reader = reader.option("dbtable" if partition_column else "query", source)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
