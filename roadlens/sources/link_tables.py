"""Tables stored by road link, for lookups of one link and for joins on links.

Rows are dealt to buckets by a hash of their link. A lookup then reads one bucket, and a
join of two such tables matches buckets without a shuffle.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.links import LINK, hot_links
from roadlens.schemas import INCIDENT_COLUMNS
from roadlens.session import fresh_dir, read_table

#: Buckets of every table, so that any two can be joined. Choose it for buckets of some 100 MB to 1 GB in the largest one.
BUCKETS = 32


def store_by_link(rows: DataFrame, name: str, path: str, buckets: int = BUCKETS, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``rows`` as catalog table ``name`` in the new folder ``path``, bucketed and sorted by link.

    Each task writes whole buckets, so there are few files. Busy links are spread over
    several tasks, and their bucket has several files.
    """
    bucket = F.pmod(F.hash(LINK), F.lit(buckets))
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    salt = F.when(F.col(LINK).isin(hot_links(rows)), F.pmod(F.xxhash64(*rows.columns), F.lit(tasks))).otherwise(0)
    writer = rows.repartition(max(buckets, tasks), bucket, salt).write.bucketBy(buckets, LINK).sortBy(LINK)
    (writer.partitionBy(*partition_by) if partition_by else writer).option("path", path).saveAsTable(name)
    return rows.sparkSession.table(name)


def incidents_by_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incident store by year and link. It is written on first use, and anew once the store has changed."""
    stored = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(tables_dir, "incident_store.parquet"))
    status = stored.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(stored)
    version = hashlib.sha1(f"{status.getPath()} {status.getModificationTime()} {status.getLen()}".encode()).hexdigest()[:16]
    name = f"incidents_by_link_{version}"
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return store_by_link(read_table(spark, tables_dir, "incident_store"), name, fresh_dir(spark, name), partition_by=("year",))


def link_lookup(spark: SparkSession, tables_dir: str, link: int = 72816) -> DataFrame:
    """All incidents on one road link, from the one bucket that can hold them."""
    return incidents_by_link(spark, tables_dir).where(F.col(LINK) == F.lit(int(link)).cast("bigint")).select(*INCIDENT_COLUMNS)
