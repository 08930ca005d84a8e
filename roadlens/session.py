"""Session helpers: building a session, reading input tables and finding work space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package is written for. Adaptive execution coalesces
# small shuffle partitions and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = "local[*]", app_name: str = "roadlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``master=None`` keeps the master chosen by spark-submit. The shuffle partition
    count is only set when given, or to 8 for a local master; on a cluster it stays
    whatever the deployment configured for its data size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is None and master and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table, kept as a parquet folder or file named ``name.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a Parquet table that a job may not have written yet; None if there is none."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage every
    executor can reach. Only a local-mode session without that setting gets a fresh
    temporary folder, so tests and laptops need no configuration.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="roadlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable directory, and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the checkpoint root and read it back.

    Cuts the lineage like ``checkpoint()``, but computes the plan a single time and
    stores it columnar, so later reads prune columns and push filters. The folder is
    new for every call and lives on the shared checkpoint storage, so losing an
    executor afterwards never forces a recomputation.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
