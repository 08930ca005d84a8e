import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadlens.plans import link_reports
from roadlens.session import read_table
from roadlens.streaming import incident_report, late_loads, load_windows
from tests.compare import _norm, assert_same


def rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def run_in_two_halves(spark, table, order_col, folder, start):
    """Land the newest half of the rows first, then the older half, restarting the stream between them."""
    ordered = table.withColumn("_k", F.row_number().over(Window.orderBy(F.col(order_col).desc())))
    n = table.count()
    halves = [ordered.where(F.col("_k") <= n // 2), ordered.where(F.col("_k") > n // 2)]
    for i, part in enumerate(halves):
        part.drop("_k").repartition(3).write.parquet(os.path.join(folder, f"batch-{i}"))
        stream = spark.readStream.schema(table.schema).option("recursiveFileLookup", "true").parquet(folder)
        start(stream).awaitTermination()


def test_stream_incident_report_equals_batch(spark, sf_mid, tmp_path):
    incidents = read_table(spark, sf_mid, "incident_store")
    speed = read_table(spark, sf_mid, "speed_limit_snapshot")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_in_two_halves(spark, incidents, "created_at", str(tmp_path / "land"),
                      lambda s: incident_report.start(s, speed, ck, out))
    assert rows(incident_report.read_result(spark, out)) == rows(link_reports.incident_counts(spark, sf_mid))


def test_daily_counts_with_late_loads(spark, sf_mid, tmp_path):
    speed, out = read_table(spark, sf_mid, "speed_limit_snapshot"), str(tmp_path / "out")
    run_in_two_halves(spark, read_table(spark, sf_mid, "incident_store"), "rand_float", str(tmp_path / "land"),
                      lambda s: late_loads.start(s, speed, str(tmp_path / "ck"), out))
    assert_same(late_loads.read_result(spark, out), sf_mid, late_loads.LOADS_PER_DAY_SQL)


def test_windowed_load_counts(spark, sf_mid, tmp_path):
    lines = read_table(spark, sf_mid, "incident_csv")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_in_two_halves(spark, lines, "landed_at", str(tmp_path / "land"), lambda s: load_windows.start(s, ck, out))
    text = F.regexp_replace("line", "\r$", "")
    want = (lines.groupBy(F.window("landed_at", "1 hour").alias("w"))
            .agg(F.count_distinct("file_name").alias("files"),
                 F.count_if((F.col("line_no") > 1) & (text != "")).alias("data_lines"))
            .select(F.col("w.start"), F.col("w.end"), "files", "data_lines"))
    assert rows(load_windows.read_result(spark, out)) == rows(want)
