import pytest
from roadlens.sources.csv_files import read_csv_lines


def test_read_csv_lines(spark, tmp_path):
    # Files made up for the test, with a CRLF file, a blank line and no final newline.
    (tmp_path / "a.csv").write_text("year,veglenkesekvensid\n2024,7\n\n2025,8\n")
    (tmp_path / "b.csv").write_bytes(b"year,veglenkesekvensid\r\n2023,9")
    (tmp_path / "skip.txt").write_text("not a csv\n")
    rows = sorted((r["file_name"], r["line_no"], r["line"]) for r in read_csv_lines(spark, str(tmp_path)).collect())
    assert rows == [("a.csv", 1, "year,veglenkesekvensid"), ("a.csv", 2, "2024,7"), ("a.csv", 3, ""),
                    ("a.csv", 4, "2025,8"), ("b.csv", 1, "year,veglenkesekvensid\r"), ("b.csv", 2, "2023,9")]


def test_csv_lines_keep_their_numbers_when_files_are_cut(spark, tmp_path):
    # Lines made up for the test.
    lines = [f"2024,{k}" if k % 7 else "" for k in range(500)]
    (tmp_path / "long.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "short.csv").write_text("2023,1\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        found = read_csv_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r["line_no"], r["line"]) for r in found if r["file_name"] == "long.csv") == list(enumerate(lines, 1))
    assert [(r["line_no"], r["line"]) for r in found if r["file_name"] == "short.csv"] == [(1, "2023,1")]
