"""Secret scanning with a ledger of contents already scanned.

Every version of every file is addressed by the SHA-256 of its text. The ledger, a
Parquet table in a folder of its own, holds the findings of each content and rule
version. A scan adds the contents that the ledger lacks for the present rules, each
once however many paths hold it, and joins the findings back to all paths.

Only Spark's own functions are used. Positions count characters from 0, ends exclusive.
"""

from __future__ import annotations

import os
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.session import fresh_dir, materialize, read_table


class Rule(NamedTuple):
    """A kind of secret: a pattern, and the least length of one of its groups.

    Matches are leftmost and do not overlap; one whose group is too short is dropped
    but still uses up its text.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("key_block", r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----"),
)

FINDING = "array<struct<start:int,place:int,kind:string,end:int>>"


def _spans(text: Column, place: int, rule: Rule) -> Column:
    """Findings of one rule. Each match is taken with the gap before it, whose lengths add up to positions."""
    # \G ties every match to the end of the last, so that the rest of a text is read once.
    pattern = F.lit(rf"(?s)\G(.*?)({rule.pattern})")
    gaps, found = F.regexp_extract_all(text, pattern, F.lit(1)), F.regexp_extract_all(text, pattern, F.lit(2))
    kept = F.regexp_extract_all(text, pattern, F.lit(2 + rule.group)) if rule.group else found
    sizes = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform(found, F.length).alias("size"),
                         F.transform(kept, F.length).alias("kept"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(FINDING).alias("found"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        one = F.struct(begin.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), (begin + x["size"]).alias("end"))
        return F.struct((begin + x["size"]).alias("at"),
                        F.when(x["kept"] >= rule.least, F.concat(state["found"], F.array(one))).otherwise(state["found"]).alias("found"))

    return F.when(text.rlike(rule.pattern), F.aggregate(sizes, start, add)["found"]).otherwise(F.array().cast(FINDING))


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All findings in a text, by start and then in the order of the rules."""
    return F.array_sort(F.concat(*[_spans(text, place, rule) for place, rule in enumerate(rules)]))


def rule_version(rules: tuple[Rule, ...]) -> str:
    """A name that changes with any rule."""
    return uuid.uuid5(uuid.NAMESPACE_OID, repr(rules)).hex


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Content, rule version and findings scanned so far."""
    return spark.read.schema(f"blob string, version string, found {FINDING}").option("recursiveFileLookup", True).parquet(ledger)


def scan_versions(files: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger lacks and return ``doc_id``, ``blob`` and ``found`` for every row of ``files``.

    ``ledger`` is a folder on shared storage that is made on the first scan; each scan
    adds one folder to it, so a failed scan leaves no partial findings behind. A null
    text counts as empty. Rows with a null or repeated id are all returned; an empty
    table gives no rows; other columns are not read.
    """
    spark = files.sparkSession
    version = rule_version(rules)
    empty = spark.range(0).select(F.lit("").alias("blob"), F.lit("").alias("version"), F.array().cast(FINDING).alias("found"))
    empty.write.mode("ignore").parquet(os.path.join(ledger, "created"))
    rows = files.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("blob", F.sha2("text", 256))
    known = read_ledger(spark, ledger).where(F.col("version") == version)
    unseen = rows.groupBy("blob").agg(F.first("text").alias("text")).join(known, "blob", "left_anti")
    (unseen.select("blob", F.lit(version).alias("version"), find_secrets(F.col("text"), rules).alias("found"))
     .write.parquet(os.path.join(ledger, f"scan-{uuid.uuid4().hex}")))
    hits = read_ledger(spark, ledger).where((F.col("version") == version) & (F.size("found") > 0)).dropDuplicates(["blob"])
    return (rows.select("doc_id", "blob").join(materialize(hits.select("blob", "found"), "secret-hits"), "blob", "left")
            .select("doc_id", "blob", F.coalesce("found", F.array().cast(FINDING)).alias("found")))


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, counted and listed; the ledger of this scan is new."""
    found = scan_versions(read_table(spark, tables_dir, "documents"), fresh_dir(spark, "secret-ledger"))
    of = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda x: x["kind"] != "key_block")
    return found.select("doc_id", of("assign"), of("access"), of("hex"), of("key_block"),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
