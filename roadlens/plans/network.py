"""Road-network structure derived from object placements, and a model of the maintenance flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import decode_category, parse_whole_number
from roadlens.operators import pages as P
from roadlens.operators.components import connected_components
from roadlens.operators.links import link_pairs
from roadlens.schemas import WHITE_SPACE
from roadlens.session import materialize, read_table

LINK = "veglenkesekvensid"


def link_corridors(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """Corridors: road links connected through objects placed on several links.

    Each object's links are joined to the object's smallest link (a star), which
    keeps the components while emitting one edge per placement instead of one per
    pair of placements.
    """
    objects = P.served_objects(read_table(spark, tables_dir, "road_pages"), run_id)
    links = F.transform("obj.lokasjon.stedfestinger", lambda p: parse_whole_number(p["veglenkesekvensid"], "bigint"))
    placed = objects.select(F.filter(links, lambda link: link.isNotNull()).alias("links"))
    edges = materialize(placed.select(F.explode("links").alias("src"), F.array_min("links").alias("dst")).distinct(), "link-placements")
    labels = connected_components(edges.select(F.col("src").alias("node")), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("links"))
    # Sizes grow with the road network, so they are not sent to every executor.
    return labels.join(sizes.hint("merge"), "component").select(
        F.col("node").alias(LINK), F.col("component").alias("corridor"), F.col("links").cast("bigint").alias("links"))


def maintenance_training_rows(speed_limits: DataFrame, incidents: DataFrame) -> DataFrame:
    """Pairs with a definite flag ('ja' or 'nei', trimmed, any case) and model features."""
    pairs = link_pairs(speed_limits, incidents)
    flag = F.lower(F.btrim(F.col("vegvedlikehold"), F.lit(WHITE_SPACE)))
    return pairs.where(flag.isin("ja", "nei")).select(
        F.coalesce(decode_category(F.col("vegkategori")), F.lit("unknown")).alias("category"),
        F.coalesce(F.col("fartsgrense").cast("double"), F.lit(-1.0)).alias("speed"),
        F.coalesce(F.col("relativ_posisjon"), F.lit(-1.0)).alias("position"),
        F.col("year").cast("double").alias("year"),
        (flag == "ja").cast("double").alias("label"),
        F.xxhash64(LINK, "relativ_posisjon", "year").alias("incident"),
    )


def maintenance_flag_model(spark: SparkSession, tables_dir: str, test_share: float = 0.2,
                           seed: int = 7) -> DataFrame:
    """Fit a logistic regression of the maintenance flag and report held-out quality.

    Features: the link's category label (one-hot), speed limit, position along the
    link and year. Pairs of one incident are all in the same split. Returns one row per
    split with rows, positive share, accuracy, area under ROC and the majority-class accuracy.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    rows = maintenance_training_rows(read_table(spark, tables_dir, "speed_limit_snapshot"),
                                     read_table(spark, tables_dir, "incident_store"))
    held_out = F.pmod(F.xxhash64("incident", F.lit(seed)), F.lit(10_000)) < test_share * 10_000
    train, test = rows.where(~held_out), rows.where(held_out)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="category_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="category_ix", outputCol="category_vec"),
        VectorAssembler(inputCols=["category_vec", "speed", "position", "year"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50),
    ])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label")
    out = []
    for name, part in (("train", train), ("test", test)):
        scored = model.transform(part)
        stats = scored.agg(F.count(F.lit(1)).alias("rows"), F.avg("label").alias("positive_share"),
                           F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")).first()
        share = stats["positive_share"] or 0.0
        out.append((name, int(stats["rows"]), float(share), float(stats["accuracy"] or 0.0),
                    float(auc.evaluate(scored)) if stats["rows"] else None, float(max(share, 1 - share))))
    return spark.createDataFrame(out, "split string, rows bigint, positive_share double, accuracy double, "
                                      "area_under_roc double, majority_accuracy double")
