import pytest

from roadlens.operators.links import stored_link_pairs
from roadlens.plans.link_reports import link_join
from roadlens.schemas import INCIDENT_COLUMNS
from roadlens.session import read_table
from roadlens.sources.link_tables import incidents_by_link, link_lookup, store_by_link
from tests.compare import rows_of_spark
from tests.test_plans import plan


def test_lookup_reads_one_bucket_of_the_stored_table(spark, sf_mid):
    store = read_table(spark, sf_mid, "incident_store").select(*INCIDENT_COLUMNS)
    for link in (72816, store.where("veglenkesekvensid <> 72816").first()["veglenkesekvensid"], -1):
        found = link_lookup(spark, sf_mid, link)
        assert rows_of_spark(found) == rows_of_spark(store.where(f"veglenkesekvensid = {link}"))
        # Spark leaves out the other buckets in either case, but only names them when it reads bucket by bucket.
        spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", False)
        assert "SelectedBucketsCount: 1 out of 32" in plan(link_lookup(spark, sf_mid, link))
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert incidents_by_link(spark, sf_mid).inputFiles() == incidents_by_link(spark, sf_mid).inputFiles()  # written once


@pytest.mark.parametrize("most", [100_000, 0])
def test_stored_tables_are_joined_without_a_shuffle(spark, sf_mid, tmp_path, most):
    name = f"limits_{tmp_path.name}"
    limits = store_by_link(read_table(spark, sf_mid, "speed_limit_snapshot"), name, str(tmp_path / "limits"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables that are too large to be sent around
    try:
        pairs = stored_link_pairs(limits, incidents_by_link(spark, sf_mid), max_broadcast=most)
        assert most == 0 or "Exchange hashpartitioning" not in plan(pairs)
        assert rows_of_spark(pairs) == rows_of_spark(link_join(spark, sf_mid))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
