"""The physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import uuid
from roadlens.plans import link_reports as lr
from roadlens.plans import page_reports as pr
from roadlens.plans import table_reports as tr
from roadlens.session import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_report_plans(spark, sf_mid):
    for df in (lr.incident_counts(spark, sf_mid), lr.link_join(spark, sf_mid), pr.flatten_road_objects(spark, sf_mid),
               tr.dedupe_incidents(spark, sf_mid), lr.maintenance_share(spark, sf_mid)):
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_pair_counts_aggregate_before_joining(spark, sf_mid):
    text = plan(lr.incident_counts(spark, sf_mid))
    assert text.count("partial_count(1)") >= 2


def test_scans_read_only_needed_columns(spark, sf_mid):
    text = formatted(lr.incident_counts(spark, sf_mid))
    assert "ReadSchema: struct<veglenkesekvensid:bigint,year:int>" in text
    assert "PushedFilters: [IsNotNull(year), IsNotNull(veglenkesekvensid)]" in text
    assert "rand_float" not in text and "geometri_wkt" not in text


def test_rank_within_county_limits_before_shuffle(spark, sf_mid):
    text = plan(lr.rank_links_within_county(spark, sf_mid))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_top_links_uses_take_ordered(spark, sf_mid):
    assert "TakeOrderedAndProject" in plan(lr.top_links_by_incidents(spark, sf_mid))
