import pytest

from roadlens.plans import link_reports as lr
from tests.compare import assert_same, duck

CASES = [
    (lr.link_join, lr.LINK_JOIN_SQL),
    (lr.incident_counts, lr.INCIDENT_COUNTS_SQL),
    (lr.county_year_counts, lr.COUNTY_YEAR_COUNTS_SQL),
    (lr.municipality_incident_counts, lr.MUNICIPALITY_INCIDENT_COUNTS_SQL),
    (lr.speed_limit_incident_counts, lr.SPEED_LIMIT_INCIDENT_COUNTS_SQL),
    (lr.maintenance_share, lr.MAINTENANCE_SHARE_SQL),
    (lr.top_links_by_incidents, lr.TOP_LINKS_BY_INCIDENTS_SQL),
    (lr.unmatched_incidents, lr.UNMATCHED_INCIDENTS_SQL),
    (lr.objects_without_incidents, lr.OBJECTS_WITHOUT_INCIDENTS_SQL),
    (lr.link_fanout, lr.LINK_FANOUT_SQL),
    (lr.category_year_trend, lr.CATEGORY_YEAR_TREND_SQL),
    (lr.rank_links_within_county, lr.RANK_LINKS_WITHIN_COUNTY_SQL),
    (lr.incident_report_rollup, lr.INCIDENT_REPORT_ROLLUP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(query(spark, tables_dir), tables_dir, sql)


def test_incident_report_pivot_matches_long_counts(spark, sf_mid):
    wide = lr.incident_report(spark, sf_mid).collect()
    long = duck(sf_mid, lr.INCIDENT_COUNTS_SQL)
    cells = {(r["year"], c): r[c] for r in wide for c in r.asDict() if c != "year"}
    for rec in long.itertuples():
        assert cells[(rec.year, rec.vegkategori)] == rec.incidents
    assert sum(cells.values()) == long.incidents.sum()
    years = [r["year"] for r in wide]
    assert years == sorted(years)


def test_incident_report_fixed_labels(spark, sf_mid):
    fixed = ["Europaveg", "Fylkesveg", "Kommunal veg", "Privat veg", "Riksveg", "Skogsveg", "Nowhere"]
    df = lr.incident_report(spark, sf_mid, labels=fixed)
    assert df.columns == ["year"] + fixed
    assert all(r["Nowhere"] == 0 for r in df.collect())
