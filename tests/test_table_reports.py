import math

import pytest

from roadlens.plans import table_reports as tr
from tests.compare import assert_same, duck

CASES = [
    (tr.decode_categories, tr.DECODE_CATEGORIES_SQL),
    (tr.speed_limit_distribution, tr.SPEED_LIMIT_DISTRIBUTION_SQL),
    (tr.county_coverage, tr.COUNTY_COVERAGE_SQL),
    (tr.snapshot_key_violations, tr.SNAPSHOT_KEY_VIOLATIONS_SQL),
    (tr.table_row_counts, tr.TABLE_ROW_COUNTS_SQL),
    (tr.duplicate_incident_loads, tr.DUPLICATE_INCIDENT_LOADS_SQL),
    (tr.dedupe_incidents, tr.DEDUPE_INCIDENTS_SQL),
    (tr.late_incidents, tr.LATE_INCIDENTS_SQL),
    (tr.load_volume_by_month, tr.LOAD_VOLUME_BY_MONTH_SQL),
    (tr.position_histogram, tr.POSITION_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(query(spark, tables_dir), tables_dir, sql)


def test_table_check_sample_rows_come_from_table(spark, sf_mid):
    rows = tr.table_check(spark, sf_mid).collect()
    n = duck(sf_mid, "SELECT COUNT(*) AS n FROM speed_limit_snapshot").n[0]
    assert len(rows) == min(5, n)
    assert all(r["row_count"] == n for r in rows)
    ids = set(duck(sf_mid, "SELECT nvdb_id FROM speed_limit_snapshot").nvdb_id)
    assert all(r["nvdb_id"] in ids for r in rows)


def test_table_check_empty_table(spark, tmp_path):
    empty = spark.read.parquet(f"{tmp_path}/none") if False else None
    src = tmp_path / "speed_limit_snapshot.parquet"
    spark.createDataFrame([], "nvdb_id bigint, vegkategori string, fylke int, kommune int, "
                              "veglenkesekvensid bigint, startdato timestamp, sist_modifisert timestamp, "
                              "geometri_wkt string, fartsgrense int").write.parquet(str(src))
    rows = tr.table_check(spark, str(tmp_path)).collect()
    assert len(rows) == 1 and rows[0]["row_count"] == 0 and rows[0]["nvdb_id"] is None


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_approx_distinct_links_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    exact = duck(d, "SELECT year, COUNT(DISTINCT veglenkesekvensid) AS n FROM incident_store GROUP BY 1")
    got = {r["year"]: r["distinct_links"] for r in tr.approx_distinct_links(spark, d).collect()}
    assert set(got) == set(exact.year)
    for rec in exact.itertuples():
        assert abs(got[rec.year] - rec.n) <= 0.05 * rec.n


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_approx_quantiles_rank_rule(spark, request, which):
    d = request.getfixturevalue(which)
    pos = duck(d, "SELECT year, relativ_posisjon AS p FROM incident_store WHERE relativ_posisjon IS NOT NULL")
    for r in tr.approx_position_quantiles(spark, d).collect():
        values = pos[pos.year == r["year"]].p
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = r[col]
            assert (values == v).any()
            share = (values <= v).mean()
            assert q - 0.01 <= share <= q + 0.01


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_approx_top_links_heavy_hitters(spark, request, which):
    d = request.getfixturevalue(which)
    exact = duck(d, "SELECT veglenkesekvensid AS l, COUNT(*) AS c FROM incident_store "
                    "WHERE veglenkesekvensid IS NOT NULL GROUP BY 1")
    n = exact.c.sum()
    got = {r["veglenkesekvensid"]: r["est_incidents"] for r in tr.approx_top_links(spark, d).collect()}
    counts = dict(zip(exact.l, exact.c))
    for link, c in counts.items():
        if c >= 0.01 * n:
            assert link in got
    for link, est in got.items():
        assert counts[link] >= 0.005 * n
        assert abs(est - counts[link]) <= 0.001 * n


def test_sample_size_per_year_and_repeatable(spark, sf_mid):
    f = 0.01
    s1 = tr.sample_incidents_by_year(spark, sf_mid, fraction=f)
    per_year = {r["year"]: r["count"] for r in s1.groupBy("year").count().collect()}
    totals = duck(sf_mid, "SELECT year, COUNT(*) AS n FROM incident_store GROUP BY 1")
    for rec in totals.itertuples():
        expected = rec.n * f
        assert abs(per_year.get(rec.year, 0) - expected) <= 4 * math.sqrt(rec.n * f * (1 - f)) + 1
    s2 = tr.sample_incidents_by_year(spark, sf_mid, fraction=f)
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))
