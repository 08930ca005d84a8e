import datetime as dt

import pytest

from roadlens.plans.past_reports import counts_as_of, incident_report_as_of
from roadlens.plans.page_reports import object_version_history
from roadlens.schemas import CATEGORY_LABELS
from roadlens.session import read_table


def test_reports_as_of(spark):
    # Versions and incidents made up for the test.
    day = lambda year, month=1: dt.datetime(year, month, 1)
    versions = spark.createDataFrame([(7, "E", day(2020), day(2024)), (7, "S", day(2024), None), (7, None, day(2020), None), (8, "X", day(2023, 2), None), (None, "E", day(2020), None)],
                                     "veglenkesekvensid long, vegkategori string, valid_from timestamp, valid_to timestamp")
    incidents = spark.createDataFrame([(7, 2022, day(2023)), (7, 2022, day(2023, 2)), (8, 2023, day(2022)), (8, 2023, day(2025)), (None, 2023, day(2022))],
                                      "veglenkesekvensid long, year int, created_at timestamp")
    times = ["2024-01-01T00:00:00Z", "2023-01-01T01:00:00+01:00", "2022-12-31T23:59:59Z", "2024-01-01T00:00:00Z"]
    found = {(r["as_of"], r["year"], r["vegkategori"]): r["incidents"] for r in counts_as_of(versions, incidents, times).collect()}
    assert found == {(day(2023), 2022, "Europaveg"): 1, (day(2024), 2022, "Skogsveg"): 2, (day(2024), 2023, "X"): 1}
    assert counts_as_of(versions.limit(0), incidents, times).isEmpty()


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_reports_match_counting_pairs(spark, request, which):
    d = request.getfixturevalue(which)
    versions = [(r["veglenkesekvensid"], r["vegkategori"], r["valid_from"], r["valid_to"]) for r in object_version_history(spark, d).collect()]
    by_link = {}
    for row in read_table(spark, d, "incident_store").select("veglenkesekvensid", "year", "created_at").collect():
        by_link.setdefault(row[0], []).append(row)
    want = {}
    for year in range(2023, 2028):
        t = dt.datetime(year, 1, 1)
        for link, code, start, end in versions:
            if link is not None and code is not None and start <= t and (end is None or end > t):
                for row in by_link.get(link, []):
                    if row[2] <= t:
                        key = (t, row[1], CATEGORY_LABELS.get(code, code))
                        want[key] = want.get(key, 0) + 1
    assert {tuple(r)[:3]: r["incidents"] for r in incident_report_as_of(spark, d).collect()} == want != {}
