import json

import pytest

from roadlens.plans import page_reports as pr
from tests import brute_pages as B
from tests.compare import _norm

COLS = ["nvdb_id", "vegkategori", "fylke", "kommune", "veglenkesekvensid",
        "startdato", "sist_modifisert", "geometri_wkt", "fartsgrense"]


@pytest.fixture(scope="module", params=["sf_mid", "odd_dir"])
def case(request):
    d = request.getfixturevalue(request.param)
    return d, B.load_pages(d)


def norm_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def test_explode_pages(spark, case):
    d, pages = case
    got = pr.explode_pages(spark, d).collect()
    want = B.all_objects(pages)
    assert len(got) == len(want)
    want_keys = {(r["fetch_id"], i): o for r, i, o in want}
    for row in got:
        obj = want_keys[(row["fetch_id"], row["position"])]
        assert json.loads(row["object"]) == obj
        assert row["object_id"] == B.as_text(obj.get("id"))


def test_flatten_road_objects(spark, case):
    d, pages = case
    got = pr.flatten_road_objects(spark, d).select("fetch_id", "position", *COLS).collect()
    want = [(r["fetch_id"], i, *B.flat(o)) for r, i, o in B.all_objects(pages)]
    assert norm_rows(got) == norm_rows(want)


def test_page_chain_check(spark, case):
    d, pages = case
    got = {(r["run_id"], r["chain"]): r for r in pr.page_chain_check(spark, d).collect()}
    chains = B.served(pages)
    by_chain = {}
    for r in pages:
        by_chain.setdefault((r["run_id"], r["chain"]), []).append(r)
    assert set(got) == set(by_chain)
    for key, rows in by_chain.items():
        g = got[key]
        assert g["attempts"] == len(rows)
        assert g["failed"] == sum(1 for r in rows if B.parse_body(r) is None)
        positions = chains.get(key, {})
        if positions:
            end = B.chain_end(positions, B.no_objects)
            assert g["pages"] == end
            served_in = [positions[k] for k in range(1, end + 1) if k in positions]
            assert g["objects"] == sum(len(p["objekter"]) for _, p in served_in)
            complete = all(k in positions for k in range(1, end + 1)) and len(positions[end][1]["objekter"]) == 0
            assert g["complete"] == complete
            ok = all(k - 1 in positions and positions[k][0]["url"] == B.get(positions[k - 1][1], "metadata", "neste", "href")
                     for k in range(2, end + 1) if k in positions)
            assert g["cursor_ok"] == ok
        else:
            assert g["pages"] == 0 and not g["complete"]


def test_quarantine_bad_pages(spark, case):
    d, pages = case
    got = {r["fetch_id"]: r for r in pr.quarantine_bad_pages(spark, d).collect()}
    bad = [r for r in pages if B.parse_body(r) is None]
    assert set(got) == {r["fetch_id"] for r in bad}
    goods = [r for r, _ in B.good_pages(pages)]
    for r in bad:
        g = got[r["fetch_id"]]
        reason = "no_response" if r["http_status"] is None else ("http_error" if r["http_status"] != 200 else "unparseable")
        assert g["reason"] == reason
        retried = any((x["run_id"], x["chain"], x["page_no"]) == (r["run_id"], r["chain"], r["page_no"])
                      and x["fetched_at"] > r["fetched_at"] for x in goods)
        assert g["retried"] == retried


def test_latest_object_versions(spark, case):
    d, pages = case
    got = pr.latest_object_versions(spark, d).select(*COLS).collect()
    best = {}
    for r, _, o in B.all_objects(pages):
        row = B.flat(o)
        if row[0] is None:
            continue
        sm = row[6]
        key = (sm is not None, sm or 0, r["run_id"], r["fetched_at"])
        cur = best.get(row[0])
        if cur is None or key > cur[0] or (key == cur[0] and repr(_rowkey(row)) < repr(_rowkey(cur[1]))):
            best[row[0]] = (key, row)
    assert norm_rows(got) == norm_rows([v[1] for v in best.values()])


def _rowkey(row):
    return tuple((v is not None, v) for v in row)


def test_objects_in_counties(spark, case):
    d, pages = case
    got = pr.objects_in_counties(spark, d, run_id=1, counties=(11,)).collect()
    want = set()
    for _, o in B.served_objects(pages, 1):
        fylker = B.get(o, "lokasjon", "fylker")
        if isinstance(fylker, list) and any(B.small(x) == 11 for x in fylker):
            want.add(B.flat(o))
    assert norm_rows(got) == norm_rows(want)


def test_object_property_values(spark, case):
    d, pages = case
    got = pr.object_property_values(spark, d, run_id=1, name="vedtaksnummer").collect()
    want = set()
    for _, o in B.served_objects(pages, 1):
        oid = B.big(o.get("id"))
        if oid is None:
            continue
        e = B.speed_entry(o, "vedtaksnummer")
        if e is not None:
            want.add((oid, B.as_text(e.get("verdi"))))
    assert norm_rows(got) == norm_rows(want)


def test_object_property_catalog(spark, case):
    d, pages = case
    got = {r["navn"]: (r["objects"], r["entries"], r["null_values"]) for r in pr.object_property_catalog(spark, d).collect()}
    want = {}
    for _, _, o in B.all_objects(pages):
        names = {}
        for e in o.get("egenskaper") or []:
            n = B.as_text(e.get("navn")) if isinstance(e, dict) else None
            names.setdefault(n, [0, 0])
            names[n][0] += 1
            names[n][1] += 1 if (not isinstance(e, dict) or e.get("verdi") is None) else 0
        for n, (entries, nulls) in names.items():
            w = want.setdefault(n, [0, 0, 0])
            w[0] += 1
            w[1] += entries
            w[2] += nulls
    assert got == {k: tuple(v) for k, v in want.items()}


def test_parse_quality_report_consistent(spark, case):
    d, pages = case
    rows = {r["column_name"]: r for r in pr.parse_quality_report(spark, d).collect()}
    objs = [o for _, _, o in B.all_objects(pages)]
    assert list(rows) and set(rows) == set(COLS)
    flats = [B.flat(o) for o in objs]
    for i, c in enumerate(COLS):
        assert rows[c]["parsed"] == sum(1 for f in flats if f[i] is not None)
        assert rows[c]["failed"] == rows[c]["present"] - rows[c]["parsed"]
    assert rows["nvdb_id"]["present"] == sum(1 for o in objs if o.get("id") is not None)


def test_run_summary(spark, case):
    d, pages = case
    got = {r["run_id"]: r for r in pr.run_summary(spark, d).collect()}
    for run in got:
        ids = {B.flat(o)[0] for _, o in B.served_objects(pages, run, B.no_objects)} - {None}
        assert got[run]["distinct_ids"] == len(ids)
        rows = [r for r in pages if r["run_id"] == run]
        assert got[run]["attempts"] == len(rows)
        assert got[run]["chains"] == len({r["chain"] for r in rows})


def test_positional_link_join(spark, case):
    import os

    import pyarrow.parquet as pq
    d, pages = case
    placements = set()
    for _, o in B.served_objects(pages, 1):
        oid = B.big(o.get("id"))
        speed = B.flat(o)[8]
        for p in B.get(o, "lokasjon", "stedfestinger") or []:
            if not isinstance(p, dict):
                continue
            link = B.big(p.get("veglenkesekvensid"))
            start, end = (B.as_text(p.get(k)) for k in ("startposisjon", "sluttposisjon"))
            try:
                start, end = float(start), float(end)
            except (TypeError, ValueError):
                continue
            if None not in (oid, link):
                placements.add((oid, link, start, end, speed))
    by_link = {}
    for pl in placements:
        by_link.setdefault(pl[1], []).append(pl)
    want = []
    for r in pq.read_table(os.path.join(d, "incident_store.parquet")).to_pylist():
        pos, link = r["relativ_posisjon"], r["veglenkesekvensid"]
        if pos is None or link is None:
            continue
        for oid, _, start, end, speed in by_link.get(link, []):
            if start <= pos <= end:
                want.append((r["id"], r["year"], link, pos, oid, start, end, speed))
    got = pr.positional_link_join(spark, d).collect()
    assert norm_rows(got) == norm_rows(want)


def test_distinct_responses_with_and_without_copies(spark):
    from roadlens.operators.pages import distinct_responses
    schema = "fetch_id bigint, run_id int, body string"
    # Landed rows made up for the test.
    clean = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], schema)
    assert sorted(map(tuple, distinct_responses(clean).collect())) == [(1, 1, "a"), (2, 1, "b")]
    copied = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (2, 1, "b"), (3, 1, "c"), (3, 1, "c"), (3, 1, "c")], schema)
    assert sorted(map(tuple, distinct_responses(copied).collect())) == [(1, 1, "a"), (2, 1, "b"), (3, 1, "c")]


def test_bodies_are_parsed_after_they_are_dealt_out(spark, sf_mid):
    from roadlens.operators import pages as P
    from roadlens.session import read_table
    pages = read_table(spark, sf_mid, "road_pages")
    for parsed in (P.parsed_objects(pages), P.object_texts(pages), P.response_index(pages)):
        plan = parsed._jdf.queryExecution().optimizedPlan().toString()
        before, dealt, after = plan.partition("RepartitionByExpression")
        assert dealt and "from_json" in before and "from_json" not in after
