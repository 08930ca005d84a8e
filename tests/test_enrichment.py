import os

import pyarrow.parquet as pq
import pytest

from roadlens.plans.enrichment import enriched_incidents
from roadlens.schemas import CATEGORY_LABELS
from tests import brute_pages as B


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_every_incident_has_the_last_modified_object_at_its_position(spark, request, which):
    d = request.getfixturevalue(which)
    by_link = {}
    for _, o in B.served_objects(B.load_pages(d), 1):
        flat = B.flat(o)
        roads = B.get(o, "lokasjon", "vegsystemreferanser") or [None]
        number = B.small(B.get(roads[0], "vegsystem", "nummer"))
        row = (flat[0], CATEGORY_LABELS.get(flat[1], flat[1]), number, flat[2], flat[3], flat[8])
        for p in B.get(o, "lokasjon", "stedfestinger") or []:
            link, *ends = B.big(B.get(p, "veglenkesekvensid")), B.get(p, "startposisjon"), B.get(p, "sluttposisjon")
            if None not in (flat[0], link, *ends):
                key = (flat[6] is None, -flat[6].timestamp() if flat[6] else 0, *[(v is not None, v) for v in row])
                by_link.setdefault(link, set()).add((key, row, *map(float, ends)))
    want = []
    for r in pq.read_table(os.path.join(d, "incident_store.parquet")).to_pylist():
        at = r["relativ_posisjon"]
        over = [(key, row) for key, row, start, end in by_link.get(r["veglenkesekvensid"], ()) if at is not None and start <= at <= end]
        flag = {"ja": True, "nei": False}.get((r["vegvedlikehold"] or "").strip(" \t\n\r\f\v").lower())
        want.append((r["id"], r["year"], r["veglenkesekvensid"], at, flag, *(min(over)[1] if over else (None,) * 6)))
    found = enriched_incidents(spark, d)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert any(row[5] for row in want) and any(row[7] for row in want)
    assert {part.split("=")[0] for part in os.listdir(os.path.dirname(found.inputFiles()[0]).removeprefix("file:") + "/..") if "=" in part} == {"year"}
