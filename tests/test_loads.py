import datetime as dt
import json
import os
import uuid
import zlib

import pyarrow.parquet as pq
import pytest

from roadlens.plans import network
from roadlens.session import read_table
from tests import brute_pages as BP
from tests.compare import _norm


def _norm_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def test_link_corridors_union_find(spark, sf_mid):
    pages = BP.load_pages(sf_mid)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, o in BP.served_objects(pages, 1):
        links = [BP.big(p.get("veglenkesekvensid")) for p in (BP.get(o, "lokasjon", "stedfestinger") or [])
                 if isinstance(p, dict)]
        links = [x for x in links if x is not None]
        for x in links:
            parent.setdefault(x, x)
        for x in links[1:]:
            a, b = find(links[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {x: find(x) for x in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    want = {(x, c, sizes[c]) for x, c in comp.items()}
    got = {(r["veglenkesekvensid"], r["corridor"], r["links"]) for r in network.link_corridors(spark, sf_mid).collect()}
    assert got == want


def _page(run_id, page_no, ids, more, chain="all", speed=80, status=200):
    # A response made up for the test, in the shape of the object API.
    objects = [{"id": i, "egenskaper": [{"navn": "Fartsgrense", "verdi": speed}]} for i in ids]
    body = json.dumps({"objekter": objects, "metadata": {"neste": {"href": f"u{page_no + 1}"} if more else {}}})
    return (zlib.crc32(f"{run_id}{chain}{page_no}{status}".encode()), run_id, chain, page_no, f"u{page_no}",
            dt.datetime(2026, 1, 1, page_no), status, body if status == 200 else None)


def _pages(spark, *rows):
    return spark.createDataFrame(rows, "fetch_id long, run_id int, chain string, page_no int, url string, fetched_at timestamp, http_status int, body string")
