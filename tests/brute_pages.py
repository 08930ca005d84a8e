"""Straightforward Python versions of the page rules, used as test oracles."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

UTC = dt.timezone.utc


def load_pages(tables_dir: str) -> list[dict]:
    rows = pq.read_table(os.path.join(tables_dir, "road_pages.parquet")).to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["fetch_id"] in seen:
            continue
        seen.add(r["fetch_id"])
        r["fetched_at"] = r["fetched_at"].astimezone(UTC).replace(tzinfo=None) if r["fetched_at"] else None
        out.append(r)
    return out


def parse_body(r: dict):
    if r["http_status"] != 200 or r["body"] is None:
        return None
    try:
        page = json.loads(r["body"])
    except ValueError:
        return None
    if not isinstance(page, dict) or not isinstance(page.get("objekter"), list):
        return None
    return page


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def whole(v, lo, hi):
    t = as_text(v)
    if t is None:
        return None
    try:
        d = Decimal(t.strip())
    except InvalidOperation:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    i = int(d)
    return i if lo <= i <= hi else None


def big(v):
    return whole(v, -(2**63), 2**63 - 1)


def small(v):
    return whole(v, -(2**31), 2**31 - 1)


def ts(v):
    t = as_text(v)
    if t is None:
        return None
    t = t.strip()
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
        t += "T00:00:00Z"
    elif not re.search(r"(Z|z|[+-]\d{2}(:?\d{2})?)$", t):
        t += "Z"
    try:
        x = dt.datetime.fromisoformat(t.replace("z", "Z"))
    except ValueError:
        return None
    return x.astimezone(UTC).replace(tzinfo=None)


def get(d, *path):
    for p in path:
        if isinstance(p, int):
            if not isinstance(d, list) or len(d) <= p:
                return None
            d = d[p]
        else:
            if not isinstance(d, dict):
                return None
            d = d.get(p)
    return d


def speed_entry(obj, name="fartsgrense"):
    props = get(obj, "egenskaper")
    if not isinstance(props, list):
        return None
    for e in props:
        if isinstance(e, dict) and isinstance(e.get("navn"), str) and e["navn"].lower() == name.lower():
            return e
        if isinstance(e, dict) and e.get("navn") is not None and not isinstance(e.get("navn"), str):
            if as_text(e["navn"]).lower() == name.lower():
                return e
    return None


def flat(obj) -> tuple:
    e = speed_entry(obj)
    return (
        big(get(obj, "id")),
        as_text(get(obj, "lokasjon", "vegsystemreferanser", 0, "vegsystem", "vegkategori")),
        small(get(obj, "lokasjon", "fylker", 0)),
        small(get(obj, "lokasjon", "kommuner", 0)),
        big(get(obj, "lokasjon", "stedfestinger", 0, "veglenkesekvensid")),
        ts(get(obj, "metadata", "startdato")),
        ts(get(obj, "metadata", "sist_modifisert")),
        as_text(get(obj, "geometri", "wkt")),
        small(e.get("verdi")) if e else None,
    )


def good_pages(pages):
    out = []
    for r in pages:
        p = parse_body(r)
        if p is not None:
            out.append((r, p))
    return out


def served(pages, run_id=None):
    """{(run, chain): {page_no: (row, page)}} of latest good responses."""
    best = {}
    for r, p in good_pages(pages):
        if run_id is not None and r["run_id"] != run_id:
            continue
        k = (r["run_id"], r["chain"], r["page_no"])
        if k not in best or (r["fetched_at"], r["fetch_id"]) > (best[k][0]["fetched_at"], best[k][0]["fetch_id"]):
            best[k] = (r, p)
    chains = {}
    for (run, chain, no), v in best.items():
        chains.setdefault((run, chain), {})[no] = v
    return chains


def no_objects(page):
    return not page["objekter"]


def is_last(page):
    return not page["objekter"] or not get(page, "metadata", "neste", "href")


def chain_end(positions, ends=is_last):
    """The first served page that ends a fetch, or the highest one."""
    last = [no for no, (_, page) in positions.items() if no >= 1 and ends(page)]
    return min(last) if last else max(positions)


def complete(positions):
    end = chain_end(positions)
    return all(no in positions for no in range(1, end + 1)) and is_last(positions[end][1])


def served_objects(pages, run_id=None, ends=is_last):
    out = []
    for key, positions in served(pages, run_id).items():
        end = chain_end(positions, ends)
        for no, (r, p) in positions.items():
            if 1 <= no <= end:
                out.extend((r, obj) for obj in p["objekter"])
    return out


def all_objects(pages):
    return [(r, i, obj) for r, p in good_pages(pages) for i, obj in enumerate(p["objekter"])]
