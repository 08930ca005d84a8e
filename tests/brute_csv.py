"""Plain-Python versions of the incident CSV rules, used as test oracles."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
import uuid
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

KNOWN = ["id", "veglenkesekvensid", "relativ_posisjon", "vegvedlikehold", "rand_float", "year"]
NULLS = {"", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A"}
UTC = dt.timezone.utc


def load_files(tables_dir):
    rows = pq.read_table(os.path.join(tables_dir, "incident_csv.parquet")).to_pylist()
    files = {}
    for r in rows:
        f = files.setdefault(r["file_name"], {"landed_at": r["landed_at"], "lines": {}})
        f["lines"].setdefault(r["line_no"], r["line"])
        f["landed_at"] = min(f["landed_at"], r["landed_at"])
    return files


def whole(t, lo, hi):
    try:
        d = Decimal(t.strip())
    except InvalidOperation:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    i = int(d)
    return i if lo <= i <= hi else None


def dbl(t):
    t = t.strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    return float(t)


def uid(t):
    try:
        return str(uuid.UUID(t.strip()))
    except ValueError:
        return None


CONVERT = {"id": uid, "veglenkesekvensid": lambda t: whole(t, -(2**63), 2**63 - 1), "relativ_posisjon": dbl,
           "vegvedlikehold": lambda t: t, "rand_float": dbl, "year": lambda t: whole(t, -(2**31), 2**31 - 1)}


def parse_file(f):
    """(header, [(line_no, values dict or None, bad_columns)])"""
    items = []
    for no in sorted(f["lines"]):
        text = f["lines"][no]
        if text.endswith("\r"):
            text = text[:-1]
        if no == 1 and text.startswith("\ufeff"):
            text = text[1:]
        if text == "":
            continue
        items.append((no, text))
    if not items:
        return None, []
    header = next(csv.reader([items[0][1]]))
    out = []
    for no, text in items[1:]:
        fields = next(csv.reader([text]))
        if len(fields) != len(header):
            out.append((no, None, ["field_count"]))
            continue
        vals, bad = {}, []
        for c in KNOWN:
            if c not in header:
                vals[c] = None
                continue
            i = header.index(c)
            raw = fields[i]
            if raw in NULLS:
                vals[c] = None
                continue
            v = CONVERT[c](raw)
            vals[c] = v
            if v is None:
                bad.append((i, c))
        out.append((no, vals, [c for _, c in sorted(bad)]))
    return header, out


def assess(tables_dir, years=(2022, 2023, 2024, 2025, 2026)):
    files = load_files(tables_dir)
    store = {(str(r["id"]).lower(), r["year"]) for r in
             pq.read_table(os.path.join(tables_dir, "incident_store.parquet"), columns=["id", "year"]).to_pylist()}
    order = sorted(files, key=lambda n: (files[n]["landed_at"], n))
    accepted_keys = set()
    verdicts, violations = {}, []
    for name in order:
        header, rows = parse_file(files[name])
        header = header or []
        reasons = set()
        if "year" not in header:
            reasons.add("missing_year")
        if any(h not in KNOWN for h in header) or len(set(header)) != len(header):
            reasons.add("unknown_column")
        counts = {}
        for _, vals, _ in rows:
            if vals and vals["id"] is not None and vals["year"] is not None:
                k = (vals["id"], vals["year"])
                counts[k] = counts.get(k, 0) + 1
        file_keys = set()
        for no, vals, bad in rows:
            if vals is None:
                reasons.add("field_count")
                violations.append((name, no, "field_count", None))
            else:
                for c in bad:
                    reasons.add("bad_value")
                    violations.append((name, no, "bad_value", c))
            year = vals["year"] if vals else None
            if "year" in header and (year is None or year not in years):
                reasons.add("year_out_of_range")
                violations.append((name, no, "year_out_of_range", "year"))
            if vals and vals["id"] is not None and year is not None:
                k = (vals["id"], year)
                file_keys.add(k)
                if counts[k] > 1 or k in store or k in accepted_keys:
                    reasons.add("duplicate_key")
                    if "id" in header:
                        violations.append((name, no, "duplicate_key", "id"))
        verdicts[name] = (len(rows), not reasons, sorted(reasons), rows)
        if not reasons:
            accepted_keys |= file_keys
    return verdicts, violations
