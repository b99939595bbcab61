"""Plain-Python versions of the parsing and gating rules, for cross-checks."""

from __future__ import annotations

import csv
import datetime as dt
import re

import duckdb


def _date(text, padded):
    pattern = r"([0-9]{2})/([0-9]{2})/([0-9]{4})" if padded else r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
    m = re.fullmatch(pattern, text or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def _count(v):
    if v is None:
        return 0
    s = v.replace(".", "")
    if s == "":
        return 0
    return int(s) if re.fullmatch(r"-?[0-9]+", s) else None


def _key(v):
    if v is None or v == "":
        return 0
    m = re.fullmatch(r"([+-]?[0-9]+)(?:\.0*)?", v)
    return int(m.group(1)) if m else None


def cleaned_exports(tables_dir):
    """{(file, line_no): (date, dow, station, name, count, status, reason)}"""
    rows = duckdb.sql(f"select file_name, line_no, line from '{tables_dir}/export_lines.parquet'").fetchall()
    header = {f: line.lstrip("﻿") for f, n, line in rows if n == 1}
    headers = set(header.values())
    out = {}
    for f, n, line in rows:
        text = line.lstrip("﻿")
        if n == 1 or text in headers:
            continue
        names = next(csv.reader([header[f]], delimiter=";", quotechar='"'))
        fields = next(csv.reader([text], delimiter=";", quotechar='"')) if text else [""]
        m = {names[i]: (fields[i] if i < len(fields) else None) for i in range(len(names))}
        c, st, dw = _count(m.get("Transiti - Totale")), _key(m.get("Postazione")), _key(m.get("N Giorno Settimana"))
        da = _date(m.get("Giorno"), False)
        reason = ("bad_row" if len(fields) != len(names) else "bad_count" if c is None
                  else "bad_key" if st is None or dw is None else "bad_date" if da is None else None)
        status = "rejected" if reason else "dropped" if c == 0 else "clean"
        out[(f, n)] = (da, dw, st, m.get("Strada"), c, status, reason)
    return out


def _log_gate(tables_dir):
    """Parsed readings (partition, offset, date, station, count), released days,
    first marker offsets per (partition, producer, day), producers per
    partition, and the origin."""
    rows = duckdb.sql(f"select \"partition\", \"offset\", decode(\"value\") from "
                      f"'{tables_dir}/traffic_log.parquet'").fetchall()
    markers, readings = [], []
    for p, o, v in rows:
        if v is None:
            continue
        if v.startswith("END_OF_DAY:"):
            rest = v[len("END_OF_DAY:"):]
            text, _, prod = rest.partition(", ")
            prod = prod if ", " in rest else None
            markers.append((p, o, prod, _date(text, True)))
            continue
        f = next(csv.reader([v]))
        ints = [re.fullmatch(r"-?[0-9]+", x or "") for x in (f[1:3] + f[4:5])] if len(f) == 5 else []
        d = _date(f[0], True) if len(f) == 5 else None
        if len(f) == 5 and d and all(ints):
            readings.append((p, o, d, int(f[2]), int(f[4])))
    dated = [m for m in markers if m[3] is not None]
    producers = {m[2] for m in dated if m[2] is not None}
    seen = {}
    for p, o, prod, d in dated:
        if prod is not None:
            seen.setdefault(d, set()).add(prod)
    complete = {d for d, s in seen.items() if len(s) == len(producers)}
    origin = min((r[2] for r in readings), default=None)
    released = set()
    d = origin
    while d is not None and d in complete:
        released.add(d)
        d += dt.timedelta(days=1)
    first = {}
    for p, o, prod, d in dated:
        if prod is not None:
            key = (p, prod, d)
            first[key] = min(first.get(key, o), o)
    in_part = {}
    for p, o, prod, d in dated:
        if prod is not None:
            in_part.setdefault(p, set()).add(prod)
    return readings, released, first, in_part, origin


def _statuses(tables_dir):
    readings, released, first, in_part, origin = _log_gate(tables_dir)
    out = {}
    for p, o, d, sid, total in readings:
        offs = [first.get((p, prod, d)) for prod in in_part.get(p, ())]
        cut = max(offs) if offs and all(x is not None for x in offs) else None
        if d < origin:
            s = "before_origin"
        elif d in released and cut is not None and o < cut:
            s = "accepted"
        elif d in released and cut is not None and o > cut:
            s = "late"
        else:
            s = "pending"
        out[(p, o)] = (d, sid, cut, s, total)
    return out, released


def reading_statuses(tables_dir):
    """{(partition, offset): (date, station_id, cutoff, status)} for well-formed readings."""
    return {k: v[:4] for k, v in _statuses(tables_dir)[0].items()}


def reconciliation(tables_dir):
    """{(station_id, date): (stored_facts, stored_total, log_facts, log_total, status)}"""
    statuses, released = _statuses(tables_dir)
    stored_rows = duckdb.sql(
        f"select station_id, cast(timezone('UTC', \"date\") as date), total_transits "
        f"from '{tables_dir}/transit_docs.parquet' where \"date\" is not null").fetchall()
    if not stored_rows:
        return {}
    lo, hi = min(r[1] for r in stored_rows), max(r[1] for r in stored_rows)
    days = {d for d in released if lo <= d <= hi}

    def add(acc, key, total):
        n, s = acc.get(key, (0, None))
        acc[key] = (n + 1, s if total is None else (s or 0) + total)

    stored, log = {}, {}
    for sid, d, total in stored_rows:
        if d in days:
            add(stored, (sid, d), total)
    for d, sid, _, status, total in statuses.values():
        if status == "accepted" and d in days:
            add(log, (sid, d), total)
    out = {}
    for key in set(stored) | set(log):
        sn, st = stored.get(key, (None, None))
        ln, lt = log.get(key, (None, None))
        status = ("missing_in_store" if sn is None else "missing_in_log" if ln is None
                  else "count_differs" if sn != ln else "total_differs" if st != lt else "match")
        out[key] = (sn, st, ln, lt, status)
    return out
