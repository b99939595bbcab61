"""Repairs, late readings and restarts against plain Python; documents here are made up for the tests."""

import datetime as dt
from collections import Counter
from math import gcd
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roadstats import schemas
from roadstats.functions.calendar import week_index
from roadstats.functions.text import BOM
from roadstats.operators import corrections
from roadstats.plans import ingest, loading, log as logjobs, preparation, repair, statistics
from roadstats.sources import exports
from roadstats.sources.versions import VersionedStore

from . import bruteforce
from .helpers import rows_of

FACTS = schemas.DAILY_FACT.names


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return str(data_root / request.param if (data_root / request.param).exists() else data_root.parent / request.param)


def test_a_repaired_store_agrees_with_the_log(spark, tables_dir, scratch):
    changes = repair.repair_store(spark, tables_dir, scratch).collect()
    tables = VersionedStore(spark, scratch)
    repaired = tables.read_days(repair.DOCUMENTS, repair.DOCUMENT)
    released = {r.date for r in logjobs.released_days(spark, tables_dir).collect()}
    before = spark.read.parquet(f"{tables_dir}/ingested_docs.parquet")
    before = {r["_id"]: tuple(r[1:]) for r in repair.store.stored_facts(before).select("_id", *FACTS).collect()}
    after = {r["_id"]: tuple(r[1:]) for r in repaired.select("_id", *FACTS).collect()}
    due = Counter(tuple(r) for r in logjobs.released_facts(spark, tables_dir).select(*FACTS).collect())
    assert len(after) == repaired.count()
    assert Counter(v for v in after.values() if v[2] in released) == due
    assert {k: v for k, v in after.items() if v[2] not in released} == {k: v for k, v in before.items() if v[2] not in released}
    stored = Counter(v for v in before.values() if v[2] in released)
    assert {(tuple(r[:6]), *r[6:]) for r in changes} == {
        (c, stored[c], due[c], due[c] - stored[c]) for c in stored | due if stored[c] != due[c]}
    # No document goes or comes that need not.
    assert len(before.keys() - after.keys()) == sum(-r.change for r in changes if r.change < 0)
    assert len(after.keys() - before.keys()) == sum(r.change for r in changes if r.change > 0)
    assert repair.repair_store(spark, tables_dir, scratch).count() == 0
    assert rows_of(tables.read_days(repair.DOCUMENTS, repair.DOCUMENT)) == Counter((k, *v) for k, v in after.items())


def test_late_readings_enter_once_and_touch_their_stations_only(spark, tables_dir, scratch):
    statuses, _ = bruteforce._statuses(tables_dir)
    before, late = {}, {}
    for day, station, _, status, total in statuses.values():
        if status in ("accepted", "late"):
            (before if status == "accepted" else late).setdefault(station, []).append((day, total))
    want = {(s, len(rows), sum(n for _, n in rows), int(sum(n for _, n in before[s]) / len(before[s])) if s in before else None,
             int(sum(n for _, n in rows + before.get(s, [])) / len(rows + before.get(s, []))), max(d for d, _ in rows + before.get(s, [])).isoformat())
            for s, rows in late.items()}
    assert {tuple(r) for r in repair.add_late_readings(spark, tables_dir, scratch).collect()} == want
    tables = VersionedStore(spark, scratch)
    first, all_parts = tables.contents(ingest.STATS)[None], tables.read_newest(ingest.STATS, schemas.STATION_STATS, "station_id")
    facts = tables.read_days(ingest.DAILY, schemas.DAILY_FACT)
    assert facts.count() == sum(map(len, before.values())) + sum(map(len, late.values()))
    assert rows_of(all_parts) == rows_of(repair.stats.station_stats(facts))
    if late:
        added = spark.read.parquet(f"{scratch}/{ingest.STATS}/{first[-1]}")
        assert {r.station_id for r in added.collect()} == set(late)
    assert {tuple(r) for r in repair.add_late_readings(spark, tables_dir, scratch).collect()} == want
    assert tables.contents(ingest.STATS)[None] == first


def test_restarts_are_undone_and_repeats_stay(spark, tables_dir, scratch):
    docs = statistics.read_daily(spark, tables_dir).collect()
    copies = Counter(tuple(r[1:]) for r in docs)
    times = {}
    for content, n in copies.items():
        times[content[2]] = gcd(times.get(content[2], 0), n)
    want = Counter({c: n if c[2] is None else n // times[c[2]] for c, n in copies.items()})
    assert rows_of(repair.undo_restarts(spark, tables_dir, scratch)) == want
    tables = VersionedStore(spark, scratch)
    kept = tables.read_days(repair.DOCUMENTS, repair.DOCUMENT)
    ids = {r["_id"]: tuple(r[1:]) for r in docs}
    assert all(ids[r["_id"]] == tuple(r)[1:] for r in kept.collect())
    assert rows_of(tables.read(ingest.STATS, schemas.STATION_STATS)) == rows_of(repair.stats.station_stats(kept))
    assert rows_of(repair.undo_restarts(spark, tables_dir, scratch)) == want


def test_times_stored(spark):
    day = [dt.date(2025, 1, d) for d in range(1, 5)]
    copies = [(day[0], "a", 6), (day[0], "b", 4), (day[1], "a", 3), (day[1], None, 2), (day[2], "a", 3), (None, "a", 2)]
    rows = [(str(k), None, name, d, None, 1, 1) for k, (d, name) in enumerate((d, n) for d, n, c in copies for _ in range(c))]
    docs = spark.createDataFrame(rows, repair.DOCUMENT)
    assert {tuple(r) for r in corrections.times_stored(docs).collect()} == {(day[0], 2), (day[2], 3)}
    kept = Counter((r.date, r.station_name) for r in corrections.without_restarts(docs).collect())
    assert kept == {(day[0], "a"): 3, (day[0], "b"): 2, (day[1], "a"): 3, (day[1], None): 2, (day[2], "a"): 1, (None, "a"): 2}


def test_backlog_and_restart_offsets(spark, tables_dir):
    readings, released, _, _, origin = bruteforce._log_gate(tables_dir)
    markers = [r for r in logjobs.parse_markers(spark, tables_dir).collect() if r.date]
    everyone = {m.producer for m in markers} - {None}
    first_open = origin + dt.timedelta(days=len(released))
    counted = Counter(r[2] for r in readings)
    want = {(d, counted[d], d in released, tuple(sorted(everyone - {m.producer for m in markers if m.date == d})),
             None if d in released else first_open) for d in counted.keys() | {m.date for m in markers} if d >= origin}
    assert {(*r[:3], tuple(r[3]), r[4]) for r in logjobs.ingest_backlog(spark, tables_dir).collect()} == want

    waiting = {(p, v[0]) for (p, _), v in bruteforce.reading_statuses(tables_dir).items() if v[3] == "pending"}
    needed = [(p, o, d) for p, o, d in [(r[0], r[1], r[2]) for r in readings] + [(m.partition, m.offset, m.date) for m in markers]
              if d >= origin and (d not in released or (p, d) in waiting)]
    log = [(r.partition, r.offset) for r in spark.read.parquet(f"{tables_dir}/traffic_log.parquet").select("partition", "offset").collect()]
    want = set()
    for p in {p for p, _ in log}:
        start = min((o for q, o, _ in needed if q == p), default=max(o for q, o in log if q == p) + 1)
        want.add((p, start, min((d for q, _, d in needed if q == p), default=None),
                  sum(q == p and o >= start for q, o in log), sum(q == p and o < start for q, o in log)))
    assert {tuple(r) for r in logjobs.restart_offsets(spark, tables_dir).collect()} == want


def test_a_log_without_readings(spark, scratch):
    values = ["END_OF_DAY:01/03/2025, Sensor1", "junk", "END_OF_DAY:02/03/2025, Sensor1"]
    rows = [(b"k", v.encode(), "traffic", p, k, dt.datetime(2025, 3, 9), 0) for p in (0, 1) for k, v in enumerate(values) if p == 0 or v == "junk"]
    spark.createDataFrame([(bytearray(k), bytearray(v), *r) for k, v, *r in rows], schemas.TRAFFIC_LOG).write.parquet(f"{scratch}/traffic_log.parquet")
    assert logjobs.ingest_backlog(spark, scratch).count() == 0
    assert {tuple(r) for r in logjobs.restart_offsets(spark, scratch).collect()} == {(0, 0, dt.date(2025, 3, 1), 3, 0), (1, 2, None, 0, 1)}


def test_a_folder_of_files_cut_into_blocks(spark, sf0001, scratch):
    """Many tasks read one file; an open quote does not join lines."""
    lines = spark.read.parquet(f"{sf0001}/export_lines.parquet").orderBy("file_name", "line_no").collect()
    folder = Path(scratch, "exports")
    folder.mkdir()
    for name in {r.file_name for r in lines}:
        text = "".join(f"{r.line}\n" for r in lines if r.file_name == name)
        (folder / name).write_text(text, encoding="utf-8", newline="")
    (folder / "notes.txt").write_text("not an export\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = exports.read_export_files(spark, str(folder))
        assert rows_of(found) == Counter((r.file_name, r.line_no, r.line.removeprefix(BOM)) for r in lines)
        facts = rows_of(loading.load_export_folder(spark, str(folder), f"{scratch}/state"))
        again = rows_of(loading.load_export_folder(spark, str(folder), f"{scratch}/state"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    clean = preparation.drop_zero_counts(spark, sf0001).withColumn("week", week_index(F.col("date")))
    assert facts == again == rows_of(clean.select(*loading.LOADED_FACT.names))
    stored = VersionedStore(spark, f"{scratch}/state").read(ingest.STATS, schemas.STATION_STATS)
    assert rows_of(stored) == rows_of(repair.stats.station_stats(clean))
