"""Jobs against rows worked out by hand; all exports, messages and facts here are made up for the tests."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from roadstats import schemas
from roadstats.operators import messages, replay, stats
from roadstats.plans import ingest
from roadstats.sources import exports
from roadstats.sources.versions import VersionedStore

from .helpers import rows_of

MARCH = [dt.date(2025, 3, d) for d in range(1, 5)]
LARGE = (1 << 63) - 10


def log_of(spark, *values):
    return spark.createDataFrame(
        [(bytearray(b"k"), bytearray(v.encode()), "traffic", 0, k, dt.datetime(2025, 3, 9), 0) for k, v in enumerate(values)],
        schemas.TRAFFIC_LOG)


def fact(spark, *rows):
    return spark.createDataFrame(rows, "station_id long, date date, day_of_week int, week int, total_transits long")


def test_a_folder_of_exports_is_bound_by_each_header(spark, scratch):
    Path(scratch, "a.csv").write_bytes("\ufeffGiorno;N Giorno Settimana;Postazione;Strada;Transiti - Totale\r\n"
                                       "01/03/2025;6;7;Via Uno;1.200\r\n".encode())
    Path(scratch, "b.csv").write_text('Postazione;Transiti - Totale;Strada;Giorno;Note;N Giorno Settimana\n'
                                      '8;30;"Via; Due";02/03/2025;x;7\n\n9;;;;;')
    Path(scratch, "notes.txt").write_text("no export")
    lines = exports.read_export_files(spark, scratch)
    assert lines.schema == schemas.EXPORT_LINES or lines.dtypes == [(f.name, f.dataType.simpleString()) for f in schemas.EXPORT_LINES]
    found = exports.union_exports(lines).orderBy("file_name", "line_no").collect()
    assert [tuple(r) for r in found if r.line_no != 3] == [
        ("a.csv", 2, "01/03/2025", "6", "7", "Via Uno", "1.200"),
        ("b.csv", 2, "02/03/2025", "7", "8", "Via; Due", "30"),
        ("b.csv", 4, "", "", "9", "", "")]
    assert {c for c, _ in exports.read_exports(lines).dtypes} - {c for c, _ in exports.union_exports(lines).dtypes} == {"note"}


def test_readings_of_one_day(spark):
    log = log_of(spark, "01/03/2025,6,1,Via Uno,10", "02/03/2025,7,1,Via Uno,11", "END_OF_DAY:01/03/2025, Sensor1",
                 "01/03/2025,6,2,,12", "01/03/2025,6,2,Via Uno,twelve")
    found = messages.readings_for_day(messages.decode_envelope(log), MARCH[0]).orderBy("offset").collect()
    assert [tuple(r) for r in found] == [(0, 0, MARCH[0], 6, 1, "Via Uno", 10), (0, 3, MARCH[0], 6, 2, "", 12)]


def test_counts_beyond_64_bits_have_no_sum(spark):
    facts = fact(spark, (1, MARCH[0], 6, 9, LARGE), (1, MARCH[1], 7, 9, LARGE), (2, MARCH[0], 6, 9, 5), (2, MARCH[1], 7, 9, 8))
    want = {1: (None, {"6": LARGE, "7": LARGE}, {"9": None}, "2025-03-02"), 2: (6, {"6": 5, "7": 8}, {"9": 13}, "2025-03-02")}
    assert {r[0]: tuple(r[1:]) for r in stats.station_stats(facts).collect()} == want
    # The same from partials merged day by day; a sum that is out of range stays so.
    days = [stats.stat_partials(facts.where(F.col("date") == d)) for d in MARCH[:2]]
    merged = stats.merge_partials(stats.merge_partials(days[0], days[1]), stats.stat_partials(fact(spark, (1, MARCH[0], 1, 9, 1))))
    found = {r[0]: tuple(r[1:]) for r in stats.fold_partials(merged).collect()}
    assert (found[1][0], found[1][2], found[2]) == (None, {"9": None}, want[2])


def test_a_released_day_without_readings_replaces_stored_facts(spark, scratch):
    messages_of = ["01/03/2025,6,1,Via Uno,10", "END_OF_DAY:01/03/2025, Sensor1", "END_OF_DAY:02/03/2025, Sensor1"]
    stored = [("a", 1, "Via Uno", dt.datetime(2025, 3, d, 12), 90 + d, "6", 9) for d in (1, 2, 3)]
    columns = "_id string, station_id long, station_name string, date timestamp, total_transits long, day_of_week string, week int"
    docs = spark.createDataFrame(stored, columns)
    docs = docs.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TRANSIT_DOCS.fields])
    for name, n in (("before", 2), ("after", 3)):
        docs.write.parquet(f"{scratch}/{name}/transit_docs.parquet")
        log_of(spark, *messages_of[:n]).write.parquet(f"{scratch}/{name}/traffic_log.parquet")
    first = ingest.resume_ingest(spark, f"{scratch}/before", f"{scratch}/state")
    assert {(r.date, r.source) for r in first.collect()} == {(MARCH[0], "log"), (MARCH[1], "store"), (MARCH[2], "store")}
    again = rows_of(ingest.resume_ingest(spark, f"{scratch}/after", f"{scratch}/state"))
    assert again == rows_of(ingest.resume_ingest(spark, f"{scratch}/after", f"{scratch}/fresh"))
    assert sum(again.values()) == 2
    state, fresh = (VersionedStore(spark, f"{scratch}/{name}").read(ingest.STATS, schemas.STATION_STATS) for name in ("state", "fresh"))
    assert rows_of(state) == rows_of(fresh)


def test_markers_for_every_day_up_to_the_last(spark):
    rows = spark.createDataFrame([(1, MARCH[0]), (1, MARCH[2]), (2, MARCH[1])], "shard int, date date")
    found = replay.day_markers(rows, MARCH[0])
    assert {(r.shard, r.date) for r in found.collect()} == {(s, d) for s in (1, 2) for d in MARCH[:3]}
