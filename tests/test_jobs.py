"""Whole jobs: written tables read back, reruns leave them unchanged."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from roadstats import schemas
from roadstats.plans import ingest, log as logjobs, lookup, preparation, statistics
from roadstats.sources import shards
from roadstats.sources.versions import VersionedStore

from .helpers import rows_of

FACT_COLS = ["station_id", "station_name", "date", "total_transits", "day_of_week", "week"]


def test_daily_ingest_equals_released_facts_and_is_idempotent(spark, sf0001, scratch):
    want = rows_of(logjobs.released_facts(spark, sf0001).select(*FACT_COLS))
    first = rows_of(ingest.daily_ingest(spark, sf0001, scratch))
    assert first == want
    tables = VersionedStore(spark, scratch)
    stats_first = rows_of(tables.read(ingest.STATS, schemas.STATION_STATS))
    again = rows_of(ingest.daily_ingest(spark, sf0001, scratch))
    assert again == want
    assert rows_of(tables.read(ingest.STATS, schemas.STATION_STATS)) == stats_first
    late = logjobs.late_readings(spark, sf0001)
    assert rows_of(tables.read(ingest.LATE, late.schema)) == rows_of(late)
    assert late.count() == logjobs.late_readings(spark, sf0001).count()


def test_resume_ingest_replaces_released_days(spark, sf0001, scratch):
    merged = ingest.resume_ingest(spark, sf0001, scratch)
    first = rows_of(merged)
    released = {r.date for r in logjobs.released_days(spark, sf0001).collect()}
    by_source = Counter((r.source, r.date in released) for r in merged.collect())
    assert by_source[("store", True)] == 0 and by_source[("log", False)] == 0
    log_rows = rows_of(merged.where(F.col("source") == "log").select(*FACT_COLS))
    assert log_rows == rows_of(logjobs.released_facts(spark, sf0001).select(*FACT_COLS))
    again = ingest.resume_ingest(spark, sf0001, scratch)
    assert rows_of(again) == first


def test_daily_roundtrip_never_duplicates(spark, sf0001, scratch):
    got = rows_of(ingest.daily_roundtrip(spark, sf0001, state_dir=f"{scratch}/daily"))
    assert got == rows_of(logjobs.released_facts(spark, sf0001).select(*FACT_COLS))


def test_upsert_twice_keeps_one_document_per_reading(spark, sf0001, scratch):
    docs = ingest.store_upsert_facts(spark, sf0001, f"{scratch}/docs").collect()
    assert len(docs) == len({d.doc_id for d in docs})
    assert len(docs) == logjobs.released_facts(spark, sf0001).count()


def test_stats_round_trip(spark, sf0001):
    assert rows_of(statistics.stats_roundtrip(spark, sf0001)) == \
        rows_of(statistics.station_stats(spark, sf0001))


def test_shard_files_read_back(spark, sf0001, scratch):
    out = f"{scratch}/prep"
    sharded = preparation.prepare_shards(spark, sf0001, out)
    for shard in (1, 2):
        want = rows_of(sharded.where(F.col("shard") == shard).select(
            "date", "day_of_week", "station_id", "station_name", "total_transits"))
        assert rows_of(shards.read_shard(spark, f"{out}/shards", shard)) == want
    text = spark.read.text(f"{out}/shards/shard=1").collect()
    assert text[0].value == "Giorno,N Giorno Settimana,Postazione,Strada,Transiti - Totale"
    rejects = spark.read.parquet(f"{out}/rejects").count()
    assert rejects == preparation.export_rejects(spark, sf0001, f"{scratch}/q").count()


def test_publish_equals_message_log(spark, sf0001, scratch):
    published = rows_of(preparation.publish_readings(spark, sf0001, f"{scratch}/pub"))
    assert published == rows_of(preparation.message_log(spark, sf0001))


def test_documents_round_trip_through_json(spark, sf0001, scratch):
    out = lookup.export_documents(spark, sf0001, f"{scratch}/docs")
    parsed = out.select(F.from_json("json", schemas.STATION_DOCUMENT).alias("d")).select("d.*")
    assert rows_of(parsed) == rows_of(lookup.station_documents(spark, sf0001))


def test_served_documents_count_requests(spark, sf0001, scratch):
    served = lookup.serve_station_documents(spark, sf0001, f"{scratch}/serve").collect()
    resolved = lookup.resolve_station_requests(spark, sf0001).collect()
    counts = Counter(r.station_id for r in resolved if r.station_id is not None)
    assert {r.station_id: r.requests for r in served} == dict(counts)


def test_chart_series_table(spark, sf0001, scratch):
    table = lookup.build_chart_series(spark, sf0001, f"{scratch}/series")
    keys = Counter((r.station_id, r.series, r.position) for r in table.collect())
    assert max(keys.values()) == 1
    n_daily = lookup.daily_series(spark, sf0001).count()
    assert table.where(F.col("series") == "daily").count() == n_daily
    # The table is exactly the union of the individual series.
    want = Counter()
    for r in lookup.daily_series(spark, sf0001).collect():
        want[(r.station_id, "daily", r.position, r.label, r.total_transits)] += 1
        want[(r.station_id, "daily_avg", r.position, r.label, r.avg_line)] += 1
    for r in lookup.weekday_series(spark, sf0001).collect():
        want[(r.station_id, "weekday", r.position, r.label, r["avg"])] += 1
    for r in lookup.weekly_series(spark, sf0001).collect():
        want[(r.station_id, "weekly", r.position, r.label, r.total)] += 1
    assert Counter(tuple(r) for r in table.collect()) == want


def test_read_log_from_median(spark, sf0001):
    offsets = sorted(r.offset for r in spark.read.parquet(f"{sf0001}/traffic_log.parquet").collect())
    median = offsets[(len(offsets) - 1) // 2]
    got = logjobs.read_log_from_offset(spark, sf0001).collect()
    assert min(r.offset for r in got) == median
    assert len(got) == sum(1 for o in offsets if o >= median)
