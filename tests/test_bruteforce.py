"""Whole-table cross-checks against plain-Python versions of the rules."""

from __future__ import annotations

import csv
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadstats.operators import cleaning, gating, messages, replay, sharding
from roadstats.plans import log as logjobs
from roadstats.plans import monitoring, preparation
from roadstats.sources.tables import read_export_lines, read_traffic_log

from .bruteforce import cleaned_exports, reading_statuses, reconciliation


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


def test_clean_exports_match_plain_python(spark, tables):
    want = cleaned_exports(tables)
    got = {(r.file_name, r.line_no): (r.date, r.day_of_week, r.station_id, r.station_name,
                                      r.total_transits, r.status, r.reason)
           for r in cleaning.clean_exports(read_export_lines(spark, tables)).collect()}
    assert got == want


def test_quality_report_adds_up(spark, tables):
    report = cleaning.export_quality_report(read_export_lines(spark, tables)).collect()
    lines = read_export_lines(spark, tables).groupBy("file_name").count().collect()
    total = {r.file_name: r["count"] for r in lines}
    for r in report:
        assert r.clean + r.dropped + r.bad_row + r.bad_count + r.bad_key + r.bad_date == r.data_lines
        assert r.header_lines + r.data_lines == total[r.file_name]


def test_reading_status_matches_plain_python(spark, tables):
    want = reading_statuses(tables)
    got = {(r.partition, r.offset): (r.date, r.station_id, r.cutoff_offset, r.status)
           for r in logjobs.reading_status(spark, tables).collect()}
    assert got == want


def test_shards_are_disjoint_and_balanced(spark, sf001):
    clean = cleaning.drop_zero_counts(read_export_lines(spark, sf001))
    assignment = sharding.shard_assignment(clean).collect()
    sizes = Counter(r.shard for r in assignment)
    assert set(sizes) == {1, 2} and abs(sizes[1] - sizes[2]) <= 1
    top1 = max(r.station_id for r in assignment if r.shard == 1)
    assert all(r.station_id > top1 for r in assignment if r.shard == 2)
    rows = sharding.shard_rows(clean)
    assert rows.count() == clean.count()


def test_order_shards_is_a_sort(spark, sf001):
    ordered = preparation.order_shards(spark, sf001).collect()
    for shard in (1, 2):
        part = sorted((r for r in ordered if r.shard == shard), key=lambda r: r.position)
        assert [r.position for r in part] == list(range(1, len(part) + 1))
        keys = [(r.date, r.station_id, r.file_name, r.line_no) for r in part]
        assert keys == sorted(keys)


def test_encoding_round_trips(spark, sf001):
    sharded = preparation.shard_rows(spark, sf001)
    encoded = replay.encode_readings(sharded).collect()
    want = {(r.file_name, r.line_no): (r.date.strftime("%d/%m/%Y"), str(r.day_of_week),
                                       str(r.station_id), r.station_name, str(r.total_transits))
            for r in sharded.collect()}
    for r in encoded:
        assert tuple(next(csv.reader([r.value]))) == want[(r.file_name, r.line_no)]
        assert r.key == want[(r.file_name, r.line_no)][2]


def test_message_log_order_laws(spark, sf001):
    log = preparation.message_log(spark, sf001).orderBy("offset").collect()
    assert [r.offset for r in log] == list(range(len(log)))
    closed = set()
    for r in log:
        if r.key == "SYSTEM":
            closed.add((r.value.split(":")[1].split(",")[0], r.value.rsplit("Sensor", 1)[1]))
    marker_pos = {}
    for r in log:
        if r.key == "SYSTEM":
            marker_pos.setdefault(r.value.split(":")[1].split(",")[0], r.offset)
    for r in log:
        if r.key != "SYSTEM":
            day = r.value.split(",")[0]
            if day in marker_pos:
                assert r.offset < marker_pos[day]


def test_day_markers_reference_walk(spark, sf001):
    sharded = preparation.shard_rows(spark, sf001)
    got = {(r.shard, r.seq): r.date for r in replay.day_markers_reference(sharded).collect()}
    import datetime as dt
    for shard in (1, 2):
        dates = sorted({r.date for r in sharded.where(F.col("shard") == shard).collect()})
        current, want = dt.date(2025, 1, 1), []
        for d in dates:
            if d != current:
                want.append(current)
                current = d
        assert [got[(shard, i + 1)] for i in range(len(want))] == want
        assert (shard, len(want) + 1) not in got


def test_released_facts_are_accepted_readings(spark, sf001):
    decoded = messages.decode_envelope(read_traffic_log(spark, sf001))
    readings = messages.good_readings(decoded)
    classified = gating.classify_readings(readings, messages.parse_markers(decoded),
                                          gating.origin_frame(readings))
    facts = gating.released_facts(classified)
    accepted = classified.where(F.col("status") == "accepted")
    assert facts.count() == accepted.count()
    assert facts.where(F.col("week") < 1).count() == 0


def test_one_pass_parse_equals_separate_parsers(spark, tables):
    from .helpers import rows_of
    decoded = messages.decode_envelope(read_traffic_log(spark, tables))
    parsed = messages.parse_log(decoded)
    assert rows_of(messages.readings_of(parsed)) == rows_of(messages.good_readings(decoded))
    assert rows_of(messages.markers_of(parsed)) == rows_of(messages.parse_markers(decoded))
    assert rows_of(messages.rejects_of(parsed)) == rows_of(messages.payload_rejects(decoded))


def test_fact_reconciliation_matches_plain_python(spark, tables):
    want = reconciliation(tables)
    got = {(r.station_id, r.date): (r.stored_facts, r.stored_total, r.log_facts, r.log_total,
                                    r.status)
           for r in monitoring.fact_reconciliation(spark, tables).collect()}
    assert got == want


def test_merged_partials_equal_statistics_of_the_union(spark, tables):
    """Statistics kept incrementally (partials of each part merged) equal the
    statistics of all facts at once, whatever the split."""
    from roadstats.operators import stats
    from roadstats.plans import statistics

    facts = statistics.facts(spark, tables)
    parts = [facts.where(F.col("date") < F.lit("2025-02-01")),
             facts.where(F.col("date") >= F.lit("2025-02-01")),
             facts.where(F.col("date").isNull())]
    merged = stats.stat_partials(parts[0])
    for part in parts[1:]:
        merged = stats.merge_partials(merged, stats.stat_partials(part))
    want = {r.station_id: r for r in stats.station_stats(facts).collect()}
    got = {r.station_id: r for r in stats.fold_partials(merged).collect()}
    assert got == want


def test_series_unpacked_from_statistics_equal_series_from_facts(spark, tables):
    from roadstats.operators import series, stats
    from roadstats.plans import statistics

    from .helpers import rows_of

    facts = statistics.facts(spark, tables)
    per_station = stats.station_stats(facts)
    assert rows_of(series.weekday_series_from_stats(per_station)) == \
        rows_of(series.weekday_series(facts))
    assert rows_of(series.weekly_series_from_stats(per_station)) == \
        rows_of(series.weekly_series(facts))


def test_late_reading_summary_matches_plain_python(spark, tables):
    want = {}
    for (p, o), (d, sid, cut, status) in reading_statuses(tables).items():
        if status == "late":
            n, stations, c, most = want.get((p, d), (0, set(), cut, 0))
            want[(p, d)] = (n + 1, stations | {sid}, cut, max(most, o - cut))
    want = {k: (n, len(s), c, m) for k, (n, s, c, m) in want.items()}
    got = {(r.partition, r.date): (r.late_readings, r.stations, r.cutoff_offset,
                                   r.max_offsets_late)
           for r in logjobs.late_reading_summary(spark, tables).collect()}
    assert got == want
