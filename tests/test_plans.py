"""Shapes of the physical plans that keep the jobs scalable.

These read Spark's own plan text: aggregates combine map-side, small
per-station and gate tables are broadcast (so the large side is never
shuffled on the hot station key), and filters and column pruning reach the
Parquet scan.
"""

from __future__ import annotations

import contextlib
import io
import re

from roadstats.operators import messages, stats
from roadstats.plans import log as logjobs
from roadstats.plans import lookup, monitoring, preparation, statistics


def plan_of(df) -> str:
    """The physical plan as ``DataFrame.explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_station_stats_combines_map_side(spark, sf0001):
    plan = plan_of(statistics.station_stats(spark, sf0001))
    assert "partial_try_sum" in plan and "partial_count" in plan
    assert "SortMergeJoin" not in plan


def test_history_moves_sums_before_they_are_handed_to_the_days(spark, sf0001):
    plan = plan_of(stats.stats_history(statistics.facts(spark, sf0001)))
    after, before = plan.split("Generate explode")
    assert "hashpartitioning" not in after and before.count("hashpartitioning") == 2


def test_request_resolution_broadcasts_known_stations(spark, sf0001):
    plan = plan_of(lookup.resolve_station_requests(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_daily_series_never_shuffles_facts_on_the_station(spark, sf0001):
    plan = plan_of(lookup.daily_series(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_reading_classification_broadcasts_the_gate(spark, sf0001):
    plan = plan_of(logjobs.reading_status(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_export_typing_pushes_the_header_filter_to_the_scan(spark, sf0001):
    plan = plan_of(preparation.clean_exports(spark, sf0001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(line_no), Not(EqualTo(line_no,1))]" in scan
    assert "SortMergeJoin" not in plan


def test_stored_fact_scans_read_only_used_columns(spark, sf0001):
    plan = plan_of(monitoring.network_daily_total(spark, sf0001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert {c.split(":")[0] for c in schema.split(",")} == {"station_id", "date",
                                                            "total_transits"}


def test_network_totals_combine_map_side(spark, sf0001):
    plan = plan_of(monitoring.network_daily_total(spark, sf0001))
    assert "partial_count" in plan and "partial_sum" in plan


def test_no_python_evaluation_in_the_jobs(spark, sf0001):
    jobs = [statistics.station_stats, statistics.calendar_columns, lookup.daily_series,
            lookup.weekly_series, lookup.station_documents, lookup.resolve_station_requests,
            logjobs.reading_status, logjobs.payload_rejects, preparation.clean_exports,
            preparation.encode_readings, monitoring.station_gaps, monitoring.fact_reconciliation]
    for job in jobs:
        plan = plan_of(job(spark, sf0001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_the_log_is_parsed_in_one_scan(spark, sf0001):
    decoded = logjobs.decoded_log(spark, sf0001)
    for parse in (messages.parse_log, messages.payload_rejects):
        assert plan_of(parse(decoded)).count("FileScan parquet") == 1


def test_classifying_reads_a_log_parsed_once(spark, sf0001):
    """The plans scan the parsed log; no text is split or parsed again."""
    for job in (logjobs.released_facts, logjobs.reading_status):
        plan = plan_of(job(spark, sf0001))
        assert "regexp_extract" not in plan and "split(" not in plan and "RLIKE" not in plan, job.__name__
        assert plan.count("FileScan parquet") == 1, job.__name__
