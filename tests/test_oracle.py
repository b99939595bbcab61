"""Each query equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from roadstats.plans import log as logjobs
from roadstats.plans import lookup, monitoring, preparation, statistics, trends

from .helpers import duck_connection, duck_rows, rows_of

CASES = [
    (statistics.read_daily, statistics.READ_DAILY_SQL),
    (statistics.daily_average, statistics.DAILY_AVERAGE_SQL),
    (statistics.weekday_average, statistics.WEEKDAY_AVERAGE_SQL),
    (statistics.weekly_total, statistics.WEEKLY_TOTAL_SQL),
    (statistics.updated_to, statistics.UPDATED_TO_SQL),
    (statistics.calendar_columns, statistics.CALENDAR_COLUMNS_SQL),
    (statistics.restart_duplicates, statistics.RESTART_DUPLICATES_SQL),
    (lookup.station_ids, lookup.STATION_IDS_SQL),
    (lookup.station_list, lookup.STATION_LIST_SQL),
    (lookup.station_names, lookup.STATION_NAMES_SQL),
    (lookup.date_bounds, lookup.DATE_BOUNDS_SQL),
    (lookup.station_summary, lookup.STATION_SUMMARY_SQL),
    (lookup.resolve_station_requests, lookup.RESOLVE_STATION_REQUESTS_SQL),
    (lookup.rejected_requests, lookup.REJECTED_REQUESTS_SQL),
    (lookup.station_transits, lookup.STATION_TRANSITS_SQL),
    (lookup.weekday_series, lookup.WEEKDAY_SERIES_SQL),
    (lookup.weekly_series, lookup.WEEKLY_SERIES_SQL),
    (lookup.daily_series, lookup.DAILY_SERIES_SQL),
    (logjobs.log_high_water, logjobs.LOG_HIGH_WATER_SQL),
    (logjobs.parse_markers, logjobs.PARSE_MARKERS_SQL),
    (logjobs.day_completeness, logjobs.DAY_COMPLETENESS_SQL),
    (logjobs.marker_summary, logjobs.MARKER_SUMMARY_SQL),
    (monitoring.station_gaps, monitoring.STATION_GAPS_SQL),
    (monitoring.network_daily_total, monitoring.NETWORK_DAILY_TOTAL_SQL),
    (preparation.export_duplicates, preparation.EXPORT_DUPLICATES_SQL),
    (trends.weekly_comparison, trends.WEEKLY_COMPARISON_SQL),
    (trends.unusual_days, trends.UNUSUAL_DAYS_SQL),
    (trends.stats_history, trends.STATS_HISTORY_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_root, tables, query, sql):
    tables_dir = str(data_root / tables) if tables != "odd" else str(data_root.parent / "odd") \
        if not (data_root / "odd").exists() else str(data_root / "odd")
    got = rows_of(query(spark, tables_dir))
    want = duck_rows(duck_connection(tables_dir), sql)
    assert sum(got.values()) == sum(want.values())
    assert got == want
