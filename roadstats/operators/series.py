"""Chart-ready series for every station, as long tables.

* daily: each fact's count with a ``dd/MM/yy`` label, paired with the
  station's daily average line (0 when it has none);
* weekday: the weekday averages labelled ``lun`` to ``dom``;
* weekly: weekly totals labelled with the week's date range, derived from the
  week index so that skipped weeks never shift the labels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import DEFAULT_ORIGIN, week_range_label, weekday_label
from . import stats
from .common import checked_broadcast, global_position


def daily_series(facts: DataFrame) -> DataFrame:
    """Facts with a position per station (by date, then id; missing dates last)
    and the station's average line."""
    with_station = facts.where(F.col("station_id").isNotNull())
    numbered = global_position(
        with_station, ["station_id", F.col("date").asc_nulls_last(), F.col("_id").asc_nulls_last()],
        "_g")
    # One partial aggregate per station gives both its first position and its
    # average, so the rows are joined back once; with one row per station it
    # is broadcast after a size check, so the facts are not shuffled again.
    per_station = checked_broadcast(numbered.groupBy(F.col("station_id").alias("_sid")).agg(
        F.min("_g").alias("_g0"), F.try_sum("total_transits").alias("_s"),
        F.count("total_transits").alias("_c")))
    return (numbered.join(per_station, F.col("station_id") == F.col("_sid"))
            .select("_id", "station_id", (F.col("_g") - F.col("_g0") + 1).alias("position"),
                    "date", F.date_format("date", "dd/MM/yy").alias("label"), "total_transits",
                    F.coalesce(stats.truncated_mean("_s", "_c"), F.lit(0).cast("bigint"))
                    .alias("avg_line")))


def weekday_series(facts: DataFrame) -> DataFrame:
    """Weekday averages; at most eight rows per station, so a window is cheap."""
    by_station = Window.partitionBy("station_id").orderBy("day_of_week")
    return stats.weekday_average(facts).select(
        "station_id", "day_of_week", F.row_number().over(by_station).cast("bigint").alias("position"),
        weekday_label(F.col("day_of_week")).alias("label"), "avg")


def weekly_series(facts: DataFrame, origin: dt.date = DEFAULT_ORIGIN) -> DataFrame:
    """Weekly totals with their date-range label; one row per station and week."""
    by_station = Window.partitionBy("station_id").orderBy("week")
    return stats.weekly_total(facts).select(
        "station_id", "week", F.row_number().over(by_station).cast("bigint").alias("position"),
        week_range_label(F.col("week"), origin).alias("label"), "total")


def unpack_map(stats_rows: DataFrame, column: str, key: str, value: str) -> DataFrame:
    """One row per entry of a statistics map: station_id, the key as an integer, the value.

    The maps are keyed by the decimal text of an integer, so the cast back is
    exact; a station whose map is empty gives no row.
    """
    return (stats_rows.select("station_id", F.explode(column).alias("_key", value))
            .select("station_id", F.col("_key").cast("int").alias(key), value))


def weekday_series_from_stats(stats_rows: DataFrame) -> DataFrame:
    """The weekday series unpacked from the stations' weekday-average maps."""
    by_station = Window.partitionBy("station_id").orderBy("day_of_week")
    return unpack_map(stats_rows, "day_of_week_avg", "day_of_week", "avg").select(
        "station_id", "day_of_week", F.row_number().over(by_station).cast("bigint").alias("position"),
        weekday_label(F.col("day_of_week")).alias("label"), "avg")


def weekly_series_from_stats(stats_rows: DataFrame, origin: dt.date = DEFAULT_ORIGIN) -> DataFrame:
    """The weekly series unpacked from the stations' weekly-total maps."""
    by_station = Window.partitionBy("station_id").orderBy("week")
    return unpack_map(stats_rows, "weekly_total", "week", "total").select(
        "station_id", "week", F.row_number().over(by_station).cast("bigint").alias("position"),
        week_range_label(F.col("week"), origin).alias("label"), "total")


def chart_series(facts: DataFrame, origin: dt.date = DEFAULT_ORIGIN) -> DataFrame:
    """All series of all stations as (station_id, series, position, label, value).

    The weekday and weekly series are unpacked from the statistics (one
    grouping-sets scan of the facts, one row per station), so the facts are
    scanned twice in all: once for the daily series, once for the statistics.
    """
    both = F.array(F.struct(F.lit("daily").alias("series"), F.col("total_transits").alias("value")),
                   F.struct(F.lit("daily_avg").alias("series"), F.col("avg_line").alias("value")))
    daily = daily_series(facts).select("station_id", "position", "label",
                                       F.inline(both))
    per_station = stats.station_stats(facts)
    parts = [
        daily.select("station_id", "series", "position", "label", "value"),
        weekday_series_from_stats(per_station).select(
            "station_id", F.lit("weekday").alias("series"), "position", "label",
            F.col("avg").alias("value")),
        weekly_series_from_stats(per_station, origin).select(
            "station_id", F.lit("weekly").alias("series"), "position", "label",
            F.col("total").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
