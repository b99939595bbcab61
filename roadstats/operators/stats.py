"""Per-station statistics: truncated daily average, weekday profile, weekly totals.

Averages are sums divided by counts of the non-null counts, truncated toward
zero with exact integer division. Repeated facts count each time and missing
days are not filled. Sums are 64-bit.

``station_stats`` computes all four statistics from one scan: a grouping-sets
aggregate over (station), (station, weekday) and (station, week) with
map-side partial aggregation, then one group-by per station that folds the at
most 8 weekday rows and one row per week into maps. No station's facts are
ever collected into one list, so a hot station costs no more than any other.
The grouping-sets rows are mergeable partials: a stream keeps them and adds
each new day's partials instead of rereading the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import DEFAULT_ORIGIN, iso_weekday, noon, week_index


def truncated_mean(total: str, count: str) -> Column:
    """sum div count, truncated toward zero; null when there is no count."""
    return F.expr(f"CASE WHEN {count} > 0 THEN {total} div {count} END")


def _with_station(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("station_id").isNotNull())


def daily_average(facts: DataFrame) -> DataFrame:
    return (_with_station(facts).groupBy("station_id")
            .agg(F.try_sum("total_transits").alias("_s"), F.count("total_transits").alias("_c"))
            .select("station_id", truncated_mean("_s", "_c").alias("daily_avg")))


def weekday_average(facts: DataFrame) -> DataFrame:
    return (_with_station(facts).where(F.col("day_of_week").isNotNull())
            .groupBy("station_id", "day_of_week")
            .agg(F.try_sum("total_transits").alias("_s"), F.count("total_transits").alias("_c"))
            .select("station_id", "day_of_week", truncated_mean("_s", "_c").alias("avg")))


def weekly_total(facts: DataFrame) -> DataFrame:
    return (_with_station(facts).where(F.col("week").isNotNull())
            .groupBy("station_id", "week")
            .agg(F.try_sum("total_transits").alias("total")))


def _as_map(key: Column, value: Column) -> Column:
    """Fold rows into a map keyed by the decimal text of ``key``."""
    return F.map_from_entries(F.collect_list(F.struct(key.cast("string"), value)))


def weekday_average_map(facts: DataFrame) -> DataFrame:
    return (weekday_average(facts).groupBy("station_id")
            .agg(_as_map(F.col("day_of_week"), F.col("avg")).alias("day_of_week_avg")))


def weekly_total_map(facts: DataFrame) -> DataFrame:
    return (weekly_total(facts).groupBy("station_id")
            .agg(_as_map(F.col("week"), F.col("total")).alias("weekly_total")))


def updated_to(facts: DataFrame) -> DataFrame:
    return (_with_station(facts).groupBy("station_id")
            .agg(F.date_format(F.max("date"), "yyyy-MM-dd").alias("updated_to")))


# grouping_id() of each grouping set over (station_id, day_of_week, week).
BY_STATION, BY_WEEKDAY, BY_WEEK = 3, 1, 2
PARTIAL_KEYS = ["station_id", "day_of_week", "week", "_gid"]


def stat_partials(facts: DataFrame) -> DataFrame:
    """Mergeable partial aggregates of the statistics.

    One row per station, per station and weekday, and per station and week
    (``_gid`` tells which): sum and count of the counts and the latest date.
    Sums, counts and maxima merge exactly, so partials of new facts can be
    added to partials of older ones (:func:`merge_partials`).
    """
    return (_with_station(facts)
            .groupingSets([["station_id"], ["station_id", "day_of_week"], ["station_id", "week"]],
                          "station_id", "day_of_week", "week")
            .agg(F.try_sum("total_transits").alias("_s"), F.count("total_transits").alias("_c"),
                 F.max("date").alias("_last"), F.grouping_id().alias("_gid")))


def sum_partials(partials: DataFrame) -> DataFrame:
    """Partials with several rows for a key, as after additions, to one row each.

    A sum that left the 64-bit range stays null.
    """
    out_of_range = F.bool_or(F.col("_s").isNull() & (F.col("_c") > 0))
    return (partials.groupBy(*PARTIAL_KEYS)
            .agg(F.when(~out_of_range, F.try_sum("_s")).alias("_s"), F.sum("_c").alias("_c"), F.max("_last").alias("_last")))


def merge_partials(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Partials of the union of two fact sets, from the partials of each."""
    columns = [*PARTIAL_KEYS, "_s", "_c", "_last"]
    return sum_partials(older.select(*columns).unionByName(newer.select(*columns)))


def fold_partials(partials: DataFrame, *by: str) -> DataFrame:
    """One statistics row per station (and value of ``by``) from its partial aggregates."""
    gid = F.col("_gid")
    mean = truncated_mean("_s", "_c")
    weekday_entry = F.when((gid == BY_WEEKDAY) & F.col("day_of_week").isNotNull(),
                           F.struct(F.col("day_of_week").cast("string"), mean))
    week_entry = F.when((gid == BY_WEEK) & F.col("week").isNotNull(),
                        F.struct(F.col("week").cast("string"), F.col("_s")))
    return partials.groupBy("station_id", *by).agg(
        F.max(F.when(gid == BY_STATION, mean)).alias("daily_avg"),
        F.map_from_entries(F.collect_list(weekday_entry)).alias("day_of_week_avg"),
        F.map_from_entries(F.collect_list(week_entry)).alias("weekly_total"),
        F.date_format(F.max(F.when(gid == BY_STATION, F.col("_last"))), "yyyy-MM-dd")
        .alias("updated_to"))


def station_stats(facts: DataFrame) -> DataFrame:
    """One row per station: daily_avg, day_of_week_avg, weekly_total, updated_to."""
    return fold_partials(stat_partials(facts))


def _running(*keys: str) -> Column:
    """(since, until, total, n) of the counts that a station, or a key of it, has up to each day.

    They hold from one day of the key to the next. Rows of one day share their
    totals, and all but one of them hold for no time.
    """
    days = Window.partitionBy("station_id", *keys).orderBy("date")
    out_of_range = F.bool_or(F.col("_s").isNull() & (F.col("_c") > 0)).over(days)
    return F.struct(F.col("date").alias("since"), F.lead("date").over(days).alias("until"),
                    F.when(~out_of_range, F.try_sum("_s").over(days)).alias("total"), F.sum("_c").over(days).alias("n"))


def _holding(spans: str, day: Column) -> Column:
    """The map of what each key of ``spans`` stands at on a day."""
    held = F.filter(spans, lambda x: (x["since"] <= day) & (x["until"].isNull() | (day < x["until"])))
    return F.map_from_entries(F.transform(held, lambda x: F.struct(x["key"].cast("string"), x["value"])))


def stats_history(facts: DataFrame) -> DataFrame:
    """The statistics of every station as they stood after each day on which it has a fact.

    Facts are summed by day first, so a station is at most as large as the
    calendar. Only these sums are moved: a station's running totals, each with the time for which it
    holds, then stay together, and every day picks its own from them.
    """
    cells = (facts.where(F.col("station_id").isNotNull() & F.col("date").isNotNull())
             .groupBy("station_id", "date", "day_of_week", "week")
             .agg(F.try_sum("total_transits").alias("_s"), F.count("total_transits").alias("_c")))
    running = cells.repartition("station_id").select(
        "station_id", "day_of_week", "week", _running().alias("_all"), _running("day_of_week").alias("_weekday"), _running("week").alias("_week"))

    def spans(of: str, value: Column, key: Column) -> Column:
        lasting = key.isNotNull() & (F.col(f"{of}.until").isNull() | (F.col(f"{of}.since") < F.col(f"{of}.until")))
        return F.sort_array(F.collect_list(F.when(lasting, F.struct(
            key.alias("key"), F.col(f"{of}.since"), F.col(f"{of}.until"), value.alias("value")))))

    stations = running.groupBy("station_id").agg(
        spans("_all", truncated_mean("_all.total", "_all.n"), F.lit(0)).alias("_days"),
        spans("_weekday", truncated_mean("_weekday.total", "_weekday.n"), F.col("day_of_week")).alias("_weekdays"),
        spans("_week", F.col("_week.total"), F.col("week")).alias("_weeks"))
    day = F.col("_day.since")
    return (stations.select("station_id", "_weekdays", "_weeks", F.explode("_days").alias("_day"))
            .select("station_id", day.alias("date"), F.col("_day.value").alias("daily_avg"), _holding("_weekdays", day).alias("day_of_week_avg"),
                    _holding("_weeks", day).alias("weekly_total"), F.date_format(day, "yyyy-MM-dd").alias("updated_to")))


def calendar_columns(facts: DataFrame, origin=DEFAULT_ORIGIN) -> DataFrame:
    """Noon timestamp, week index and ISO weekday of each fact's date."""
    week = week_index(F.col("date"), origin)
    return facts.select("_id", "date", noon(F.col("date")).alias("noon"), week.alias("week"),
                        iso_weekday(F.col("date")).alias("iso_weekday"),
                        (week == F.col("week")).alias("week_matches"))


def restart_duplicates(docs_typed: DataFrame) -> DataFrame:
    """Facts stored more than once, equal in every value but the document id."""
    keys = ["station_id", "station_name", "date", "total_transits", "day_of_week", "week"]
    return (docs_typed.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))
