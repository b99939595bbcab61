"""Jobs that show how traffic develops: comparisons, unusual days, forecasts, groups, history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import stats, trends
from ..session import fresh_location, written
from .statistics import READ_DAILY_SQL, WEEKDAY_AVERAGE_SQL, facts


def weekly_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.weekly_comparison(facts(spark, tables_dir))


def unusual_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.unusual_days(facts(spark, tables_dir))


def forecast_counts(spark: SparkSession, tables_dir: str, forecast_path: str | None = None) -> DataFrame:
    """Test a forecast on the last stored week, and write one for the week after to ``forecast_path``.

    The weight of the network's pattern is chosen on the week before the tested one, so the test days
    change nothing about their own predictions.
    """
    counts = written(trends.daily_counts(facts(spark, tables_dir)), "daily_counts")
    last = counts.agg(F.max("date")).first()[0]
    if last is None:
        return spark.createDataFrame([], "station_id long, date date, predicted double, actual long")
    first = last - dt.timedelta(days=6)
    days = trends.best_pattern_days(counts, first - dt.timedelta(days=7))
    ahead = trends.WeekdayForecast(counts).predict(last + dt.timedelta(days=1), {"predicted": days})
    ahead.write.mode("overwrite").parquet(forecast_path or fresh_location(spark, "forecast"))
    tested = trends.WeekdayForecast(counts.where(F.col("date") < F.lit(first))).predict(first, {"predicted": days})
    return trends.with_actual(tested, counts).select("station_id", "date", "predicted", F.col("actual").cast("long").alias("actual"))


def station_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.station_groups(written(trends.week_profiles(facts(spark, tables_dir)), "week_profiles"))


def stats_history(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Write every station's statistics as they stood after each stored day, and return them."""
    path = history_path or fresh_location(spark, "stats_history")
    history = stats.stats_history(facts(spark, tables_dir)).select(
        "station_id", "date", "daily_avg", "day_of_week_avg", "weekly_total", "updated_to")
    history.write.mode("overwrite").parquet(path)
    return spark.read.schema(history.schema).parquet(path)


# Reference SQL (DuckDB, over the input tables registered as views under their
# names) stating what the queries above return, in their plain formulation.

WEEKLY_COMPARISON_SQL = f"""
WITH facts AS ({READ_DAILY_SQL}),
weekly AS (
  SELECT station_id, week, CAST(trunc(sum(total_transits) / count(*)) AS BIGINT) AS "avg" FROM facts
  WHERE station_id <> 0 AND week IS NOT NULL AND total_transits IS NOT NULL GROUP BY ALL)
SELECT w.station_id, w.week, w."avg", p."avg" AS previous_avg,
       100 * CAST(w."avg" - p."avg" AS DOUBLE) / nullif(p."avg", 0) AS change_pct,
       rank() OVER (PARTITION BY w.week ORDER BY w."avg" DESC) AS rank
FROM weekly w LEFT JOIN weekly p ON p.station_id = w.station_id AND p.week = w.week - 1
"""

UNUSUAL_DAYS_SQL = f"""
WITH facts AS ({READ_DAILY_SQL}),
found AS (
  SELECT f.*, u."avg" AS usual FROM facts f JOIN ({WEEKDAY_AVERAGE_SQL}) u USING (station_id, day_of_week)
  WHERE station_id <> 0 AND "date" IS NOT NULL AND 100 * abs(total_transits - u."avg") > 30 * abs(u."avg")),
shared AS (SELECT "date", count(DISTINCT station_id) AS stations_that_day FROM found GROUP BY "date")
SELECT _id, station_id, station_name, "date", total_transits, usual,
       100 * CAST(total_transits - usual AS DOUBLE) / nullif(usual, 0) AS deviation_pct, stations_that_day
FROM found JOIN shared USING ("date")
"""

STATS_HISTORY_SQL = f"""
WITH facts AS ({READ_DAILY_SQL}),
known AS (SELECT * FROM facts WHERE station_id IS NOT NULL AND "date" IS NOT NULL),
days AS (SELECT DISTINCT station_id, "date" AS day FROM known),
past AS (SELECT d.day, k.* FROM days d JOIN known k ON k.station_id = d.station_id AND k."date" <= d.day),
by_weekday AS (
  SELECT station_id, day, day_of_week, CAST(trunc(avg(total_transits)) AS BIGINT) AS v FROM past
  WHERE day_of_week IS NOT NULL GROUP BY ALL),
by_week AS (
  SELECT station_id, day, week, CAST(sum(total_transits) AS BIGINT) AS v FROM past WHERE week IS NOT NULL GROUP BY ALL)
SELECT station_id, day AS "date", CAST(trunc(avg(total_transits)) AS BIGINT) AS daily_avg,
       coalesce((SELECT map_from_entries(list((CAST(day_of_week AS VARCHAR), v))) FROM by_weekday b
                 WHERE b.station_id = p.station_id AND b.day = p.day), MAP {{}}) AS day_of_week_avg,
       coalesce((SELECT map_from_entries(list((CAST(week AS VARCHAR), v))) FROM by_week b
                 WHERE b.station_id = p.station_id AND b.day = p.day), MAP {{}}) AS weekly_total,
       strftime(day, '%Y-%m-%d') AS updated_to
FROM past p GROUP BY station_id, day
"""
