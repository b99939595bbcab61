"""Jobs over the stored daily facts: typed reads, calendar columns, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import utc_date
from ..operators import stats
from ..session import fresh_location
from ..sources import store
from ..sources.tables import read_transit_docs


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts with declared types (document id kept)."""
    return store.stored_facts(read_transit_docs(spark, tables_dir))


def read_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts(spark, tables_dir)


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.calendar_columns(facts(spark, tables_dir))


def daily_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.daily_average(facts(spark, tables_dir))


def weekday_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.weekday_average(facts(spark, tables_dir))


def weekday_average_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.weekday_average_map(facts(spark, tables_dir))


def weekly_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.weekly_total(facts(spark, tables_dir))


def weekly_total_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.weekly_total_map(facts(spark, tables_dir))


def updated_to(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.updated_to(facts(spark, tables_dir))


def station_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station statistics over all stored facts (the central question)."""
    return stats.station_stats(facts(spark, tables_dir))


def restart_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts appended more than once by a restart (all values equal but the id)."""
    docs = read_transit_docs(spark, tables_dir).select(
        F.col("station_id").cast("bigint").alias("station_id"), "station_name",
        utc_date(F.col("date")).alias("date"),
        F.col("total_transits").cast("bigint").alias("total_transits"),
        "day_of_week", "week")
    return stats.restart_duplicates(docs)


def refresh_station_stats(spark: SparkSession, tables_dir: str,
                          stats_path: str | None = None) -> DataFrame:
    """Recompute statistics from all stored facts and replace the stats table."""
    path = stats_path or fresh_location(spark, "station_stats")
    store.write_stats(station_stats(spark, tables_dir), path)
    return store.read_stats(spark, path)


def stats_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the statistics, overwrite them with the same result, read them back."""
    path = fresh_location(spark, "station_stats")
    result = station_stats(spark, tables_dir)
    store.write_stats(result, path)
    store.write_stats(result, path)
    return store.read_stats(spark, path)


# Reference SQL (DuckDB, over the input tables registered as views under their
# names) stating what the queries above return, in their plain formulation.

READ_DAILY_SQL = """
SELECT _id,
       CAST(station_id AS BIGINT) AS station_id,
       station_name,
       CAST(timezone('UTC', "date") AS DATE) AS "date",
       CAST(total_transits AS BIGINT) AS total_transits,
       CASE WHEN regexp_full_match(day_of_week, '[+-]?[0-9]+')
            THEN TRY_CAST(day_of_week AS INTEGER) END AS day_of_week,
       week
FROM transit_docs
"""

DAILY_AVERAGE_SQL = f"""
WITH facts AS ({READ_DAILY_SQL})
SELECT station_id, CAST(trunc(avg(total_transits)) AS BIGINT) AS daily_avg
FROM facts WHERE station_id IS NOT NULL GROUP BY station_id
"""

WEEKDAY_AVERAGE_SQL = f"""
WITH facts AS ({READ_DAILY_SQL})
SELECT station_id, day_of_week, CAST(trunc(avg(total_transits)) AS BIGINT) AS "avg"
FROM facts WHERE station_id IS NOT NULL AND day_of_week IS NOT NULL
GROUP BY station_id, day_of_week
"""

WEEKLY_TOTAL_SQL = f"""
WITH facts AS ({READ_DAILY_SQL})
SELECT station_id, week, CAST(sum(total_transits) AS BIGINT) AS total
FROM facts WHERE station_id IS NOT NULL AND week IS NOT NULL
GROUP BY station_id, week
"""

UPDATED_TO_SQL = f"""
WITH facts AS ({READ_DAILY_SQL})
SELECT station_id, strftime(max("date"), '%Y-%m-%d') AS updated_to
FROM facts WHERE station_id IS NOT NULL GROUP BY station_id
"""

CALENDAR_COLUMNS_SQL = f"""
WITH facts AS ({READ_DAILY_SQL}),
cal AS (
  SELECT _id, "date", CAST("date" AS TIMESTAMP) + INTERVAL 12 HOUR AS noon,
         CAST(greatest(1, floor(date_diff('day', DATE '2024-12-30', "date") / 7) + 1) AS INTEGER)
           AS computed_week,
         CAST(isodow("date") AS INTEGER) AS iso_weekday, week AS stored_week
  FROM facts)
SELECT _id, "date", noon, computed_week AS week, iso_weekday,
       computed_week = stored_week AS week_matches
FROM cal
"""

RESTART_DUPLICATES_SQL = """
SELECT CAST(station_id AS BIGINT) AS station_id, station_name,
       CAST(timezone('UTC', "date") AS DATE) AS "date",
       CAST(total_transits AS BIGINT) AS total_transits, day_of_week, week,
       count(*) AS copies
FROM transit_docs
GROUP BY ALL
HAVING count(*) >= 2
"""
