"""Jobs over the message log: decoding, parsing, gating and classification."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import gating, messages
from ..operators.common import bounded_local
from ..operators.common import global_position
from ..session import fresh_location, written
from ..sources.tables import read_traffic_log

DEFAULT_DAY = dt.date(2025, 3, 10)


def decoded_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decode_envelope(read_traffic_log(spark, tables_dir))


def decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_log(spark, tables_dir)


def parse_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.parse_markers(decoded_log(spark, tables_dir))


def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.parse_readings(decoded_log(spark, tables_dir))


def payload_rejects(spark: SparkSession, tables_dir: str,
                    quarantine_path: str | None = None) -> DataFrame:
    """Malformed messages, written to a quarantine table and returned."""
    path = quarantine_path or fresh_location(spark, "payload_rejects")
    rejects = messages.payload_rejects(decoded_log(spark, tables_dir))
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def readings_for_day(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    return messages.readings_for_day(decoded_log(spark, tables_dir), day)


def day_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gating.day_completeness(parse_markers(spark, tables_dir))


def log_high_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gating.log_high_water(read_traffic_log(spark, tables_dir))


def gated_log(decoded: DataFrame, origin: dt.date | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The parsed log with its markers, origin and released days.

    Every message is parsed once and written; all else is read from the result.
    """
    parsed = written(messages.parse_log(decoded).select(*messages.GATE_COLUMNS), "parsed_log")
    markers = gating.local_markers(messages.markers_of(parsed))
    origin_df = bounded_local(gating.origin_frame(messages.readings_of(parsed), origin))[0]
    return parsed, markers, origin_df, bounded_local(gating.released_days(gating.day_completeness(markers), origin_df))[0]


def released_days(spark: SparkSession, tables_dir: str, origin: dt.date | None = None) -> DataFrame:
    return gated_log(decoded_log(spark, tables_dir), origin)[3]


def classified_readings(spark: SparkSession, tables_dir: str,
                        origin: dt.date | None = None) -> DataFrame:
    parsed, markers, origin_df, released = gated_log(decoded_log(spark, tables_dir), origin)
    return gating.classify_readings(messages.readings_of(parsed), markers, origin_df, released)


def ingest_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every day in the log, whether it is released and, if not, which producers and which day it waits for."""
    parsed, markers, origin_df, released = gated_log(decoded_log(spark, tables_dir))
    return gating.ingest_backlog(messages.readings_of(parsed), markers, released, origin_df)


def restart_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every log partition, where a restarted ingest must begin and how much of the log may expire."""
    parsed, markers, origin_df, released = gated_log(decoded_log(spark, tables_dir))
    classified = gating.classify_readings(messages.readings_of(parsed), markers, origin_df, released)
    return gating.restart_offsets(parsed, classified, released, origin_df)


def reading_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gating.reading_status(classified_readings(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Readings that came after their day closed, written to a report table."""
    path = report_path or fresh_location(spark, "late_readings")
    late = gating.late_readings(classified_readings(spark, tables_dir))
    late.write.mode("overwrite").parquet(path)
    return spark.read.schema(late.schema).parquet(path)


def late_reading_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late readings counted per log partition and day, with their greatest lateness."""
    return gating.late_reading_summary(classified_readings(spark, tables_dir))


def marker_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gating.marker_summary(parse_markers(spark, tables_dir))


def released_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gating.released_facts(classified_readings(spark, tables_dir))


def lower_median_offset(log: DataFrame) -> int | None:
    """The lower median of all offsets, found with a distributed global sort."""
    n = log.count()
    if n == 0:
        return None
    ranked = global_position(log.select("partition", "offset"), ["offset", "partition"], "_pos")
    return ranked.where(F.col("_pos") == (n + 1) // 2).first()["offset"]


def read_log_from_offset(spark: SparkSession, tables_dir: str,
                         from_offset: int | None = None) -> DataFrame:
    """Messages at or after ``from_offset`` (default: the lower median offset)."""
    log = read_traffic_log(spark, tables_dir)
    if from_offset is None:
        from_offset = lower_median_offset(log)
    if from_offset is None:
        log = log.limit(0)
    else:
        log = log.where(F.col("offset") >= F.lit(from_offset))
    decoded = messages.decode_envelope(log)
    return decoded.select("partition", "offset", "key_text", "value_text")


# Reference SQL (DuckDB, over the input tables registered as views under their
# names) stating what the queries above return, in their plain formulation.

LOG_HIGH_WATER_SQL = """
SELECT "partition", max("offset") AS max_offset, min("offset") AS min_offset,
       count(*) AS messages
FROM traffic_log GROUP BY "partition"
"""

PARSE_MARKERS_SQL = """
WITH m AS (
  SELECT "partition", "offset", substr(decode("value"), 12) AS rest
  FROM traffic_log WHERE starts_with(decode("value"), 'END_OF_DAY:')),
s AS (
  SELECT "partition", "offset",
         CASE WHEN strpos(rest, ', ') > 0 THEN substr(rest, 1, strpos(rest, ', ') - 1)
              ELSE rest END AS marker_text,
         CASE WHEN strpos(rest, ', ') > 0 THEN substr(rest, strpos(rest, ', ') + 2) END
           AS producer
  FROM m)
SELECT "partition", "offset", marker_text, producer,
       CASE WHEN regexp_full_match(marker_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(marker_text, '%d/%m/%Y') AS DATE) END AS "date"
FROM s
"""

DAY_COMPLETENESS_SQL = f"""
WITH markers AS ({PARSE_MARKERS_SQL}),
dated AS (SELECT * FROM markers WHERE "date" IS NOT NULL),
total AS (SELECT count(DISTINCT producer) AS producers FROM dated)
SELECT "date", count(DISTINCT producer) AS producers_seen, count(*) AS markers,
       count(DISTINCT producer) = (SELECT producers FROM total) AS complete
FROM dated GROUP BY "date"
"""

MARKER_SUMMARY_SQL = f"""
WITH markers AS ({PARSE_MARKERS_SQL})
SELECT "partition", producer, marker_text, max("date") AS "date", count(*) AS markers,
       min("offset") AS first_offset, max("offset") AS last_offset, count(*) > 1 AS repeated
FROM markers GROUP BY "partition", producer, marker_text
"""
