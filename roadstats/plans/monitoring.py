"""Data-quality jobs over the stored daily facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import gating, messages, monitoring
from ..operators.common import bounded_local
from .log import decoded_log
from .statistics import READ_DAILY_SQL, facts


def station_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days on which a station reported nothing, within its span."""
    return monitoring.station_gaps(facts(spark, tables_dir))


def network_daily_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting stations and total count of the whole network, per day."""
    return monitoring.network_daily_total(facts(spark, tables_dir))


def fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts against the facts the log releases, per station and day.

    Compared days: the days the log releases (origin: its earliest well-formed
    reading) that lie within the stored facts' first and last date. The log is
    parsed once; its released days and the stored date span are bounded
    (one row per calendar day, and one row).
    """
    decoded = decoded_log(spark, tables_dir)
    readings = messages.good_readings(decoded)
    markers = gating.local_markers(messages.parse_markers(decoded))
    origin = bounded_local(gating.origin_frame(readings))[0]
    released = bounded_local(gating.released_days(gating.day_completeness(markers), origin))[0]
    stored = facts(spark, tables_dir).where(F.col("date").isNotNull())
    span = stored.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi")).first()
    days = released.where(F.col("date").between(F.lit(span["_lo"]), F.lit(span["_hi"])))
    log_facts = gating.released_facts(gating.classify_readings(readings, markers, origin, released))
    return monitoring.reconcile_facts(stored, log_facts, days)


# Reference SQL (DuckDB, over the input tables registered as views under their
# names) stating what the queries above return, in their plain formulation.

STATION_GAPS_SQL = f"""
WITH facts AS ({READ_DAILY_SQL}),
days AS (SELECT DISTINCT station_id, "date" FROM facts
         WHERE station_id IS NOT NULL AND station_id <> 0 AND "date" IS NOT NULL),
runs AS (SELECT station_id, "date",
                lead("date") OVER (PARTITION BY station_id ORDER BY "date") AS next_date
         FROM days)
SELECT station_id, "date" + 1 AS gap_start, next_date - 1 AS gap_end,
       CAST(next_date - "date" - 1 AS INTEGER) AS missing_days
FROM runs WHERE next_date - "date" > 1
"""

NETWORK_DAILY_TOTAL_SQL = f"""
WITH facts AS ({READ_DAILY_SQL}),
tagged AS (SELECT *, coalesce(station_id <> 0, false) AS real FROM facts)
SELECT "date",
       count(DISTINCT CASE WHEN real THEN station_id END) AS stations,
       count(*) FILTER (WHERE real) AS facts,
       CAST(coalesce(sum(total_transits) FILTER (WHERE real), 0) AS BIGINT) AS total_transits,
       count(*) FILTER (WHERE NOT real) AS unassigned_facts,
       CAST(coalesce(sum(total_transits) FILTER (WHERE NOT real), 0) AS BIGINT)
         AS unassigned_transits
FROM tagged GROUP BY "date"
"""
