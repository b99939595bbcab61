"""Station lookup and dashboard jobs over the stored facts and request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import lookup, series, stats
from ..session import fresh_location
from ..sources import store
from ..sources.tables import read_station_requests, read_transit_docs
from .statistics import DAILY_AVERAGE_SQL, READ_DAILY_SQL


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.stored_facts(read_transit_docs(spark, tables_dir))


def _resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.resolve_requests(read_station_requests(spark, tables_dir),
                                   _facts(spark, tables_dir))


def resolve_station_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _resolved(spark, tables_dir).select("request_id", "station_id", "known")


def rejected_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.rejected_requests(read_station_requests(spark, tables_dir))


def station_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.station_ids(_facts(spark, tables_dir))


def station_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.station_list(_facts(spark, tables_dir))


def station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.station_names(_facts(spark, tables_dir))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.date_bounds(_facts(spark, tables_dir))


def station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.station_summary(_facts(spark, tables_dir))


def station_transits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.station_transits(_facts(spark, tables_dir), _resolved(spark, tables_dir))


def stats_for(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = _facts(spark, tables_dir)
    return lookup.stats_for(stats.station_stats(facts), _resolved(spark, tables_dir))


def station_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = _facts(spark, tables_dir)
    return lookup.station_documents(facts, stats.station_stats(facts), _resolved(spark, tables_dir))


def export_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Station documents as JSON lines, written to a folder and returned."""
    path = out_dir or fresh_location(spark, "station_documents")
    written = lookup.document_json(station_documents(spark, tables_dir))
    written.write.mode("overwrite").parquet(f"{path}/by_station")
    docs = spark.read.schema(written.schema).parquet(f"{path}/by_station")
    docs.select("json").write.mode("overwrite").text(f"{path}/json")
    return docs


def serve_station_documents(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """The whole lookup job.

    Resolves every request, builds the document of each requested station,
    publishes the documents as JSON lines under ``<out>/documents``, reports
    unusable requests under ``<out>/rejected_requests`` and returns one row
    per requested station with the number of requests it answers.
    """
    out = out_dir or fresh_location(spark, "serve_station_documents")
    requests = read_station_requests(spark, tables_dir)
    facts = _facts(spark, tables_dir)
    resolved = lookup.resolve_requests(requests, facts)
    docs = lookup.station_documents(facts, stats.station_stats(facts), resolved)
    served = lookup.requested_stations(resolved).join(docs, "station_id", "left").select(
        "station_id", "requests", "known", "transits", "stats")
    served.write.mode("overwrite").parquet(f"{out}/served")
    result = spark.read.schema(served.schema).parquet(f"{out}/served")
    lookup.document_json(result).select("json").write.mode("overwrite").text(f"{out}/documents")
    lookup.rejected_requests(requests).write.mode("overwrite").parquet(f"{out}/rejected_requests")
    return result


def daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.daily_series(_facts(spark, tables_dir))


def weekday_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.weekday_series(_facts(spark, tables_dir))


def weekly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.weekly_series(_facts(spark, tables_dir))


def build_chart_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every station's series written as one long table partitioned by series."""
    path = out_dir or fresh_location(spark, "chart_series")
    table = series.chart_series(_facts(spark, tables_dir))
    table.write.mode("overwrite").partitionBy("series").parquet(path)
    return spark.read.schema(table.schema).parquet(path).select(
        "station_id", "series", "position", "label", "value")




# Reference SQL (DuckDB, over the input tables registered as views under their
# names) stating what the queries above return, in their plain formulation.

STATION_IDS_SQL = """
SELECT DISTINCT CAST(station_id AS BIGINT) AS station_id
FROM transit_docs WHERE station_id IS NOT NULL
"""

STATION_LIST_SQL = f"""
WITH ids AS ({STATION_IDS_SQL})
SELECT station_id, row_number() OVER (ORDER BY station_id) AS position,
       row_number() OVER (ORDER BY station_id) = 1 AS is_default
FROM ids
"""

STATION_NAMES_SQL = f"""
WITH facts AS ({READ_DAILY_SQL})
SELECT station_id,
       first(station_name ORDER BY ("date" IS NULL), "date", (station_name IS NULL), station_name)
         AS station_name
FROM facts WHERE station_id IS NOT NULL GROUP BY station_id
"""

DATE_BOUNDS_SQL = f"""
WITH facts AS ({READ_DAILY_SQL})
SELECT station_id, min("date") AS first_date, max("date") AS last_date
FROM facts WHERE station_id IS NOT NULL GROUP BY station_id
"""

STATION_SUMMARY_SQL = f"""
WITH names AS ({STATION_NAMES_SQL}), bounds AS ({DATE_BOUNDS_SQL}),
facts AS ({READ_DAILY_SQL}),
counts AS (SELECT station_id, count(*) AS facts FROM facts
           WHERE station_id IS NOT NULL GROUP BY station_id)
SELECT n.station_id, n.station_name, b.first_date, b.last_date, c.facts,
       strftime(b.last_date, '%d/%m/%y') AS updated_label
FROM names n JOIN bounds b USING (station_id) JOIN counts c USING (station_id)
"""

RESOLVE_STATION_REQUESTS_SQL = """
WITH parsed AS (
  SELECT request_id, regexp_replace(station_param, '^\\s+|\\s+$', '', 'g') AS p
  FROM station_requests),
resolved AS (
  SELECT request_id,
         CASE WHEN regexp_full_match(p, '[0-9]+(\\.0*)?')
              THEN TRY_CAST(regexp_extract(p, '^[0-9]+') AS BIGINT) END AS station_id
  FROM parsed),
known AS (SELECT DISTINCT CAST(station_id AS BIGINT) AS station_id FROM transit_docs
          WHERE station_id IS NOT NULL)
SELECT r.request_id, r.station_id, k.station_id IS NOT NULL AS known
FROM resolved r LEFT JOIN known k ON r.station_id = k.station_id
"""

REJECTED_REQUESTS_SQL = f"""
WITH resolved AS ({RESOLVE_STATION_REQUESTS_SQL})
SELECT q.request_id, q.requested_at, q.station_param
FROM station_requests q JOIN resolved r USING (request_id)
WHERE r.station_id IS NULL
"""

STATION_TRANSITS_SQL = f"""
WITH facts AS ({READ_DAILY_SQL}), resolved AS ({RESOLVE_STATION_REQUESTS_SQL})
SELECT * FROM facts
WHERE station_id IN (SELECT station_id FROM resolved WHERE station_id IS NOT NULL)
"""

WEEKDAY_SERIES_SQL = f"""
WITH facts AS ({READ_DAILY_SQL}),
w AS (SELECT station_id, day_of_week, CAST(trunc(avg(total_transits)) AS BIGINT) AS "avg"
      FROM facts WHERE station_id IS NOT NULL AND day_of_week IS NOT NULL
      GROUP BY station_id, day_of_week)
SELECT station_id, day_of_week,
       row_number() OVER (PARTITION BY station_id ORDER BY day_of_week) AS position,
       CASE WHEN day_of_week BETWEEN 1 AND 7
            THEN (['lun', 'mar', 'mer', 'gio', 'ven', 'sab', 'dom'])[day_of_week] END AS label,
       "avg"
FROM w
"""

WEEKLY_SERIES_SQL = f"""
WITH facts AS ({READ_DAILY_SQL}),
w AS (SELECT station_id, week, CAST(sum(total_transits) AS BIGINT) AS total
      FROM facts WHERE station_id IS NOT NULL AND week IS NOT NULL GROUP BY station_id, week)
SELECT station_id, week,
       row_number() OVER (PARTITION BY station_id ORDER BY week) AS position,
       strftime(greatest(DATE '2025-01-01', DATE '2024-12-30' + 7 * (week - 1)), '%d/%m/%y')
         || ' - ' || strftime(DATE '2024-12-30' + 7 * week - 1, '%d/%m/%y') AS label,
       total
FROM w
"""

DAILY_SERIES_SQL = f"""
WITH facts AS ({READ_DAILY_SQL}), averages AS ({DAILY_AVERAGE_SQL})
SELECT f._id, f.station_id,
       row_number() OVER (PARTITION BY f.station_id
                          ORDER BY f."date" NULLS LAST, f._id NULLS LAST) AS position,
       f."date", strftime(f."date", '%d/%m/%y') AS label, f.total_transits,
       coalesce(a.daily_avg, 0) AS avg_line
FROM facts f LEFT JOIN averages a USING (station_id)
WHERE f.station_id IS NOT NULL
"""
