"""The fact and statistics stores: stored documents, daily_transits, station_stats.

Both tables are versioned (see ``versions``): writing days replaces them as a whole,
so writing a day again never adds a copy, and readers see the old or the new state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.calendar import utc_date
from ..functions.parsing import parse_signed_int
from .versions import VersionedStore

FACT_COLUMNS = [f.name for f in schemas.DAILY_FACT.fields]
STATS_COLUMNS = [f.name for f in schemas.STATION_STATS.fields]


def stored_facts(docs: DataFrame) -> DataFrame:
    """Stored fact documents with declared types and the noon timestamp as a date."""
    return docs.select(
        "_id",
        F.col("station_id").cast("bigint").alias("station_id"),
        "station_name",
        utc_date(F.col("date")).alias("date"),
        F.col("total_transits").cast("bigint").alias("total_transits"),
        parse_signed_int(F.col("day_of_week"), "int", plus=True).alias("day_of_week"),
        F.col("week").cast("int").alias("week"))


def write_daily(facts: DataFrame, path: str) -> None:
    """Replace the days that ``facts`` has in the table of daily facts under ``path``."""
    tables = VersionedStore(facts.sparkSession, path)
    tables.publish(tables.write_days("daily_transits", facts.select(*FACT_COLUMNS)))


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """The table of daily facts under ``path``."""
    return VersionedStore(spark, path).read_days("daily_transits", schemas.DAILY_FACT)


def write_stats(stats: DataFrame, path: str) -> None:
    """Replace the whole table of station statistics under ``path``."""
    tables = VersionedStore(stats.sparkSession, path)
    tables.publish(tables.write("station_stats", stats.select(*STATS_COLUMNS)))


def read_stats(spark: SparkSession, path: str) -> DataFrame:
    return VersionedStore(spark, path).read("station_stats", schemas.STATION_STATS)
