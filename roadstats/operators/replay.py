"""Turning shards into a message log: encoded readings and end-of-day markers.

Readings are keyed by station id and carry the shard file's CSV line. Each
shard's producer marks a day as ended with ``END_OF_DAY:<dd/MM/yyyy>,
Sensor<shard>``. ``day_markers`` marks every day from the origin to the last
day for every shard (so the last day and days a shard lacks are closed too);
``day_markers_reference`` reproduces a producer that marks a day only when its
date changes. The log orders messages by date, readings before markers, and
numbers them with a distributed global ranking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import DEFAULT_ORIGIN
from ..functions.text import csv_quote
from .common import global_position, position_within

MARKER_KEY = "SYSTEM"
PRODUCER_PREFIX = "Sensor"


def reading_value(date: Column, day_of_week: Column, station_id: Column, name: Column,
                  total: Column) -> Column:
    """``dd/MM/yyyy,weekday,station,name,count`` with the name quoted when needed.

    A missing value is an empty field, so there are always five.
    """
    fields = [F.date_format(date, "dd/MM/yyyy"), day_of_week.cast("string"),
              station_id.cast("string"), csv_quote(name), total.cast("string")]
    return F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields])


def marker_value(date: Column, shard: Column) -> Column:
    return F.concat(F.lit("END_OF_DAY:"), F.date_format(date, "dd/MM/yyyy"),
                    F.lit(", " + PRODUCER_PREFIX), shard.cast("string"))


def encode_readings(sharded: DataFrame) -> DataFrame:
    """One message per sharded row: key = station id, value = its CSV line."""
    return sharded.select(
        *[c for c in ("file_name", "line_no") if c in sharded.columns], "shard", "date",
        "station_id",
        F.col("station_id").cast("string").alias("key"),
        reading_value(F.col("date"), F.col("day_of_week"), F.col("station_id"),
                      F.col("station_name"), F.col("total_transits")).alias("value"))


def day_markers(sharded: DataFrame, origin: dt.date = DEFAULT_ORIGIN, k: int | None = None) -> DataFrame:
    """A marker for every shard and every day from origin to the last day of any shard.

    With ``k`` all shards from 1 to k have markers, also those without rows.
    """
    shards = sharded.select("shard").distinct()
    if k is not None:
        shards = sharded.sparkSession.range(1, k + 1).select(F.col("id").cast("int").alias("shard"))
    last = sharded.agg(F.max("date").alias("_last")).withColumn("_one", F.lit(1))
    days = (shards.withColumn("_one", F.lit(1)).join(F.broadcast(last), "_one")
            .where(F.col("_last") >= F.lit(origin))
            .select("shard", F.explode(F.sequence(F.lit(origin), F.col("_last"))).alias("date")))
    return days.select("shard", "date", F.lit(MARKER_KEY).alias("key"),
                       marker_value(F.col("date"), F.col("shard")).alias("value"))


def day_markers_reference(sharded: DataFrame, origin: dt.date = DEFAULT_ORIGIN) -> DataFrame:
    """Markers of a producer that marks its current date only when the date changes.

    Walking a shard's distinct dates in order from ``current = origin``, each
    date different from ``current`` emits a marker for ``current``. The window
    runs over distinct (shard, date) pairs only.
    """
    dates = sharded.select("shard", "date").where(F.col("date").isNotNull()).distinct()
    by_date = Window.partitionBy("shard").orderBy("date")
    emitted = (dates.withColumn("_marked", F.coalesce(F.lag("date").over(by_date), F.lit(origin)))
               .where(F.col("date") != F.col("_marked")))
    return emitted.select(
        "shard", F.row_number().over(by_date).cast("bigint").alias("seq"),
        F.col("_marked").alias("date"), F.lit(MARKER_KEY).alias("key"),
        marker_value(F.col("_marked"), F.col("shard")).alias("value"))


def _messages(readings: DataFrame, markers: DataFrame) -> DataFrame:
    """Readings and markers together; ``_kind`` puts a day's markers after its readings."""
    r = readings.select("date", F.lit(0).alias("_kind"), "station_id", "value", "shard", "key")
    m = markers.select("date", F.lit(1).alias("_kind"), F.lit(None).cast("bigint")
                       .alias("station_id"), "value", "shard", "key")
    return r.unionByName(m)


def producer_logs(readings: DataFrame, markers: DataFrame) -> DataFrame:
    """Each shard's messages in a log partition of its own, numbered from 0 by date."""
    numbered = position_within(_messages(readings, markers), ["shard"], ["date", "_kind", "station_id", "value"], "_pos",
                               broadcast_groups=True)
    return numbered.select((F.col("shard") - 1).cast("int").alias("partition"), (F.col("_pos") - 1).alias("offset"), "key", "value")


def message_log(readings: DataFrame, markers: DataFrame, partition: int = 0,
                from_offset: int = 0) -> DataFrame:
    """All messages in one partition, by date, readings (by station, value)
    before markers (by shard), numbered from 0; those at or after ``from_offset``."""
    numbered = global_position(_messages(readings, markers),
                               ["date", "_kind", "station_id", "value", "shard"], "_pos")
    return (numbered.select(F.lit(partition).cast("int").alias("partition"),
                            (F.col("_pos") - 1).alias("offset"), "key", "value")
            .where(F.col("offset") >= from_offset))
