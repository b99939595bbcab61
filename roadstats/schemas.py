"""Declared schemas of the inputs, stored tables and documents."""

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DateType, IntegerType,
                               LongType, MapType, StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)

# Raw exports, one row per text line of a ';'-separated file.
EXPORT_LINES = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

# Message log as read from the broker (same columns as Spark's Kafka source,
# with timestampType spelled timestamp_type).
TRAFFIC_LOG = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestamp_type", IntegerType()),
])

# Daily facts as exported from the document store.
TRANSIT_DOCS = StructType([
    StructField("_id", StringType()),
    StructField("station_id", IntegerType()),
    StructField("station_name", StringType()),
    StructField("date", TimestampType()),
    StructField("total_transits", IntegerType()),
    StructField("day_of_week", StringType()),
    StructField("week", IntegerType()),
])

# Daily facts that a second store took from the message log.
INGESTED_DOCS = StructType([StructField("station_id", LongType()) if f.name == "station_id" else f for f in TRANSIT_DOCS.fields])

# Lookups made against the station endpoint.
STATION_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("requested_at", TimestampType()),
    StructField("station_param", StringType()),
    StructField("client_id", StringType()),
])

# One stored daily fact (the daily_transits table).
DAILY_FACT = StructType([
    StructField("station_id", LongType()),
    StructField("station_name", StringType()),
    StructField("date", DateType()),
    StructField("total_transits", LongType()),
    StructField("day_of_week", IntegerType()),
    StructField("week", IntegerType()),
])

# One row of the station_stats table.
STATION_STATS = StructType([
    StructField("station_id", LongType()),
    StructField("daily_avg", LongType()),
    StructField("day_of_week_avg", MapType(StringType(), LongType())),
    StructField("weekly_total", MapType(StringType(), LongType())),
    StructField("updated_to", StringType()),
])

# Sums behind the statistics, by station, station and weekday, or station and week (``_gid`` tells which).
STAT_PARTIALS = StructType([
    StructField("station_id", LongType()),
    StructField("day_of_week", IntegerType()),
    StructField("week", IntegerType()),
    StructField("_s", LongType()),
    StructField("_c", LongType()),
    StructField("_last", DateType()),
    StructField("_gid", LongType()),
])

# A station document: facts and statistics nested under the id.
STATION_DOCUMENT = StructType([
    StructField("station_id", LongType()),
    StructField("transits", ArrayType(DAILY_FACT)),
    StructField("stats", ArrayType(STATION_STATS)),
])

# Rows of a shard file (comma CSV with a header), as declared when read back.
SHARD_ROW = StructType([
    StructField("date", DateType()),
    StructField("day_of_week", IntegerType()),
    StructField("station_id", LongType()),
    StructField("station_name", StringType()),
    StructField("total_transits", LongType()),
])

# Column names of a shard file's header, in file order.
SHARD_HEADER = ["Giorno", "N Giorno Settimana", "Postazione", "Strada", "Transiti - Totale"]

# A log message ready to publish.
LOG_MESSAGE = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
])

__all__ = [
    "EXPORT_LINES", "TRAFFIC_LOG", "TRANSIT_DOCS", "INGESTED_DOCS", "STAT_PARTIALS", "STATION_REQUESTS", "DAILY_FACT",
    "STATION_STATS", "STATION_DOCUMENT", "SHARD_ROW", "SHARD_HEADER", "LOG_MESSAGE",
    "BooleanType", "TimestampNTZType",
]
