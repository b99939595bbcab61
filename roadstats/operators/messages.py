"""Log messages: decoding, end-of-day markers, reading payloads and rejects.

A reading's value is the comma CSV line of a shard file
(``dd/MM/yyyy,weekday,station,name,count``, the name quoted when it holds ','
or '"'); a marker's value is ``END_OF_DAY:<dd/MM/yyyy>, <producer>``. Payloads
are split with quote awareness, so a name holding a comma never shifts the
count field; anything malformed is reported instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import parse_day_first, parse_signed_int
from ..functions.text import split_fields, utf8_text

MARKER_PREFIX = "END_OF_DAY:"
PRODUCER_SEPARATOR = ", "
READING_FIELDS = 5


def decode_envelope(log: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text, with partition, offset and the message kind."""
    value = utf8_text(F.col("value"))
    decoded = log.select("partition", "offset", utf8_text(F.col("key")).alias("key_text"),
                         value.alias("value_text"))
    kind = (F.when(F.col("value_text").isNull(), F.lit("empty"))
            .when(F.col("value_text").startswith(MARKER_PREFIX), F.lit("marker"))
            .otherwise(F.lit("reading")))
    return decoded.withColumn("kind", kind)


READING_COLUMNS = ["date", "day_of_week", "station_id", "station_name", "total_transits"]
REJECT_COLUMNS = ["partition", "offset", "key_text", "value_text", "reason"]


def parse_log(decoded: DataFrame) -> DataFrame:
    """Every message with its reading fields, marker fields and reject reason.

    One projection parses the whole log in one scan. Fields of the other kind
    are null, and so are the fields of a malformed reading (``ok`` is false).
    """
    is_reading, is_marker = F.col("kind") == "reading", F.col("kind") == "marker"
    rest = F.substring(F.col("value_text"), len(MARKER_PREFIX) + 1, 1 << 30)
    at = F.locate(PRODUCER_SEPARATOR, rest)
    split = decoded.select(
        *decoded.columns,
        F.when(is_reading, split_fields(F.col("value_text"), ",")).alias("_f"),
        F.when(is_marker, F.when(at > 0, F.substring(rest, F.lit(1), at - 1)).otherwise(rest)).alias("marker_text"),
        F.when(is_marker & (at > 0), F.substring(rest, at + len(PRODUCER_SEPARATOR), F.lit(1 << 30))).alias("producer"))
    f = [F.get(F.col("_f"), i) for i in range(READING_FIELDS)]
    typed = split.select(
        *decoded.columns, "marker_text", "producer",
        parse_day_first(F.col("marker_text"), padded=True).alias("marker_date"),
        (F.size("_f") == READING_FIELDS).alias("_five"),
        parse_day_first(f[0], padded=True).alias("date"),
        parse_signed_int(f[1], "int").alias("day_of_week"),
        parse_signed_int(f[2], "bigint").alias("station_id"),
        f[3].alias("station_name"),
        parse_signed_int(f[4], "bigint").alias("total_transits"))
    ok = (F.col("_five") & F.col("date").isNotNull() & F.col("day_of_week").isNotNull()
          & F.col("station_id").isNotNull() & F.col("total_transits").isNotNull())
    typed = typed.withColumn("ok", F.when(is_reading, ok))
    reason = (F.when(F.col("kind") == "empty", F.lit("empty"))
              .when(is_reading & ~F.col("ok"), F.lit("bad_reading"))
              .when(is_marker & F.col("marker_date").isNull(), F.lit("bad_marker")))
    return typed.select(*decoded.columns,
                        *[F.when(F.col("ok"), F.col(c)).alias(c) for c in READING_COLUMNS],
                        "ok", "marker_text", "producer", "marker_date", reason.alias("reason"))


# What gating and classifying need of a parsed message; the texts stay behind.
GATE_COLUMNS = ["partition", "offset", "kind", *READING_COLUMNS, "ok", "marker_text", "producer", "marker_date"]


def parse_markers(decoded: DataFrame) -> DataFrame:
    """End-of-day markers with the marked text, producer and date."""
    return markers_of(parse_log(decoded))


def parse_readings(decoded: DataFrame) -> DataFrame:
    """Typed readings from non-marker messages; ``ok`` false when malformed."""
    return (parse_log(decoded).where(F.col("kind") == "reading")
            .select("partition", "offset", *READING_COLUMNS, "ok"))


def good_readings(decoded: DataFrame) -> DataFrame:
    return readings_of(parse_log(decoded))


def payload_rejects(decoded: DataFrame) -> DataFrame:
    """Messages that are neither well-formed readings nor dated markers."""
    return rejects_of(parse_log(decoded))


def readings_for_day(decoded: DataFrame, day) -> DataFrame:
    """Well-formed readings of one day, whatever their status against markers."""
    # A cheap look for the date's text spares parsing the messages of all other days.
    named = decoded.where(F.contains(F.col("value_text"), F.date_format(F.lit(day), "dd/MM/yyyy")))
    return good_readings(named).where(F.col("date") == F.lit(day))


def readings_of(parsed: DataFrame) -> DataFrame:
    """Well-formed readings of a parsed log."""
    return (parsed.where((F.col("kind") == "reading") & F.col("ok"))
            .select("partition", "offset", *READING_COLUMNS))


def markers_of(parsed: DataFrame) -> DataFrame:
    """Markers of a parsed log, as ``parse_markers`` gives them."""
    return (parsed.where(F.col("kind") == "marker")
            .select("partition", "offset", "marker_text", "producer",
                    F.col("marker_date").alias("date")))


def rejects_of(parsed: DataFrame) -> DataFrame:
    """Payload rejects of a parsed log, as ``payload_rejects`` gives them."""
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
