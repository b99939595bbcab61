"""The whole project in one run: exports to two producers' logs to daily facts and statistics.

The ingest remembers, for each log partition, where the first message of a day
lies that is not released yet. It reads on from there, so it needs no other
memory of open days and can be stopped anywhere. What it has released and
where to read on become current together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from .. import schemas
from ..functions.calendar import DEFAULT_ORIGIN
from ..operators import cleaning, gating, messages, replay, sharding, stats
from ..session import fresh_location, written
from ..sources import log as logsink
from ..sources.tables import read_export_lines
from ..sources.versions import VersionedStore
from .ingest import DAILY, DAY, PARTIALS, STATS

PRODUCERS = 2
OFFSETS = "log_offsets"
OFFSET = StructType([StructField("partition", IntegerType()), StructField("offset", LongType())])


def publish_exports(spark: SparkSession, lines: DataFrame, tables: VersionedStore, origin: dt.date = DEFAULT_ORIGIN) -> str:
    """Clean export lines and publish them as the messages of two producers; return the log's location.

    Every producer has a log partition, with its readings by date and a marker after each day.
    """
    typed = written(cleaning.data_lines(lines), "typed_lines")
    tables.publish(tables.write("export_rejects", typed.where(F.col("status") == "rejected")
                                .select("file_name", "line_no", "line", "reason")))
    sharded = written(sharding.shard_rows(typed.where(F.col("status") == "clean").select(*cleaning.CLEAN_COLUMNS), PRODUCERS), "shards")
    path = fresh_location(spark, "producer_logs")
    logsink.write_log(replay.producer_logs(replay.encode_readings(sharded), replay.day_markers(sharded, origin, PRODUCERS)), path)
    return path


def ingest_new(spark: SparkSession, log: DataFrame, tables: VersionedStore, producers: int = PRODUCERS,
               origin: dt.date = DEFAULT_ORIGIN) -> list[dt.date]:
    """Release the days that ``log`` completes since the last run and return them.

    ``log`` is all that has been published so far; of each partition only what may
    belong to an open day is read. Its producers write their days in order.
    """
    starts = {r["partition"]: r["offset"] for r in tables.read(OFFSETS, OFFSET).collect()}  # one row for each partition
    parsed = written(messages.parse_log(messages.decode_envelope(logsink.from_offsets(log, starts))).select(*messages.GATE_COLUMNS),
                     "parsed_log")
    last = max(tables.contents(DAILY), default=origin - dt.timedelta(days=1))
    readings, markers = messages.readings_of(parsed), gating.local_markers(messages.markers_of(parsed))
    first_open = gating.origin_frame(readings, last + dt.timedelta(days=1))
    released = sorted(r["date"] for r in gating.released_days(gating.day_completeness(markers, producers), first_open).collect())
    changes = []
    if released:
        classified = gating.classify_readings(readings, markers, first_open, spark.createDataFrame([(d,) for d in released], DAY))
        changes = tables.write_days(DAILY, gating.released_facts(classified).select(*schemas.DAILY_FACT.names), released)
        added = stats.stat_partials(tables.read_days(DAILY, schemas.DAILY_FACT, released, changes))
        changes += tables.write(PARTIALS, stats.merge_partials(tables.read(PARTIALS, schemas.STAT_PARTIALS), added))
        changes += tables.write(STATS, stats.fold_partials(tables.read(PARTIALS, schemas.STAT_PARTIALS, changes)))
        last = released[-1]
    is_open = F.coalesce("date", "marker_date") > F.lit(last)
    ends = parsed.groupBy("partition").agg(F.coalesce(F.min(F.when(is_open, F.col("offset"))), F.max("offset") + 1).alias("offset"))
    starts |= {r["partition"]: r["offset"] for r in ends.collect()}
    tables.publish(changes + tables.write(OFFSETS, spark.createDataFrame(sorted(starts.items()), OFFSET)))
    return released


def replay_to_statistics(spark: SparkSession, tables_dir: str, state_dir: str | None = None, origin: dt.date = DEFAULT_ORIGIN,
                         sittings: int = 2) -> DataFrame:
    """Publish the exports as two producers' messages, ingest them and return the station statistics.

    The ingest takes the log in several sittings, each going on where the last one stopped.
    """
    tables = VersionedStore(spark, state_dir or fresh_location(spark, "replay_to_statistics"))
    log = logsink.read_log(spark, publish_exports(spark, read_export_lines(spark, tables_dir), tables, origin))
    ends = {r["partition"]: r["max_offset"] + 1 for r in gating.log_high_water(log).collect()}
    for sitting in range(1, sittings + 1):
        so_far = F.lit(False)
        for partition, end in ends.items():
            so_far = so_far | ((F.col("partition") == partition) & (F.col("offset") < end * sitting // sittings))
        ingest_new(spark, log.where(so_far), tables, origin=origin)
    return tables.read(STATS, schemas.STATION_STATS)
