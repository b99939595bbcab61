"""Jobs that correct stored facts: repairs against the log, late readings, repeated restarts.

Each keeps its tables in a versioned store, so its changes become visible at once,
and running it again on the same store changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from .. import schemas
from ..operators import corrections, gating, messages, stats
from ..session import fresh_location, written
from ..sources import store
from ..sources.tables import read_ingested_docs, read_traffic_log, read_transit_docs
from ..sources.versions import Change, VersionedStore
from .ingest import DAILY, PARTIALS, STATS, ingest_log, message_id, write_statistics
from .log import classified_readings, decoded_log, gated_log

DOCUMENTS, REPAIRS, ADDED = "documents", "repairs", "late_readings_added"
DOCUMENT = StructType([StructField("_id", StringType()), *schemas.DAILY_FACT.fields])
REPAIR = StructType([*schemas.DAILY_FACT.fields, *[StructField(c, LongType()) for c in ("copies_stored", "copies_due", "change")]])
ADDED_READING = StructType([StructField("partition", IntegerType()), StructField("offset", LongType()),
                            StructField("station_id", LongType()), StructField("total_transits", LongType())])


def _documents(tables: VersionedStore, docs: DataFrame) -> DataFrame:
    """The documents of the store; a new store begins with ``docs``."""
    if not tables.contents(DOCUMENTS):
        tables.publish(tables.write_days(DOCUMENTS, store.stored_facts(docs).select(*DOCUMENT.names)))
    return tables.read_days(DOCUMENTS, DOCUMENT)


def repair_store(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Make the stored documents of every released day agree with the message log; return the changes.

    Only days with changes are written again.
    """
    tables = VersionedStore(spark, state_dir or fresh_location(spark, "repair_store"))
    stored = _documents(tables, read_ingested_docs(spark, tables_dir))
    parsed, markers, origin, released = gated_log(decoded_log(spark, tables_dir))
    classified = gating.classify_readings(messages.readings_of(parsed), markers, origin, released)
    due = written(gating.released_facts(classified).withColumn("_id", message_id()).select(*DOCUMENT.names), "released_facts")
    changes = tables.write(REPAIRS, corrections.content_changes(stored, due, released).select(*REPAIR.names))
    found = tables.read(REPAIRS, REPAIR, changes)
    days = [r["date"] for r in found.select("date").distinct().collect()]  # one row for each day
    if days:
        repaired = corrections.changed_documents(tables.read_days(DOCUMENTS, DOCUMENT, days), due.where(F.col("date").isin(days)), found)
        changes += tables.write_days(DOCUMENTS, repaired, days)
    tables.publish(changes)
    return tables.read(REPAIRS, REPAIR)


def undo_restarts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Delete what restarts of an ingest stored again and refresh the statistics; return the facts that stay."""
    tables = VersionedStore(spark, state_dir or fresh_location(spark, "undo_restarts"))
    stored = _documents(tables, read_transit_docs(spark, tables_dir))
    days = [r["date"] for r in corrections.times_stored(stored).select("date").collect()]
    changes: list[Change] = []
    if days:
        changes = tables.write_days(DOCUMENTS, corrections.without_restarts(tables.read_days(DOCUMENTS, DOCUMENT, days)), days)
    changes += write_statistics(tables, tables.read_days(DOCUMENTS, DOCUMENT, pending=changes))
    tables.publish(changes)
    return tables.read_days(DOCUMENTS, schemas.DAILY_FACT)


def add_late_readings(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Add readings that missed their closed day to the facts, and update the stations concerned.

    A ledger holds the log position of every reading added, so none is added
    twice. The facts, the sums behind the statistics and the statistics of
    the stations concerned are written beside what is there; nothing else is rewritten.
    """
    tables = VersionedStore(spark, state_dir or fresh_location(spark, "add_late_readings"))
    if not tables.contents(STATS):
        ingest_log(spark, read_traffic_log(spark, tables_dir), tables)
    late = gating.released_facts(classified_readings(spark, tables_dir), status="late")
    new = written(late.join(tables.read(ADDED, ADDED_READING).select("partition", "offset"), ["partition", "offset"], "left_anti"),
                  "new_late_readings")
    if not new.isEmpty():
        changes = tables.write_days(DAILY, new.select(*schemas.DAILY_FACT.names), adds=True)
        changes += tables.write(PARTIALS, stats.stat_partials(new).select(*schemas.STAT_PARTIALS.names), adds=True)
        sums = tables.read(PARTIALS, schemas.STAT_PARTIALS, changes).join(new.select("station_id").distinct(), "station_id", "left_semi")
        changes += tables.write(STATS, stats.fold_partials(stats.sum_partials(sums)), adds=True)
        changes += tables.write(ADDED, new.select(*ADDED_READING.names), adds=True)
        tables.publish(changes)
    return late_corrections(tables)


def late_corrections(tables: VersionedStore) -> DataFrame:
    """For each station with late readings: their number and sum, and its average without and with them."""
    added = tables.read(ADDED, ADDED_READING).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("late"), F.try_sum("total_transits").alias("total_added"))
    whole = stats.sum_partials(tables.read(PARTIALS, schemas.STAT_PARTIALS).where(F.col("_gid") == stats.BY_STATION))
    now = tables.read_newest(STATS, schemas.STATION_STATS, "station_id").select("station_id", "daily_avg", "updated_to")
    return (added.join(whole.select("station_id", "_s", "_c"), "station_id").join(now, "station_id")
            .withColumn("_s0", F.try_subtract("_s", "total_added")).withColumn("_c0", F.col("_c") - F.col("late"))
            .select("station_id", "late", "total_added", stats.truncated_mean("_s0", "_c0").alias("daily_avg_before"), "daily_avg", "updated_to"))
