"""Batch ingest of the message log into the fact and statistics stores.

One run of :func:`ingest_log` parses the log once, gates days on the markers of
every producer and releases them in calendar order. It writes each newly
released day's accepted readings, the statistics over all stored facts, and the
reports of late readings and payload rejects. All of it becomes current at once,
last, so a reader never sees half a run, and a run that stops anywhere changes
nothing; running again leaves the tables unchanged.

The released-day list is one row per calendar day, so it is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from .. import schemas
from ..functions.calendar import noon
from ..operators import gating, messages, stats
from ..operators.common import bounded_local
from ..session import checkpoint_root, fresh_location, path_exists, written
from ..sources import store
from ..sources.tables import read_traffic_log, read_transit_docs
from ..sources.versions import Change, VersionedStore
from .log import released_facts

# The tables that an ingest keeps.
DAILY, STATS, PARTIALS, RELEASED, LATE, REJECTS = (
    "daily_transits", "station_stats", "stat_partials", "released_days", "late_readings", "payload_rejects")
DAY = StructType([StructField("date", DateType())])
SOURCED_FACT = StructType([*schemas.DAILY_FACT.fields, StructField("source", StringType())])


def write_statistics(tables: VersionedStore, facts: DataFrame) -> list[Change]:
    """Write the statistics of ``facts`` and the sums behind them."""
    sums = tables.write(PARTIALS, stats.stat_partials(facts))
    return sums + tables.write(STATS, stats.fold_partials(tables.read(PARTIALS, schemas.STAT_PARTIALS, sums)))


def ingest_log(spark: SparkSession, log: DataFrame, tables: VersionedStore, origin: dt.date | None = None,
               producers: int | None = None, stored: DataFrame | None = None) -> list[dt.date]:
    """Run the ingest over ``log``; return the days written this run.

    With ``stored`` facts the table is built anew: every released day comes from
    the log and all others from there.
    """
    # Parse the log once; the gate, the facts and both reports read the result.
    checkpoint_root(spark)
    parsed = messages.parse_log(messages.decode_envelope(log)).checkpoint(eager=True)
    readings = messages.readings_of(parsed)
    markers = gating.local_markers(messages.markers_of(parsed))
    origin_df = bounded_local(gating.origin_frame(readings, origin))[0]
    released = sorted(r["date"] for r in gating.released_days(gating.day_completeness(markers, producers), origin_df).collect())
    classified = gating.classify_readings(readings, markers, origin_df, spark.createDataFrame([(d,) for d in released], DAY))
    done = tables.contents(RELEASED) if stored is None else {}
    new_days = [d for d in released if d not in done]
    facts = (gating.released_facts(classified).where(F.col("date").isin(new_days)).drop("partition", "offset")
             .withColumn("source", F.lit("log")))
    changes: list[Change] = []
    if stored is not None:
        kept = stored.where(~F.col("date").isin(released) | F.col("date").isNull()).withColumn("source", F.lit("store"))
        changes += [Change(DAILY, day, None) for day in tables.contents(DAILY)]
        changes += tables.write_days(DAILY, kept.select(*SOURCED_FACT.names))
    if new_days:
        changes += tables.write_days(DAILY, facts.select(*SOURCED_FACT.names), new_days)
    changes += [Change(RELEASED, day, None) for day in new_days]
    changes += write_statistics(tables, tables.read_days(DAILY, schemas.DAILY_FACT, pending=changes))
    changes += tables.write(LATE, gating.late_readings(classified))
    changes += tables.write(REJECTS, messages.rejects_of(parsed))
    tables.publish(changes)
    return new_days


def daily_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The whole batch ingest over the log; returns daily_transits after the run."""
    tables = VersionedStore(spark, state_dir or fresh_location(spark, "daily_ingest"))
    ingest_log(spark, read_traffic_log(spark, tables_dir), tables)
    return tables.read_days(DAILY, schemas.DAILY_FACT)


def resume_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the days the log releases into the stored facts.

    Stored facts of days the log does not release are kept as stored
    (``source = 'store'``, duplicates and damaged rows included); each
    released day is replaced as a whole by the log's facts (``source = 'log'``),
    also by none. Statistics are recomputed over the merged facts.
    """
    tables = VersionedStore(spark, state_dir or fresh_location(spark, "resume_ingest"))
    stored = store.stored_facts(read_transit_docs(spark, tables_dir)).drop("_id")
    ingest_log(spark, read_traffic_log(spark, tables_dir), tables, stored=stored)
    return tables.read_days(DAILY, SOURCED_FACT)


def daily_roundtrip(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2025, 3, 10),
                    state_dir: str | None = None) -> DataFrame:
    """Write released facts by date, rewrite one day twice, read the table back."""
    path = state_dir or fresh_location(spark, "daily_roundtrip")
    facts = written(released_facts(spark, tables_dir), "released_facts").drop("partition", "offset")
    store.write_daily(facts, path)
    one_day = facts.where(F.col("date") == F.lit(day))
    store.write_daily(one_day, path)
    store.write_daily(one_day, path)
    return store.read_daily(spark, path)


def message_id() -> Column:
    """A document id of 24 hex digits from a message's log position: 8 for the partition, 16 for the offset.

    The same reading always has the same id and different readings never share one.
    """
    return F.lower(F.concat(F.lpad(F.hex(F.col("partition").cast("bigint")), 8, "0"), F.lpad(F.hex(F.col("offset")), 16, "0")))


def fact_documents(released: DataFrame) -> DataFrame:
    """Released facts shaped as store documents with a deterministic id."""
    return released.select(
        message_id().alias("doc_id"), "station_id", "station_name",
        noon(F.col("date")).alias("date_noon"), "total_transits",
        F.col("day_of_week").cast("string").alias("day_of_week"), "week",
        F.col("date").alias("_day"))


def upsert_documents(spark: SparkSession, docs: DataFrame, path: str) -> None:
    """Insert or replace documents by ``doc_id`` in a store partitioned by day.

    Only the days present in ``docs`` are rewritten: their current documents
    are merged with the new ones (a new document wins over a stored one with
    the same id), and the merged days replace the old partitions.
    """
    if path_exists(spark, path):
        days = [r["_day"] for r in docs.select("_day").distinct().collect()]
        current = spark.read.schema(docs.schema).parquet(path).where(F.col("_day").isin(days))
        merged = current.join(docs.select("doc_id"), "doc_id", "left_anti").unionByName(docs)
        # The merge reads the days it replaces: cut the lineage in the shared
        # checkpoint folder before overwriting them.
        checkpoint_root(spark)
        merged = merged.checkpoint(eager=True)
    else:
        merged = docs
    # Range-partitioned on (day, id): each task writes few days, and a day
    # with very many documents is spread over several tasks.
    (merged.repartitionByRange("_day", "doc_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("_day").parquet(path))


def store_upsert_facts(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert released facts as documents twice; the store keeps one per reading."""
    path = store_dir or fresh_location(spark, "fact_documents")
    docs = fact_documents(released_facts(spark, tables_dir))
    upsert_documents(spark, docs, path)
    upsert_documents(spark, docs, path)
    return spark.read.schema(docs.schema).parquet(path).drop("_day")
