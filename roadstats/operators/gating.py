"""Closing days on end-of-day markers and classifying readings against them.

A day is *complete* when every producer seen in the log has marked it;
repeated markers never complete a day alone. Days are *released* in strict
calendar order from an origin, so the first incomplete day holds back every
later one. Within a log partition, a day's *cutoff* is the greatest, over the
partition's producers, of each producer's first marker offset for that day
(undefined while any of them has not marked it). A reading of a released day
is accepted below the cutoff and late above it; anything else waits.

All gate tables (markers, days, cutoffs) have one row per day, producer and
partition at most, so they are tiny next to the readings; they are
broadcast after a size check, and the readings are never shuffled to be
classified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import DEFAULT_ORIGIN, week_index
from .common import bounded_local


STATUSES = ["before_origin", "accepted", "late", "pending"]


def log_high_water(log: DataFrame) -> DataFrame:
    """Per partition: greatest and least offset and the number of messages."""
    return log.groupBy("partition").agg(
        F.max("offset").alias("max_offset"), F.min("offset").alias("min_offset"),
        F.count(F.lit(1)).alias("messages"))


def _one_row(df: DataFrame) -> DataFrame:
    return F.broadcast(df.withColumn("_one", F.lit(1)))


def day_completeness(markers: DataFrame, producers: int | None = None) -> DataFrame:
    """Per marked day: producers that closed it, marker messages, completeness.

    A day is complete when the distinct producers that marked it reach
    ``producers``, by default every producer seen with a dated marker.
    """
    dated = markers.where(F.col("date").isNotNull())
    per_day = dated.groupBy("date").agg(
        F.count_distinct("producer").alias("producers_seen"),
        F.count(F.lit(1)).alias("markers"))
    if producers is not None:
        return per_day.withColumn("complete", F.col("producers_seen") >= F.lit(producers))
    seen = dated.agg(F.count_distinct("producer").alias("_producers"))
    return (per_day.withColumn("_one", F.lit(1)).join(_one_row(seen), "_one")
            .select("date", "producers_seen", "markers",
                    (F.col("producers_seen") == F.col("_producers")).alias("complete")))


def origin_frame(readings: DataFrame, origin: dt.date | None = None) -> DataFrame:
    """One row holding the origin: the given date or the earliest reading date."""
    if origin is not None:
        return readings.sparkSession.range(1).select(F.lit(origin).alias("origin"))
    return readings.agg(F.min("date").alias("origin"))


def released_days(completeness: DataFrame, origin: DataFrame) -> DataFrame:
    """Complete days d >= origin such that every day from origin to d is complete.

    The window sees one row per complete calendar day, a bounded set.
    """
    complete = (completeness.where(F.col("complete")).select("date")
                .withColumn("_one", F.lit(1)).join(_one_row(origin), "_one")
                .where(F.col("date") >= F.col("origin")))
    rank = F.row_number().over(Window.orderBy("date"))
    return (complete.withColumn("_rank", rank)
            .where(F.datediff(F.col("date"), F.col("origin")) == F.col("_rank") - 1)
            .select("date"))


def cutoffs(markers: DataFrame) -> DataFrame:
    """Per partition and marked day: the cutoff offset, null while undefined."""
    dated = markers.where(F.col("date").isNotNull() & F.col("producer").isNotNull())
    firsts = dated.groupBy("partition", "producer", "date").agg(F.min("offset").alias("_first"))
    per_day = firsts.groupBy("partition", "date").agg(
        F.count(F.lit(1)).alias("_marked"), F.max("_first").alias("_cut"))
    producers = dated.groupBy("partition").agg(F.count_distinct("producer").alias("_producers"))
    return (per_day.join(producers, "partition")
            .select("partition", "date",
                    F.when(F.col("_marked") == F.col("_producers"), F.col("_cut"))
                    .alias("cutoff_offset")))


def gate_table(markers: DataFrame, released: DataFrame) -> DataFrame:
    """Cutoffs with a released flag, one row per partition and marked day."""
    flagged = released.select("date", F.lit(True).alias("released"))
    return (cutoffs(markers).join(flagged, "date", "left")
            .withColumn("released", F.coalesce(F.col("released"), F.lit(False))))


def local_markers(markers: DataFrame) -> DataFrame:
    """The parsed markers, evaluated once (they are a tiny part of the log)."""
    return bounded_local(markers)[0]


def classify_readings(readings: DataFrame, markers: DataFrame, origin: DataFrame,
                      released: DataFrame | None = None) -> DataFrame:
    """Every well-formed reading with its cutoff and status.

    ``readings`` are well-formed parsed readings (any extra columns are kept).
    The gate table (one row per partition and marked day) is evaluated once
    and, within its size bound, broadcast, so readings are never shuffled.
    """
    if released is None:
        released = released_days(day_completeness(markers), origin)
    gate, small = bounded_local(gate_table(markers, released))
    if small:
        gate = F.broadcast(gate)
    joined = (readings.join(gate, ["partition", "date"], "left")
              .withColumn("_one", F.lit(1)).join(_one_row(origin), "_one"))
    is_released = F.coalesce(F.col("released"), F.lit(False))
    status = (F.when(F.col("date") < F.col("origin"), F.lit("before_origin"))
              .when(is_released & (F.col("offset") < F.col("cutoff_offset")), F.lit("accepted"))
              .when(is_released & (F.col("offset") > F.col("cutoff_offset")), F.lit("late"))
              .otherwise(F.lit("pending")))
    return joined.withColumn("status", status).drop("_one", "released", "origin")


def reading_status(classified: DataFrame) -> DataFrame:
    return classified.select("partition", "offset", "date", "station_id", "cutoff_offset",
                             "status")


def late_readings(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("status") == "late")
            .select("partition", "offset", "date", "station_id", "station_name",
                    "total_transits", "cutoff_offset",
                    (F.col("offset") - F.col("cutoff_offset")).alias("offsets_late")))


def late_reading_summary(classified: DataFrame) -> DataFrame:
    """Per log partition and day with late readings: how many, how many
    stations, the cutoff and the greatest lateness in offsets.

    A partial aggregate over the late readings only; one row per partition
    and day.
    """
    late = late_readings(classified)
    return late.groupBy("partition", "date").agg(
        F.count(F.lit(1)).alias("late_readings"),
        F.count_distinct("station_id").alias("stations"),
        F.max("cutoff_offset").alias("cutoff_offset"),
        F.max("offsets_late").alias("max_offsets_late"))


def released_facts(classified: DataFrame, week_origin: dt.date = DEFAULT_ORIGIN, status: str = "accepted") -> DataFrame:
    """Accepted readings (or those of another status) as daily facts with their week index."""
    return (classified.where(F.col("status") == status)
            .select("partition", "offset", "station_id", "station_name", "date",
                    "total_transits", "day_of_week",
                    week_index(F.col("date"), week_origin).alias("week")))


def marker_summary(markers: DataFrame) -> DataFrame:
    """Markers grouped by partition, producer and marked text."""
    return (markers.groupBy("partition", "producer", "marker_text")
            .agg(F.max("date").alias("date"), F.count(F.lit(1)).alias("markers"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
            .withColumn("repeated", F.col("markers") > 1))


def ingest_backlog(readings: DataFrame, markers: DataFrame, released: DataFrame, origin: DataFrame) -> DataFrame:
    """Every day from the origin on that a reading or marker names: is it released, and if not, why?

    Released days follow each other from the origin, so the day after the last of
    them holds back all others, also if no message names it. A dated marker
    without a producer names a day but closes it for no one.
    """
    dated = markers.where(F.col("date").isNotNull())
    seen = dated.groupBy("date").agg(F.collect_set("producer").alias("_seen"))
    counted = readings.groupBy("date").agg(F.count(F.lit(1)).alias("readings"))
    # One row each: all producers, and the first day that is not released.
    everyone = dated.agg(F.collect_set("producer").alias("_all"), F.lit(1).alias("_one"))
    first_open = (released.agg(F.count(F.lit(1)).cast("int").alias("_released"), F.lit(1).alias("_one")).join(_one_row(origin), "_one")
                  .select("_one", "origin", F.date_add("origin", F.col("_released")).alias("_open")))
    days = (counted.join(seen, "date", "full").withColumn("_one", F.lit(1))
            .join(F.broadcast(everyone), "_one").join(F.broadcast(first_open), "_one").where(F.col("date") >= F.col("origin")))
    is_released = F.col("date") < F.col("_open")
    nobody = F.array().cast("array<string>")
    return days.select(
        "date", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"), is_released.alias("released"),
        F.sort_array(F.array_except("_all", F.coalesce("_seen", nobody))).alias("missing_producers"),
        F.when(~is_released, F.col("_open")).alias("held_back_by"))


def restart_offsets(parsed: DataFrame, classified: DataFrame, released: DataFrame, origin: DataFrame) -> DataFrame:
    """Where a restarted ingest must begin in each partition so that no open day loses messages.

    A day is open in a partition while it is not released, or has readings there
    that still wait. Everything before the first message of an open day may expire.
    """
    dated = parsed.select("partition", "offset", F.coalesce("date", "marker_date").alias("date")).where(F.col("date").isNotNull())
    firsts = dated.groupBy("partition", "date").agg(F.min("offset").alias("_first"))
    waiting = (classified.where(F.col("status") == "pending").groupBy("partition", "date")
               .agg(F.lit(True).alias("_waiting")))
    open_days = (firsts.join(waiting, ["partition", "date"], "left")
                 .join(released.select("date", F.lit(True).alias("_released")), "date", "left")
                 .withColumn("_one", F.lit(1)).join(_one_row(origin), "_one")
                 .where(F.col("origin").isNull()
                        | ((F.col("date") >= F.col("origin")) & (F.col("_released").isNull() | F.col("_waiting").isNotNull()))))
    starts = open_days.groupBy("partition").agg(F.min("_first").alias("_start"), F.min("date").alias("first_open_day"))
    ends = parsed.groupBy("partition").agg((F.max("offset") + 1).alias("_end"))
    # One row for each partition of the log.
    points, small = bounded_local(ends.join(starts, "partition", "left").select(
        "partition", F.coalesce("_start", "_end").alias("restart_offset"), "first_open_day"))
    joined = parsed.select("partition", "offset").join(F.broadcast(points) if small else points, "partition")
    needed = F.col("offset") >= F.col("restart_offset")
    return (joined.groupBy("partition", "restart_offset", "first_open_day")
            .agg(F.count_if(needed).alias("to_read"), F.count_if(~needed).alias("may_expire")))
