"""Data-quality monitors over the stored daily facts.

* ``station_gaps``: the runs of calendar days, between a station's first and
  last fact, on which it reported nothing (a counter that was down, or facts
  lost on the way to the store);
* ``network_daily_total``: per day, how many stations reported and the
  network's total count, the level a network-wide chart plots;
* ``reconcile_facts``: the stored facts against the facts the message log
  releases for the same days, per station and day (what a restart lost,
  repeated or damaged in the store).

Station 0 collects every reading whose station was missing, so it is not a
counter: it has no gaps of its own, and its facts are reported beside the
network totals (``unassigned_*``) rather than inside them.

Every monitor starts with a partial aggregate to one row per station and day,
so the hot station 0, with many facts a day, is reduced before any shuffle.
The gap window then runs per station over at most one row per calendar day of
its span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNASSIGNED_STATION = 0


def _assigned(station_id: Column) -> Column:
    return station_id.isNotNull() & (station_id != F.lit(UNASSIGNED_STATION))


def station_gaps(facts: DataFrame) -> DataFrame:
    """One row per run of missing days: station_id, gap_start, gap_end, missing_days."""
    days = (facts.where(_assigned(F.col("station_id")) & F.col("date").isNotNull())
            .select("station_id", "date").distinct())
    following = F.lead("date").over(Window.partitionBy("station_id").orderBy("date"))
    return (days.withColumn("_next", following)
            .where(F.datediff(F.col("_next"), F.col("date")) > 1)
            .select("station_id",
                    F.date_add(F.col("date"), 1).alias("gap_start"),
                    F.date_sub(F.col("_next"), 1).alias("gap_end"),
                    (F.datediff(F.col("_next"), F.col("date")) - 1).cast("int")
                    .alias("missing_days")))


def network_daily_total(facts: DataFrame) -> DataFrame:
    """Per day: reporting stations, their facts and total, and station 0's share.

    Facts without a date form their own row (``date`` null), so every fact is
    counted once. A total beyond 64 bits is null.
    """
    per_station = facts.groupBy("date", "station_id").agg(
        F.count(F.lit(1)).alias("_facts"), F.sum(F.col("total_transits").cast("decimal(20,0)")).alias("_total"))
    real = _assigned(F.col("station_id"))
    return per_station.groupBy("date").agg(
        F.count_if(real).alias("stations"),
        F.coalesce(F.sum(F.when(real, F.col("_facts"))), F.lit(0)).alias("facts"),
        F.coalesce(F.sum(F.when(real, F.col("_total"))), F.lit(0)).try_cast("bigint")
        .alias("total_transits"),
        F.coalesce(F.sum(F.when(~real, F.col("_facts"))), F.lit(0)).alias("unassigned_facts"),
        F.coalesce(F.sum(F.when(~real, F.col("_total"))), F.lit(0)).try_cast("bigint")
        .alias("unassigned_transits"))


RECONCILE_STATUSES = ["match", "missing_in_store", "missing_in_log", "count_differs",
                      "total_differs"]


def _per_station_day(facts: DataFrame, days: DataFrame, prefix: str) -> DataFrame:
    return (facts.join(days, "date", "left_semi").groupBy("station_id", "date")
            .agg(F.count(F.lit(1)).alias(f"{prefix}_facts"),
                 F.try_sum("total_transits").alias(f"{prefix}_total")))


def reconcile_facts(stored: DataFrame, released: DataFrame, days: DataFrame) -> DataFrame:
    """Stored facts against the facts the log releases, per station and day.

    ``days`` (one row per calendar day, broadcast) are the days to compare.
    Each side is first reduced to one row per station and day (fact count and
    total), so the full outer join matches at most one row with one row, and
    station 0's many facts a day never multiply.
    """
    days = F.broadcast(days.select("date"))
    joined = _per_station_day(stored, days, "stored").join(
        _per_station_day(released, days, "log"), ["station_id", "date"], "full")
    status = (F.when(F.col("stored_facts").isNull(), F.lit("missing_in_store"))
              .when(F.col("log_facts").isNull(), F.lit("missing_in_log"))
              .when(F.col("stored_facts") != F.col("log_facts"), F.lit("count_differs"))
              .when(~F.col("stored_total").eqNullSafe(F.col("log_total")), F.lit("total_differs"))
              .otherwise(F.lit("match")))
    return joined.select("station_id", "date", "stored_facts", "stored_total", "log_facts",
                         "log_total", status.alias("status"))
