"""Station lookups: resolving requests, listing stations, nested documents.

Requests carry the station id as raw text (as typed, or as sent by a
dashboard); it is trimmed and cast to the facts' integer type before any
comparison, so '0123' and '12.0' find stations 123 and 12.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from .. import schemas
from ..functions.parsing import parse_station_param
from .common import bounded_local, checked_broadcast, global_position

FACT_FIELDS = [f.name for f in schemas.DAILY_FACT.fields]
STATS_FIELDS = [f.name for f in schemas.STATION_STATS.fields]


def station_ids(facts: DataFrame) -> DataFrame:
    return facts.select("station_id").where(F.col("station_id").isNotNull()).distinct()


def resolve_requests(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Each request with the station id it names (or null) and whether it is known.

    Many requests name the same station (the dashboard's default one above
    all), so the requests are never shuffled on the station id: the known ids,
    one row per station, are broadcast after a size check.
    """
    resolved = requests.withColumn("station_id", parse_station_param(F.col("station_param")))
    known = checked_broadcast(station_ids(facts).withColumn("known", F.lit(True)))
    return (resolved.join(known, "station_id", "left")
            .withColumn("known", F.coalesce(F.col("known"), F.lit(False))))


def rejected_requests(requests: DataFrame) -> DataFrame:
    return (requests.where(parse_station_param(F.col("station_param")).isNull())
            .select("request_id", "requested_at", "station_param"))


def requested_stations(resolved: DataFrame) -> DataFrame:
    """Distinct resolved station ids, with how many requests named each."""
    return (resolved.where(F.col("station_id").isNotNull())
            .groupBy("station_id").agg(F.count(F.lit(1)).alias("requests"),
                                       F.max("known").alias("known")))


def station_list(facts: DataFrame) -> DataFrame:
    """Station ids in ascending order with their position; the first is the default."""
    ranked = global_position(station_ids(facts), ["station_id"])
    return ranked.select("station_id", "position", (F.col("position") == 1).alias("is_default"))


def _earliest_name():
    """Name of a fact with the earliest date; ties go to the least non-null name."""
    key = F.struct(F.col("date").isNull(), F.col("date"), F.col("station_name").isNull(),
                   F.col("station_name"))
    return F.min(key).getField("station_name")


def station_names(facts: DataFrame) -> DataFrame:
    return (facts.where(F.col("station_id").isNotNull()).groupBy("station_id")
            .agg(_earliest_name().alias("station_name")))


def date_bounds(facts: DataFrame) -> DataFrame:
    return (facts.where(F.col("station_id").isNotNull()).groupBy("station_id")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def station_summary(facts: DataFrame) -> DataFrame:
    """Name, first and last date, number of facts and last-update label per station."""
    return (facts.where(F.col("station_id").isNotNull()).groupBy("station_id")
            .agg(_earliest_name().alias("station_name"), F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"), F.count(F.lit(1)).alias("facts"))
            .withColumn("updated_label", F.date_format("last_date", "dd/MM/yy")))


def _requested_ids(resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct requested station ids, evaluated once (a local relation within
    the row bound, else a checkpointed table), and the same ids as the side a
    semi-join should use: broadcast when the bound allows."""
    ids, small = bounded_local(
        resolved.where(F.col("station_id").isNotNull()).select("station_id").distinct())
    return ids, (F.broadcast(ids) if small else ids)


def _requested(resolved: DataFrame) -> DataFrame:
    return _requested_ids(resolved)[1]


def station_transits(facts: DataFrame, resolved: DataFrame) -> DataFrame:
    """Facts of every requested station, each fact once."""
    return facts.join(_requested(resolved), "station_id", "left_semi").select(*facts.columns)


def stats_for(stats: DataFrame, resolved: DataFrame) -> DataFrame:
    return stats.join(_requested(resolved), "station_id", "left_semi").select(*stats.columns)


def station_documents(facts: DataFrame, stats: DataFrame, resolved: DataFrame) -> DataFrame:
    """One document per requested station: its facts by date then id (missing
    dates last), and its stats.

    A document nests all of a station's facts by definition; the facts are
    filtered to requested stations before the one shuffle that builds them.
    """
    requested, wanted = _requested_ids(resolved)
    transits = (facts.join(wanted, "station_id", "left_semi")
                .groupBy("station_id")
                .agg(F.array_sort(F.collect_list(F.struct(
                    F.col("date").isNull().alias("_undated"), "date", "_id",
                    F.struct(*FACT_FIELDS).alias("fact")))).alias("_sorted"))
                .select("station_id", F.transform("_sorted", lambda x: x["fact"]).alias("transits")))
    stat_rows = (stats.join(wanted, "station_id", "left_semi")
                 .select("station_id", F.array(F.struct(*STATS_FIELDS)).alias("stats")))
    fact_type = ArrayType(schemas.DAILY_FACT)
    stats_type = ArrayType(schemas.STATION_STATS)
    return (requested.join(transits, "station_id", "left").join(stat_rows, "station_id", "left")
            .select("station_id",
                    F.coalesce(F.col("transits"), F.array().cast(fact_type)).alias("transits"),
                    F.coalesce(F.col("stats"), F.array().cast(stats_type)).alias("stats")))


def document_json(documents: DataFrame) -> DataFrame:
    """Each document as one line of JSON (dates as yyyy-MM-dd, maps as objects)."""
    return documents.select(
        "station_id",
        F.to_json(F.struct("station_id", "transits", "stats"),
                  {"dateFormat": "yyyy-MM-dd", "ignoreNullFields": "false"}).alias("json"))
