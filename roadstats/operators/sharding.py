"""Splitting stations into shards and ordering each shard.

With ``n`` distinct station ids among clean rows and ``r`` the 1-based rank of
an id, its shard is ``ceil(r * k / n)``: for k = 2 the lowest ``floor(n / 2)``
ids go to shard 1 and the rest (the odd one included) to shard 2. Shards are
therefore contiguous id ranges, described by ``k - 1`` boundary ids. The
boundaries are found with a distributed ranking of the distinct ids, and every
row is then routed by comparing its id with them: no join, so a hot station
costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .common import global_position, position_within


def shard_boundaries(station_ids: DataFrame, k: int = 2) -> dict[int, int]:
    """Largest station id of each shard s < k, keyed by s (empty shards absent)."""
    # The distinct ids are counted and ranked: evaluate them once.
    checkpoint_root(station_ids.sparkSession)
    ids = (station_ids.select("station_id").where(F.col("station_id").isNotNull()).distinct()
           .checkpoint(eager=True))
    n = ids.count()
    rank_of = {s: (s * n) // k for s in range(1, k) if (s * n) // k >= 1}
    if not rank_of:
        return {}
    ranked = global_position(ids, ["station_id"], "_rank")
    found = {r["_rank"]: r["station_id"]
             for r in ranked.where(F.col("_rank").isin(sorted(set(rank_of.values())))).collect()}
    return {s: found[r] for s, r in rank_of.items()}


def shard_of(station_id: Column, boundaries: dict[int, int], k: int = 2) -> Column:
    """The least shard s whose boundary id is at least the station id, else k."""
    expr = F.lit(k)
    for s in sorted(boundaries, reverse=True):
        expr = F.when(station_id <= F.lit(boundaries[s]), F.lit(s)).otherwise(expr)
    return expr.cast("int")


def shard_assignment(clean: DataFrame, k: int = 2) -> DataFrame:
    bounds = shard_boundaries(clean, k)
    return (clean.select("station_id").distinct()
            .select("station_id", shard_of(F.col("station_id"), bounds, k).alias("shard")))


def shard_rows(clean: DataFrame, k: int = 2) -> DataFrame:
    """Every clean row with the shard of its station (repeats kept)."""
    bounds = shard_boundaries(clean, k)
    return clean.withColumn("shard", shard_of(F.col("station_id"), bounds, k))


SHARD_ORDER = ["date", "station_id", "file_name", "line_no"]


def order_shards(sharded: DataFrame) -> DataFrame:
    """Position of each row in its shard, by calendar date, station, file, line."""
    return position_within(sharded, ["shard"], SHARD_ORDER, broadcast_groups=True).select(
        "shard", "position", "date", "station_id", "file_name", "line_no")
