"""Comparisons, unusual days, forecasts and groups of stations.

All of them work on sums per station, so a station with very many facts costs no
more than any other. Station 0 collects readings of no known station and takes no part.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import iso_weekday
from .common import bounded_local, checked_broadcast, position_within
from .stats import truncated_mean, weekday_average

UNUSUAL_PERCENT = 30
# How many days of the network's weekly pattern a station's own pattern may be mixed with.
PATTERN_DAYS = (0, 1, 2, 4)
WEEKDAYS = range(1, 8)
# Groups of stations are found on at most so many stations, and then fitted to all.
FIT_STATIONS = 20_000
FIT_STARTS = 40
FIT_TURNS = 50


def _real_station() -> Column:
    return F.col("station_id").isNotNull() & (F.col("station_id") != 0)


def weekly_comparison(facts: DataFrame) -> DataFrame:
    """Every station's average count per week, its change from the week before, and its place among the stations.

    Only the very week before counts. Equal averages share a place, and the next place is skipped.
    """
    weekly = (facts.where(_real_station() & F.col("week").isNotNull() & F.col("total_transits").isNotNull())
              .groupBy("station_id", "week").agg(F.try_sum("total_transits").alias("_s"), F.count(F.lit(1)).alias("_c"))
              .select("station_id", "week", truncated_mean("_s", "_c").alias("avg")))
    by_week = Window.partitionBy("station_id").orderBy("week")
    before = F.when(F.lag("week").over(by_week).cast("long") == F.col("week").cast("long") - 1, F.lag("avg").over(by_week))
    placed = position_within(weekly.withColumn("previous_avg", before), ["week"], [F.desc_nulls_last("avg")], "_place")
    ties = placed.groupBy(F.col("week").alias("_week"), F.col("avg").alias("_avg")).agg(F.min("_place").cast("long").alias("rank"))
    change = 100 * (F.col("avg").cast("double") - F.col("previous_avg")) / F.nullif("previous_avg", F.lit(0))
    return (placed.join(checked_broadcast(ties), (F.col("week") == F.col("_week")) & F.col("avg").eqNullSafe(F.col("_avg")))
            .select("station_id", "week", "avg", "previous_avg", change.alias("change_pct"), "rank"))


def unusual_days(facts: DataFrame, percent: int = UNUSUAL_PERCENT) -> DataFrame:
    """Facts that differ from the station's average for their weekday by more than ``percent`` percent of it.

    ``stations_that_day`` tells a shared cause, such as a holiday, from a fault of one counter.
    """
    usual = checked_broadcast(weekday_average(facts).withColumnRenamed("avg", "usual"))
    known = facts.where(_real_station() & F.col("date").isNotNull() & F.col("total_transits").isNotNull())
    off = F.col("total_transits").cast("decimal(20,0)") - F.col("usual")
    found = known.join(usual, ["station_id", "day_of_week"]).where(100 * F.abs(off) > percent * F.abs(F.col("usual").cast("decimal(20,0)")))
    days = bounded_local(found.groupBy("date").agg(F.count_distinct("station_id").alias("stations_that_day")))[0]
    return (found.join(F.broadcast(days), "date")  # one row for each day
            .select("_id", "station_id", "station_name", "date", "total_transits", "usual",
                    (100 * off.cast("double") / F.nullif("usual", F.lit(0))).alias("deviation_pct"), "stations_that_day"))


def _mean(total: Column, n: Column) -> Column:
    return total.cast("double") / F.nullif(n, F.lit(0))


class WeekdayForecast:
    """Daily counts from each station's own weekly pattern, steadied by that of the whole network.

    The model is made of sums and counts per station and weekday, which merge
    exactly and do not depend on the order of the facts. ``days`` is the weight of the network's pattern, as so
    many days; 0 leaves the station's own average for the weekday.
    """

    def __init__(self, counts: DataFrame) -> None:
        """``counts``: station_id, date, total (exact sum of the day's counts), n."""
        sums = counts.groupBy("station_id", iso_weekday(F.col("date")).alias("weekday")).agg(F.sum("total").alias("_s"), F.sum("n").alias("_n"))
        self.by_weekday = sums
        self.by_station = sums.groupBy("station_id").agg(F.sum("_s").alias("_all"), F.sum("_n").alias("_days"))
        week = sums.groupBy("weekday").agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))  # seven rows
        whole = Window.partitionBy()
        level = _mean(F.col("_s"), F.col("_n")) / F.nullif(_mean(F.sum("_s").over(whole), F.sum("_n").over(whole)), F.lit(0.0))
        self.pattern = week.select("weekday", level.alias("_level"))

    def predict(self, first: dt.date, days: dict[str, int]) -> DataFrame:
        """(station_id, date, a column for each name in ``days``) for the seven days from ``first``."""
        week = F.explode(F.sequence(F.lit(first), F.lit(first + dt.timedelta(days=6)))).alias("date")
        wanted = (self.by_station.select("station_id", _mean(F.col("_all"), F.col("_days")).alias("_mean"), week)
                  .withColumn("weekday", iso_weekday(F.col("date")))
                  .join(self.by_weekday, ["station_id", "weekday"], "left").join(F.broadcast(self.pattern), "weekday", "left"))
        total, n = F.coalesce(F.col("_s").cast("double"), F.lit(0.0)), F.coalesce("_n", F.lit(0))
        steady = F.col("_mean") * F.coalesce("_level", F.lit(1.0))
        return wanted.select("station_id", "date", *[
            F.coalesce((total + k * steady) / F.nullif(n + k, F.lit(0)), "_mean").alias(name) for name, k in days.items()])


def daily_counts(facts: DataFrame) -> DataFrame:
    """(station_id, date, total, n): the sum and number of each real station's counts of a day."""
    known = facts.where(_real_station() & F.col("date").isNotNull() & F.col("total_transits").isNotNull())
    return known.groupBy("station_id", "date").agg(F.sum(F.col("total_transits").cast("decimal(20,0)")).alias("total"), F.count(F.lit(1)).alias("n"))


def with_actual(predicted: DataFrame, counts: DataFrame) -> DataFrame:
    """Predictions with the truncated mean of the station's counts on that day."""
    actual = counts.select("station_id", "date", F.call_function("div", F.col("total"), F.col("n").cast("decimal(20,0)")).alias("actual"))
    return predicted.join(actual, ["station_id", "date"], "left")


def best_pattern_days(counts: DataFrame, first: dt.date) -> int:
    """The weight with the least error on the seven days from ``first``, learned from the days before them."""
    names = {f"_{k}": k for k in PATTERN_DAYS}
    tested = with_actual(WeekdayForecast(counts.where(F.col("date") < F.lit(first))).predict(first, names), counts)
    errors = tested.agg(*[F.sum(F.abs(F.col(name) - F.col("actual"))).alias(name) for name in names]).first()
    return min(PATTERN_DAYS, key=lambda k: (errors[f"_{k}"] or 0.0, k))


def week_profiles(facts: DataFrame) -> DataFrame:
    """Each real station's share of traffic on each weekday, Monday first; null unless it has a positive average for all seven."""
    week = weekday_average(facts).where(_real_station()).groupBy("station_id").agg(
        *[F.max(F.when(F.col("day_of_week") == d, F.col("avg"))).alias(f"_{d}") for d in WEEKDAYS])
    days = [F.col(f"_{d}") for d in WEEKDAYS]
    total = sum((d.cast("decimal(20,0)") for d in days[1:]), days[0].cast("decimal(20,0)")).cast("double")
    whole = F.least(*[F.coalesce(d, F.lit(0)) for d in days]) > 0
    return week.select("station_id", F.when(whole, F.array(*[d.cast("double") / total for d in days])).alias("profile"))


def fit_centres(points: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """Centres of at most ``k`` groups with a small sum of squared distances: the best of many k-means++ starts."""
    rng, best, least = np.random.default_rng(seed), points[:1], np.inf
    for _ in range(FIT_STARTS):
        centres = points[rng.integers(len(points))][None]
        while len(centres) < k:
            away = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            if away.sum() <= 0:
                break
            centres = np.vstack((centres, points[rng.choice(len(points), p=away / away.sum())]))
        for _ in range(FIT_TURNS):
            gaps = ((points[:, None] - centres) ** 2).sum(axis=2)
            group = gaps.argmin(axis=1)
            moved = np.array([points[group == g].mean(axis=0) if (group == g).any() else centres[g] for g in range(len(centres))])
            if np.allclose(moved, centres, rtol=0, atol=1e-12):
                break
            centres = moved
        error = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()
        if error < least:
            best, least = centres, error
    return best


def _nearest(centres: np.ndarray) -> Column:
    """The number, from 1, of the centre nearest to ``profile``."""
    gaps = [F.struct(sum((F.get(F.col("profile"), i) - float(x)) ** 2 for i, x in enumerate(centre)).alias("gap"), F.lit(g + 1).alias("no"))
            for g, centre in enumerate(centres)]
    return F.when(F.col("profile").isNotNull(), F.array_min(F.array(*gaps))["no"])


def station_groups(profiles: DataFrame, k: int = 4) -> DataFrame:
    """(station_id, profile, group_no): groups of stations with similar weeks, whatever their volume.

    The groups are found on up to ``FIT_STATIONS`` stations drawn by a hash of their id. Where there are
    more, their centres are then moved to the middle of all members until they rest.
    """
    known = profiles.where(F.col("profile").isNotNull())
    n = known.count()
    if not n:
        return profiles.withColumn("group_no", F.lit(None).cast("int"))
    drawn = known.orderBy(F.xxhash64("station_id"), "station_id").limit(FIT_STATIONS).select("profile").collect()
    centres = fit_centres(np.array([r["profile"] for r in drawn]), k)
    for _ in range(FIT_TURNS if n > FIT_STATIONS else 0):
        means = known.groupBy(_nearest(centres).alias("group")).agg(*[F.avg(F.get("profile", F.lit(i))) for i in range(7)]).collect()
        moved = centres.copy()
        for row in means:
            moved[row["group"] - 1] = row[1:]
        if np.abs(moved - centres).max() < 1e-6:
            break
        centres = moved
    return profiles.select("station_id", "profile", _nearest(centres).cast("int").alias("group_no"))
