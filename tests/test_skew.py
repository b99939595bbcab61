"""Results stay exact when one station holds a third of all facts.

The skewed tables are derived from the sf0.01 tables with Spark: station 0's
facts are repeated under new document ids until they make up a third of the
stored facts. Each query is then compared with its reference SQL on the same
tables.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadstats.plans import lookup, monitoring, statistics

from .helpers import duck_connection, duck_rows, rows_of

TABLES = ("export_lines", "traffic_log", "transit_docs", "station_requests")


@pytest.fixture(scope="module")
def skewed(spark, sf001, tmp_path_factory):
    out = tmp_path_factory.mktemp("skewed")
    for name in TABLES:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "transit_docs":
            hot = df.where(F.col("station_id") == 0)
            n_hot, n_all = hot.count(), df.count()
            copies = max(1, -(-(n_all - n_hot) // (2 * n_hot)))
            repeated = (hot.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
                        .withColumn("_id", F.concat(F.col("_id"), F.lit("-"), F.col("_copy")))
                        .drop("_copy"))
            df = df.unionByName(repeated)
        df.write.parquet(str(out / f"{name}.parquet"))
    return str(out)


def test_station_zero_holds_a_third(spark, skewed):
    docs = spark.read.parquet(f"{skewed}/transit_docs.parquet")
    assert docs.where(F.col("station_id") == 0).count() * 3 >= docs.count()


CASES = [
    (statistics.daily_average, statistics.DAILY_AVERAGE_SQL),
    (statistics.weekday_average, statistics.WEEKDAY_AVERAGE_SQL),
    (statistics.weekly_total, statistics.WEEKLY_TOTAL_SQL),
    (lookup.station_transits, lookup.STATION_TRANSITS_SQL),
    (lookup.daily_series, lookup.DAILY_SERIES_SQL),
    (lookup.station_summary, lookup.STATION_SUMMARY_SQL),
    (monitoring.network_daily_total, monitoring.NETWORK_DAILY_TOTAL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_under_skew(spark, skewed, query, sql):
    assert rows_of(query(spark, skewed)) == duck_rows(duck_connection(skewed), sql)


def test_station_stats_agree_with_their_parts_under_skew(spark, skewed):
    stats = {r.station_id: r for r in statistics.station_stats(spark, skewed).collect()}
    daily = {r.station_id: r.daily_avg for r in statistics.daily_average(spark, skewed).collect()}
    assert {k: v.daily_avg for k, v in stats.items()} == daily
    weekly = {}
    for r in statistics.weekly_total(spark, skewed).collect():
        weekly.setdefault(r.station_id, {})[str(r.week)] = r.total
    assert {k: v.weekly_total for k, v in stats.items() if v.weekly_total} == weekly
