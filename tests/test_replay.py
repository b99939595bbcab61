"""Exports replayed as two producers' logs; no stop or order of reading changes the statistics."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from roadstats import schemas
from roadstats.functions.calendar import DEFAULT_ORIGIN, week_index
from roadstats.operators import stats
from roadstats.plans import preparation, replay
from roadstats.plans.ingest import DAILY, STATS
from roadstats.sources import log as logsink
from roadstats.sources.tables import read_export_lines
from roadstats.sources.versions import VersionedStore

from .helpers import rows_of


@pytest.fixture(scope="module")
def expected(spark, sf0001):
    clean = (preparation.drop_zero_counts(spark, sf0001).where(F.col("date") >= F.lit(DEFAULT_ORIGIN))
             .withColumn("week", week_index(F.col("date"))))
    return rows_of(clean.select(*schemas.DAILY_FACT.names)), rows_of(stats.station_stats(clean))


def test_statistics_of_the_whole_run(spark, sf0001, scratch, expected):
    assert rows_of(replay.replay_to_statistics(spark, sf0001, scratch)) == expected[1]
    tables = VersionedStore(spark, scratch)
    assert rows_of(tables.read_days(DAILY, schemas.DAILY_FACT)) == expected[0]
    rejects = preparation.export_rejects(spark, sf0001)
    assert rows_of(tables.read("export_rejects", rejects.schema)) == rows_of(rejects)


def test_any_stops_and_any_order_of_partitions(spark, sf0001, scratch, expected):
    rng = random.Random(11)
    tables = VersionedStore(spark, f"{scratch}/first")
    log = logsink.read_log(spark, replay.publish_exports(spark, read_export_lines(spark, sf0001), tables))
    ends = {r[0]: r[1] + 1 for r in log.groupBy("partition").agg(F.max("offset")).collect()}
    assert set(ends) == {0, 1}
    cuts = [{0: ends[0], 1: 0}, {0: ends[0], 1: ends[1] // 3}, {0: ends[0], 1: ends[1] // 3}, ends]
    seen = {0: 0, 1: 0}
    random_cuts = []
    for _ in range(5):
        seen = {p: rng.randint(seen[p], ends[p]) for p in seen}
        random_cuts.append(seen)
    for n, stops in enumerate((cuts, [*random_cuts, ends])):
        tables = VersionedStore(spark, f"{scratch}/{n}")
        released = []
        for stop in stops:
            released += replay.ingest_new(spark, log.where(F.expr(" or ".join(f"partition = {p} and offset < {e}" for p, e in stop.items()))), tables)
        assert released == sorted(set(released)) and released[0] == DEFAULT_ORIGIN
        assert rows_of(tables.read_days(DAILY, schemas.DAILY_FACT)) == expected[0]
        assert rows_of(tables.read(STATS, schemas.STATION_STATS)) == expected[1]


def test_each_kafka_partition_has_one_ordered_writer_and_its_own_start(spark):
    """Made-up messages; the frame and the options are what Spark's connector gets."""
    rows = [(p, o, f"k{p}", f"{o}") for o in range(40, 0, -1) for p in (0, 1, 2)]
    records = logsink.kafka_records(spark.createDataFrame(rows, schemas.LOG_MESSAGE).repartition(7))
    assert dict(records.dtypes) == {"key": "binary", "value": "binary", "partition": "int"}
    tasks = records.withColumn("task", F.spark_partition_id()).collect()
    for p in (0, 1, 2):
        assert len({r.task for r in tasks if r.partition == p}) == 1
        assert [int(bytes(r.value)) for r in tasks if r.partition == p] == list(range(1, 41))
    assert logsink.kafka_start("traffic", {1: 7, 0: 12}) == '{"traffic": {"0": 12, "1": 7}}'


def test_reading_from_offsets(spark):
    rows = [(None, None, "traffic", p, o, dt.datetime(2025, 3, 1), 0) for p in (0, 1, 2) for o in range(5)]
    log = spark.createDataFrame(rows, schemas.TRAFFIC_LOG)
    found = logsink.from_offsets(log, {0: 3, 1: 5}).select("partition", "offset").collect()
    assert {tuple(r) for r in found} == {(0, 3), (0, 4), *((2, o) for o in range(5))}
