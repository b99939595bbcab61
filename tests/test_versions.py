"""Readers of versioned tables see a whole old or new state, whatever a writer does."""

import datetime as dt

import pytest

from roadstats import schemas
from roadstats.plans import ingest
from roadstats.sources.versions import VersionedStore

from .helpers import rows_of

DAYS = [dt.date(2025, 3, d) for d in range(1, 5)]


def facts(spark, *rows):
    return spark.createDataFrame([(s, "Via", d, n, 1, 9) for s, d, n in rows], schemas.DAILY_FACT)


def test_days_are_replaced_whole_and_together_with_other_tables(spark, scratch):
    tables = VersionedStore(spark, scratch)
    assert rows_of(tables.read_days("facts", schemas.DAILY_FACT)) == rows_of(facts(spark))
    first = facts(spark, (1, DAYS[0], 10), (1, DAYS[1], 11), (2, DAYS[1], 12), (3, None, 13))
    tables.publish(tables.write_days("facts", first) + tables.write("note", facts(spark, (1, DAYS[0], 1))))
    before = tables.read_days("facts", schemas.DAILY_FACT)
    assert rows_of(before) == rows_of(first)

    # A writer that stops before publishing changes nothing.
    changes = tables.write_days("facts", facts(spark, (9, DAYS[0], 90)), [DAYS[0], DAYS[1], DAYS[2]])
    changes += tables.write("note", facts(spark, (2, DAYS[0], 2)))
    assert rows_of(tables.read_days("facts", schemas.DAILY_FACT)) == rows_of(first)
    assert rows_of(tables.read_days("facts", schemas.DAILY_FACT, pending=changes)) == rows_of(facts(spark, (9, DAYS[0], 90), (3, None, 13)))
    assert tables.replaced_folders() == []
    tables.publish(changes)
    assert rows_of(tables.read_days("facts", schemas.DAILY_FACT)) == rows_of(facts(spark, (9, DAYS[0], 90), (3, None, 13)))
    assert rows_of(tables.read_days("facts", schemas.DAILY_FACT, [None])) == rows_of(facts(spark, (3, None, 13)))
    assert rows_of(tables.read("note", schemas.DAILY_FACT)) == rows_of(facts(spark, (2, DAYS[0], 2)))

    # A reader that began before still sees the old days; what nobody names any more is listed.
    assert rows_of(before) == rows_of(first)
    assert len(tables.replaced_folders()) == 3 and tables.replaced_folders(keep_versions=2) == []


def test_additions_and_newest_rows(spark, scratch):
    tables = VersionedStore(spark, scratch)
    tables.publish(tables.write_days("facts", facts(spark, (1, DAYS[0], 10))) + tables.write("stats", facts(spark, (1, DAYS[0], 1), (2, DAYS[0], 2))))
    tables.publish(tables.write_days("facts", facts(spark, (1, DAYS[0], 20)), adds=True) + tables.write("stats", facts(spark, (2, DAYS[1], 3)), adds=True))
    assert rows_of(tables.read_days("facts", schemas.DAILY_FACT)) == rows_of(facts(spark, (1, DAYS[0], 10), (1, DAYS[0], 20)))
    assert rows_of(tables.read_newest("stats", schemas.DAILY_FACT, "station_id")) == rows_of(facts(spark, (1, DAYS[0], 1), (2, DAYS[1], 3)))
    with pytest.raises(ValueError, match="outside the days"):
        tables.write_days("facts", facts(spark, (1, DAYS[0], 1)), [DAYS[1]])


def test_an_ingest_that_stops_between_any_two_writes_leaves_the_old_tables(spark, sf0001, scratch, monkeypatch):
    log = spark.read.schema(schemas.TRAFFIC_LOG).parquet(f"{sf0001}/traffic_log.parquet")
    middle = log.approxQuantile("offset", [0.5], 0)[0]
    tables = VersionedStore(spark, scratch)
    ingest.ingest_log(spark, log.where(log["offset"] <= middle), tables, producers=2)

    def state():
        return (rows_of(tables.read_days(ingest.DAILY, schemas.DAILY_FACT)), rows_of(tables.read(ingest.STATS, schemas.STATION_STATS)),
                set(tables.contents(ingest.RELEASED)))

    old, write = state(), VersionedStore.write
    for stop in range(4):
        left = [stop]

        def crash(self, *args, **named):
            if not left[0]:
                raise RuntimeError("lost")
            left[0] -= 1
            return write(self, *args, **named)

        monkeypatch.setattr(VersionedStore, "write", crash)
        with pytest.raises(RuntimeError, match="lost"):
            ingest.ingest_log(spark, log, tables, producers=2)
        monkeypatch.setattr(VersionedStore, "write", write)
        assert state() == old
    ingest.ingest_log(spark, log, tables, producers=2)
    fresh = VersionedStore(spark, f"{scratch}/fresh")
    ingest.ingest_log(spark, log, fresh, producers=2)
    assert state()[0] == rows_of(fresh.read_days(ingest.DAILY, schemas.DAILY_FACT)) != old[0]
    assert state()[1] == rows_of(fresh.read(ingest.STATS, schemas.STATION_STATS))
