"""Data-quality monitors on small hand-made facts with hand-worked results."""

from __future__ import annotations

import datetime as dt

from roadstats import schemas
from roadstats.operators import monitoring

D = dt.date

# Invented facts (made up for the test): station 12 misses the 3rd and the 5th
# to 7th and repeats the 2nd; station 7 has one day; station 0 (readings
# without a station) misses days but is not a counter; one fact has no date.
FACTS = [
    (12, "Via Nord", D(2025, 1, 1), 100, 3, 1),
    (12, "Via Nord", D(2025, 1, 2), 80, 4, 1),
    (12, "Via Nord", D(2025, 1, 2), 80, 4, 1),
    (12, "Via Nord", D(2025, 1, 4), 70, 6, 1),
    (12, "Via Nord", D(2025, 1, 8), 90, 3, 2),
    (7, "Via Sud", D(2025, 1, 2), 5, 4, 1),
    (0, "", D(2025, 1, 1), 3, 0, 1),
    (0, "", D(2025, 1, 1), 4, 0, 1),
    (0, "", D(2025, 1, 8), 9, 0, 2),
    (None, "", D(2025, 1, 2), 2, 0, 1),
    (12, "Via Nord", None, 60, 0, None),
    (7, '"Via Sud', D(2025, 1, 4), None, 6, 1),
]


def facts(spark):
    return spark.createDataFrame(FACTS, schemas.DAILY_FACT)


def test_station_gaps(spark):
    got = {tuple(r) for r in monitoring.station_gaps(facts(spark)).collect()}
    assert got == {
        (12, D(2025, 1, 3), D(2025, 1, 3), 1),
        (12, D(2025, 1, 5), D(2025, 1, 7), 3),
        (7, D(2025, 1, 3), D(2025, 1, 3), 1),
    }


def test_network_daily_total(spark):
    got = {r.date: tuple(r)[1:] for r in monitoring.network_daily_total(facts(spark)).collect()}
    assert got == {
        D(2025, 1, 1): (1, 1, 100, 2, 7),
        D(2025, 1, 2): (2, 3, 165, 1, 2),
        D(2025, 1, 4): (2, 2, 70, 0, 0),
        D(2025, 1, 8): (1, 1, 90, 1, 9),
        None: (1, 1, 60, 0, 0),
    }
    total_facts = sum(v[1] + v[3] for v in got.values())
    assert total_facts == len(FACTS)


def test_reconcile_facts_covers_every_status(spark):
    # Invented stored and released facts (made up for the test).
    stored = facts(spark).where("date is not null")
    released = spark.createDataFrame([
        (12, "Via Nord", D(2025, 1, 1), 100, 3, 1),     # match
        (12, "Via Nord", D(2025, 1, 2), 80, 4, 1),      # the store holds it twice
        (12, "Via Nord", D(2025, 1, 4), 75, 6, 1),      # another count
        (12, "Via Nord", D(2025, 1, 5), 10, 7, 1),      # the store lost it
        (7, "Via Sud", D(2025, 1, 4), 11, 6, 1),        # stored total was damaged
        (0, "", D(2025, 1, 1), 3, 0, 1),
        (0, "", D(2025, 1, 1), 4, 0, 1),                # station 0 matches as a whole
        (12, "Via Nord", D(2025, 1, 20), 1, 1, 3),      # outside the compared days
    ], schemas.DAILY_FACT)
    days = spark.createDataFrame([(D(2025, 1, d),) for d in (1, 2, 4, 5, 8)], "date date")
    got = {(r.station_id, r.date): tuple(r)[2:]
           for r in monitoring.reconcile_facts(stored, released, days).collect()}
    assert got == {
        (12, D(2025, 1, 1)): (1, 100, 1, 100, "match"),
        (12, D(2025, 1, 2)): (2, 160, 1, 80, "count_differs"),
        (12, D(2025, 1, 4)): (1, 70, 1, 75, "total_differs"),
        (12, D(2025, 1, 5)): (None, None, 1, 10, "missing_in_store"),
        (12, D(2025, 1, 8)): (1, 90, None, None, "missing_in_log"),
        (7, D(2025, 1, 2)): (1, 5, None, None, "missing_in_log"),
        (7, D(2025, 1, 4)): (1, None, 1, 11, "total_differs"),
        (0, D(2025, 1, 1)): (2, 7, 2, 7, "match"),
        (0, D(2025, 1, 8)): (1, 9, None, None, "missing_in_log"),
        (None, D(2025, 1, 2)): (1, 2, None, None, "missing_in_log"),
    }
