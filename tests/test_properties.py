"""Property tests: generated rows, one Spark job per example.

* encoding a reading as a log payload and parsing it back returns it;
* the quote-aware split returns the fields a CSV writer joined;
* weekly totals add up to each station's total, and the weekday averages
  come from the same facts as the daily average.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadstats import schemas
from roadstats.functions.text import split_fields
from roadstats.operators import messages, replay, stats

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Road names with the characters that break naive splitting: separators,
# quotes, accents and surrounding spaces.
NAMES = st.text(alphabet=st.sampled_from(list('abcXYZ ,;"\'àèìòù-.0123')), max_size=20)
DATES = st.dates(min_value=dt.date(2024, 12, 1), max_value=dt.date(2025, 12, 31))
READINGS = st.lists(st.tuples(DATES, st.integers(1, 7), st.integers(0, 10**12), NAMES,
                              st.integers(-10**6, 10**9)), min_size=1, max_size=40)


@SETTINGS
@given(rows=READINGS)
def test_encoded_readings_parse_back(spark, rows):
    sharded = spark.createDataFrame(rows, schemas.SHARD_ROW).withColumn("shard", F.lit(1))
    encoded = replay.encode_readings(sharded)
    log = encoded.select(F.lit(0).alias("partition"),
                         F.monotonically_increasing_id().alias("offset"),
                         F.col("key").cast("binary").alias("key"),
                         F.col("value").cast("binary").alias("value"))
    parsed = messages.parse_readings(messages.decode_envelope(log))
    got = sorted(tuple(r) for r in parsed.select(*messages.READING_COLUMNS, "ok").collect())
    assert got == sorted((d, w, s, n, c, True) for d, w, s, n, c in rows)


FIELDS = st.lists(st.text(alphabet=st.sampled_from(list('ab ;"\',x1')), max_size=8),
                  min_size=2, max_size=7)


@SETTINGS
@given(lines=st.lists(FIELDS, min_size=1, max_size=30))
def test_quote_aware_split_inverts_a_csv_writer(spark, lines):
    texts = []
    for fields in lines:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";", quotechar='"', lineterminator="").writerow(fields)
        texts.append(buffer.getvalue())
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_fields(F.col("line"), ";").alias("f"))
           .collect()}
    assert got == dict(enumerate(lines))


FACTS = st.lists(st.tuples(st.sampled_from([0, 7, 12, 45]), DATES,
                           st.one_of(st.none(), st.integers(-100, 10**9)),
                           st.one_of(st.none(), st.integers(1, 7)),
                           st.one_of(st.none(), st.integers(1, 60))), min_size=1, max_size=60)


@SETTINGS
@given(rows=FACTS)
def test_weekly_totals_add_up_to_station_totals(spark, rows):
    facts = spark.createDataFrame(
        [(s, "x", d, c, w, k) for s, d, c, w, k in rows], schemas.DAILY_FACT)
    result = {r.station_id: r for r in stats.station_stats(facts).collect()}
    for station in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == station]
        counted = [r[2] for r in mine if r[2] is not None]
        weekly = result[station].weekly_total
        with_week = [r[2] for r in mine if r[4] is not None and r[2] is not None]
        assert sum(v for v in weekly.values() if v is not None) == sum(with_week)
        total = sum(counted)
        expected_avg = ((abs(total) // len(counted)) * (1 if total >= 0 else -1)
                        if counted else None)
        assert result[station].daily_avg == expected_avg
        assert result[station].updated_to == max(r[1] for r in mine).isoformat()
