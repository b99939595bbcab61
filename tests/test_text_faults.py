"""Odd text survives parsing, encoding and the shard files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadstats import schemas
from roadstats.functions.parsing import parse_count, parse_day_first, parse_signed_int, parse_whole_number
from roadstats.functions.text import split_fields
from roadstats.operators.replay import reading_value
from roadstats.sources import shards


@pytest.mark.parametrize("end", ["\n", "\r", " "])
def test_a_line_end_after_a_number_is_no_number(spark, end):
    c = F.col("v")
    row = spark.createDataFrame([("950" + end, "01/02/2025" + end)], "v string, d string").select(
        parse_count(c), parse_whole_number(c, "int"), parse_signed_int(c), parse_day_first(F.col("d"))).first()
    assert tuple(row) == (None, None, None, None)


def test_quoted_fields_keep_line_separators(spark):
    line = '1,"a b, ""c""\nd",2'
    assert spark.createDataFrame([(line,)], "v string").select(split_fields(F.col("v"), ",")).first()[0] == ["1", 'a b, "c"\nd', "2"]


def test_a_missing_name_leaves_an_empty_field(spark):
    row = spark.createDataFrame([(dt.date(2025, 1, 2), 4, 7, None, 9)], "d date, w int, s long, n string, t long")
    assert row.select(reading_value(*[F.col(c) for c in "dwsnt"])).first()[0] == "02/01/2025,4,7,,9"


def test_names_survive_the_shard_files(spark, scratch):
    names = ["", None, "a\rb", 'say "x", y', " spaced ", "é "]
    fields = {f.name: f.dataType.simpleString() for f in schemas.SHARD_ROW.fields}
    rows = spark.createDataFrame([(k, n) for k, n in enumerate(names)], "line_no long, station_name string")
    full = rows.select(F.lit(1).alias("shard"), F.lit("f").alias("file_name"), "line_no", *[
        F.col("station_name") if c == "station_name" else F.lit(dt.date(2025, 1, 2)) .alias(c) if kind == "date"
        else F.col("line_no").cast(kind).alias(c) for c, kind in fields.items() if c not in ("file_name", "line_no")])
    shards.write_shards(full, f"{scratch}/shards")
    found = shards.read_shard(spark, f"{scratch}/shards", 1).orderBy("station_id").collect()
    assert [r["station_name"] for r in found] == names
