"""Cleaning, sharding and replay jobs over the raw exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import DEFAULT_ORIGIN
from ..operators import cleaning, replay, sharding
from ..session import checkpoint_root, fresh_location, written
from ..sources import exports, log as logsink, shards
from ..sources.tables import read_export_lines

K_SHARDS = 2


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_export_lines(spark, tables_dir)


def read_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.read_exports(_lines(spark, tables_dir))


def union_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.union_exports(_lines(spark, tables_dir))


def clean_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_exports(_lines(spark, tables_dir))


def normalize_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.normalize_counts(_lines(spark, tables_dir))


def normalize_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.normalize_keys(_lines(spark, tables_dir))


def parse_export_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parse_export_dates(_lines(spark, tables_dir))


def drop_zero_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_zero_counts(_lines(spark, tables_dir))


def export_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export data lines that appear more than once in the same file."""
    return cleaning.export_duplicates(_lines(spark, tables_dir))


def export_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.export_quality_report(_lines(spark, tables_dir))


def export_rejects(spark: SparkSession, tables_dir: str,
                   quarantine_path: str | None = None) -> DataFrame:
    """Lines that cannot be typed, written to a quarantine folder and returned."""
    path = quarantine_path or fresh_location(spark, "export_rejects")
    rejects = cleaning.export_rejects(_lines(spark, tables_dir))
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_zero_counts(_lines(spark, tables_dir))


def shard_assignment(spark: SparkSession, tables_dir: str, k: int = K_SHARDS) -> DataFrame:
    return sharding.shard_assignment(clean_rows(spark, tables_dir), k)


def shard_rows(spark: SparkSession, tables_dir: str, k: int = K_SHARDS) -> DataFrame:
    # The boundaries and the rows are both read from lines that were typed once.
    return sharding.shard_rows(written(clean_rows(spark, tables_dir), "clean_rows"), k).select(
        "file_name", "line_no", "shard", "date", "day_of_week", "station_id", "station_name",
        "total_transits")


def order_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sharding.order_shards(shard_rows(spark, tables_dir))


def shard_roundtrip(spark: SparkSession, tables_dir: str, shard: int = 2) -> DataFrame:
    """Write every shard as CSV, then read the chosen one back."""
    path = fresh_location(spark, "shards")
    shards.write_shards(shard_rows(spark, tables_dir), path)
    return shards.read_shard(spark, path, shard)


def encode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay.encode_readings(shard_rows(spark, tables_dir)).select(
        "file_name", "line_no", "shard", "key", "value")


def day_markers(spark: SparkSession, tables_dir: str, origin: dt.date = DEFAULT_ORIGIN) -> DataFrame:
    return replay.day_markers(shard_rows(spark, tables_dir), origin)


def day_markers_reference(spark: SparkSession, tables_dir: str,
                          origin: dt.date = DEFAULT_ORIGIN) -> DataFrame:
    return replay.day_markers_reference(shard_rows(spark, tables_dir), origin)


def _publish(spark: SparkSession, sharded: DataFrame, origin: dt.date, partition: int,
             log_path: str | None) -> str:
    readings = replay.encode_readings(sharded)
    markers = replay.day_markers(sharded, origin)
    path = log_path or fresh_location(spark, "message_log")
    logsink.write_log(replay.message_log(readings, markers, partition), path)
    return path


def _published(spark: SparkSession, path: str, from_offset: int) -> DataFrame:
    return logsink.read_log(spark, path, from_offset=from_offset).select(
        "partition", "offset", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"))


def message_log(spark: SparkSession, tables_dir: str, partition: int = 0, from_offset: int = 0,
                origin: dt.date = DEFAULT_ORIGIN) -> DataFrame:
    """Publish readings and markers of all shards to one log partition; read back."""
    checkpoint_root(spark)
    sharded = shard_rows(spark, tables_dir).checkpoint(eager=True)
    path = _publish(spark, sharded, origin, partition, None)
    return _published(spark, path, from_offset)


def prepare_shards(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   k: int = K_SHARDS) -> DataFrame:
    """The whole cleaning job.

    Types and validates every export line, quarantines rejects under
    ``<out>/rejects``, assigns stations to ``k`` shards and writes each shard as
    sorted CSV under ``<out>/shards``. Returns the clean rows with their shard.
    """
    out = out_dir or fresh_location(spark, "prepare_shards")
    # Every line is typed once; rejects, shard boundaries and shards read the result.
    typed = cleaning.data_lines(_lines(spark, tables_dir)).checkpoint(eager=True)
    (typed.where(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason")
     .write.mode("overwrite").parquet(f"{out}/rejects"))
    clean = typed.where(F.col("status") == "clean").select(*cleaning.CLEAN_COLUMNS)
    sharded = sharding.shard_rows(clean, k)
    shards.write_shards(sharded, f"{out}/shards")
    return sharded.select("shard", "date", "day_of_week", "station_id", "station_name",
                          "total_transits", "file_name", "line_no")


def publish_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     origin: dt.date = DEFAULT_ORIGIN, partition: int = 0) -> DataFrame:
    """The whole replay job: prepare shards, read the shard files back, encode
    readings, add markers and publish everything to the log."""
    out = out_dir or fresh_location(spark, "publish_readings")
    prepare_shards(spark, tables_dir, out)
    sharded = shards.read_shards(spark, f"{out}/shards")
    path = _publish(spark, sharded, origin, partition, f"{out}/log")
    return _published(spark, path, 0)


# Reference SQL (DuckDB, over the input tables registered as views under their
# names) stating what the queries above return, in their plain formulation.

EXPORT_DUPLICATES_SQL = """
WITH files AS (
  SELECT file_name, ltrim(line, chr(65279)) AS header FROM export_lines WHERE line_no = 1),
data AS (
  SELECT e.file_name, e.line_no, e.line FROM export_lines e
  WHERE e.line_no <> 1
    AND ltrim(e.line, chr(65279)) NOT IN (SELECT header FROM files WHERE header IS NOT NULL))
SELECT file_name, line, count(*) AS copies, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no
FROM data GROUP BY file_name, line HAVING count(*) > 1
"""
