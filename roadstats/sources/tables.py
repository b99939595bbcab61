"""Scans of the input tables with declared schemas (Parquet by default).

Each reader takes the folder holding the tables; a table ``name`` lives at
``<folder>/<name>.parquet``. Declaring the schema skips inference, and the
Parquet scan receives pushed-down filters and only the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than the cluster has cores.

    A small table stored as one row group is read by a single task; parsing it
    then runs on one core. Large inputs already have many splits and are left
    alone (no extra shuffle). Filters and column pruning still reach the scan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return spread(spark.read.schema(schema).parquet(table_path(tables_dir, name)))


def read_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines", schemas.EXPORT_LINES)


def read_traffic_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "traffic_log", schemas.TRAFFIC_LOG)


def read_transit_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transit_docs", schemas.TRANSIT_DOCS)


def read_ingested_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingested_docs", schemas.INGESTED_DOCS)


def read_station_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_requests", schemas.STATION_REQUESTS)
