"""Shard files: comma CSV with a header, day-first dates and '"' quoting.

Each shard is a folder ``shard=<n>`` of CSV parts written in (date, station)
order. Quotes inside a field are doubled, fields are quoted only when they
hold a comma or a quote, and surrounding spaces are kept on both write and
read so names survive unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from .. import schemas

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "dateFormat": "dd/MM/yyyy",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}
# An empty name is written as two quotes, so that it differs from a missing one.
# Only an unquoted empty field is missing; the mark for it cannot occur in a name.
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "nullValue": "\0"}

_ROW_COLUMNS = [f.name for f in schemas.SHARD_ROW.fields]


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write every shard, sorted by date then station, one folder per shard."""
    ordered = sharded.orderBy("shard", "date", "station_id", "file_name", "line_no")
    renamed = ordered.select("shard", *[F.col(c).alias(h) for c, h in
                                        zip(_ROW_COLUMNS, schemas.SHARD_HEADER)])
    renamed.write.mode("overwrite").options(**CSV_OPTIONS).partitionBy("shard").csv(path)


def read_shard(spark: SparkSession, path: str, shard: int) -> DataFrame:
    """Rows of one shard, with the declared schema (columns bound by position).

    The shard is picked by partition pruning, so a shard without rows (no
    folder) reads as empty.
    """
    return read_shards(spark, path).where(F.col("shard") == F.lit(shard)).drop("shard")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every shard, with the shard number from the folder name."""
    schema = StructType([*schemas.SHARD_ROW.fields, StructField("shard", IntegerType())])
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
