"""Bulk load of a folder of export files, without the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .. import schemas
from ..functions.calendar import week_index
from ..operators import cleaning
from ..session import fresh_location, written
from ..sources import exports
from ..sources.versions import Change, VersionedStore
from .ingest import DAILY, write_statistics

LOADED_FACT = StructType([StructField("file_name", StringType()), *schemas.DAILY_FACT.fields])


def load_export_folder(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Store every clean row of the folder's ``*.csv`` files as a daily fact; return the facts.

    The facts, their statistics and the rejected lines replace those of an
    earlier load together, so loading a folder again changes nothing.
    """
    tables = VersionedStore(spark, state_dir or fresh_location(spark, "load_export_folder"))
    typed = written(cleaning.data_lines(exports.read_export_files(spark, folder)), "typed_lines")
    facts = typed.where(F.col("status") == "clean").withColumn("week", week_index(F.col("date"))).select(*LOADED_FACT.names)
    changes = [Change(DAILY, day, None) for day in tables.contents(DAILY)]
    changes += tables.write_days(DAILY, facts)
    changes += write_statistics(tables, tables.read_days(DAILY, schemas.DAILY_FACT, pending=changes))
    changes += tables.write("export_rejects", typed.where(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason"))
    tables.publish(changes)
    return tables.read_days(DAILY, LOADED_FACT)
