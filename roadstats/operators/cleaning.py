"""Typing and validation of export rows: counts, keys, dates and reject reasons.

Every check is a column expression, so one scan types all lines. A line is
rejected with the first failing check, in this order: ``bad_row`` (field
count differs from its header's), ``bad_count``, ``bad_key``, ``bad_date``.
Otherwise it is ``dropped`` when its count is 0 (missing counts are 0) and
``clean`` when not. Negative counts stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import parse_count, parse_day_first, parse_whole_number
from ..sources.exports import bind_export_lines

REASONS = ["bad_row", "bad_count", "bad_key", "bad_date"]
STATUSES = ["clean", "dropped", "rejected"]


def typed_lines(lines: DataFrame) -> DataFrame:
    """All lines with header flag, typed columns, status and reason."""
    bound = bind_export_lines(lines)
    typed = bound.select(
        "file_name", "line_no", "line", "is_header",
        (F.col("n_fields") != F.col("header_fields")).alias("_bad_row"),
        F.col("transiti_totale").alias("raw_count"),
        F.col("giorno").alias("raw_date"),
        parse_day_first(F.col("giorno")).alias("date"),
        parse_whole_number(F.col("n_giorno_settimana"), "int").alias("day_of_week"),
        parse_whole_number(F.col("postazione"), "bigint").alias("station_id"),
        F.col("strada").alias("station_name"),
        parse_count(F.col("transiti_totale")).alias("total_transits"))
    reason = (F.when(F.col("_bad_row"), F.lit("bad_row"))
              .when(F.col("total_transits").isNull(), F.lit("bad_count"))
              .when(F.col("station_id").isNull() | F.col("day_of_week").isNull(), F.lit("bad_key"))
              .when(F.col("date").isNull(), F.lit("bad_date")))
    return (typed.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNotNull(), F.lit("rejected"))
                        .when(F.col("total_transits") == 0, F.lit("dropped"))
                        .otherwise(F.lit("clean")))
            .drop("_bad_row"))


def data_lines(lines: DataFrame) -> DataFrame:
    return typed_lines(lines).where(~F.col("is_header"))


def normalize_counts(lines: DataFrame) -> DataFrame:
    return data_lines(lines).select(
        "file_name", "line_no", "raw_count", "total_transits",
        F.col("total_transits").isNotNull().alias("valid"))


def normalize_keys(lines: DataFrame) -> DataFrame:
    return data_lines(lines).select(
        "file_name", "line_no", "station_id", "day_of_week",
        (F.col("station_id").isNotNull() & F.col("day_of_week").isNotNull()).alias("keys_valid"))


def parse_export_dates(lines: DataFrame) -> DataFrame:
    return data_lines(lines).select("file_name", "line_no", "raw_date", "date")


CLEAN_COLUMNS = ["file_name", "line_no", "date", "day_of_week", "station_id", "station_name",
                 "total_transits"]


def clean_exports(lines: DataFrame) -> DataFrame:
    """Every data line typed and classified clean, dropped or rejected."""
    return data_lines(lines).select(*CLEAN_COLUMNS, "status", "reason")


def drop_zero_counts(lines: DataFrame) -> DataFrame:
    """Typed rows that are not rejected and whose count is not 0."""
    return data_lines(lines).where(F.col("status") == "clean").select(*CLEAN_COLUMNS)


def export_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be typed, with the raw text and the reason."""
    return (data_lines(lines).where(F.col("status") == "rejected")
            .select("file_name", "line_no", "line", "reason"))


def export_duplicates(lines: DataFrame) -> DataFrame:
    """Data lines repeated verbatim within a file: the text, its copies and
    the first and last line number holding it.

    Copies are counted with a partial aggregate, so a line repeated very many
    times costs no more than one repeated twice; no list of line numbers is
    built.
    """
    return (data_lines(lines).groupBy("file_name", "line")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"),
                 F.max("line_no").alias("last_line_no"))
            .where(F.col("copies") > 1))


def export_quality_report(lines: DataFrame) -> DataFrame:
    """Per export file: header lines, data lines, and data lines by outcome."""
    t = typed_lines(lines)
    data = ~F.col("is_header")
    counts = [F.count_if(F.col("is_header")).alias("header_lines"),
              F.count_if(data).alias("data_lines"),
              F.count_if(data & (F.col("status") == "clean")).alias("clean"),
              F.count_if(data & (F.col("status") == "dropped")).alias("dropped")]
    counts += [F.count_if(data & (F.col("reason") == r)).alias(r) for r in REASONS]
    return t.groupBy("file_name").agg(*counts)
