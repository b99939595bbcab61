"""Raw CSV exports, bound to columns by each file's own header.

The exports arrive as text lines (``file_name, line_no, line``). Line 1 of a
file is its header; files may order their columns differently, and a header
can repeat inside a file. Each line is split on ';' with '"' quoting and its
fields are bound by name through the file's header, so every layout yields
the same columns. The header table has one row per file and is broadcast only
after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import split_fields, strip_bom
from ..operators.common import bounded_local, checked_broadcast
from ..session import written

# Header names of the export columns and the column names they get here.
EXPORT_FIELDS = [
    ("Giorno", "giorno"),
    ("N Giorno Settimana", "n_giorno_settimana"),
    ("Postazione", "postazione"),
    ("Strada", "strada"),
    ("Transiti - Totale", "transiti_totale"),
    ("Note", "note"),
]
USED_FIELDS = [c for _, c in EXPORT_FIELDS if c != "note"]
SEPARATOR = ";"


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all ``*.csv`` files of a folder, as (file_name, line_no, line).

    Many tasks can share a file. A task numbers the lines of its block of the
    file, and the lines of all earlier blocks are added; there is one row for each
    block, so this table is small. Lines end with a line feed, with or
    without a carriage return before it; a byte-order mark at the start of a file is no part of its first line.
    """
    lines = (spark.read.option("lineSep", "\n").text(f"{folder.rstrip('/')}/*.csv")
             .select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_block_start").alias("_block"), F.regexp_replace("value", r"\r\z", "").alias("line")))
    # Blocks are cut anew whenever the files are read, so the lines are written with their order.
    lines = written(lines.withColumn("_order", F.monotonically_increasing_id()), "export_lines")
    blocks = lines.groupBy("_path", "_block").agg(F.min("_order").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_path", "_block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    return (lines.join(checked_broadcast(blocks), ["_path", "_block"])
            .select("file_name", (F.col("_before") + F.col("_order") - F.col("_first") + 1).alias("line_no"), "line"))


def _file_headers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per file: the header text and the position of each named column."""
    headers = lines.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_hfile"), strip_bom(F.col("line")).alias("_header"))
    names = split_fields(F.col("_header"), SEPARATOR)
    layout = headers.select(
        "_hfile", "_header", F.size(names).alias("header_fields"),
        *[F.array_position(names, F.lit(h)).cast("int").alias(f"_pos_{c}")
          for h, c in EXPORT_FIELDS])
    layout, small = bounded_local(layout)
    texts = layout.select(F.col("_header").alias("_htext")).distinct()
    if small:
        return F.broadcast(layout), F.broadcast(texts)
    return layout, texts


def bind_export_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``is_header``, its field count and its named fields.

    A line is a header when it is line 1 of its file or equals (ignoring a
    byte-order mark) the header of any file. Fields a line lacks, and columns
    its file's header lacks, are null; an empty field is ''.
    """
    layout, texts = _file_headers(lines)
    text = lines.withColumn("_text", strip_bom(F.col("line")))
    joined = (text.join(texts, F.col("_text") == F.col("_htext"), "left")
              .join(layout, F.col("file_name") == F.col("_hfile"), "left"))
    tokenized = joined.select(
        "file_name", "line_no", "line", "header_fields",
        ((F.col("line_no") == 1) | F.col("_htext").isNotNull()).alias("is_header"),
        split_fields(F.col("_text"), SEPARATOR).alias("_fields"),
        *[f"_pos_{c}" for _, c in EXPORT_FIELDS])
    return tokenized.select(
        "file_name", "line_no", "line", "is_header", "header_fields",
        F.size("_fields").alias("n_fields"),
        *[F.get(F.col("_fields"), F.col(f"_pos_{c}") - 1).alias(c) for _, c in EXPORT_FIELDS])


def read_exports(lines: DataFrame) -> DataFrame:
    """One row per data line, fields bound by header name, as text."""
    return (bind_export_lines(lines).where(~F.col("is_header"))
            .select("file_name", "line_no", *[c for _, c in EXPORT_FIELDS]))


def union_exports(lines: DataFrame) -> DataFrame:
    """All exports concatenated by column name into the five used columns."""
    return read_exports(lines).select("file_name", "line_no", *USED_FIELDS)
