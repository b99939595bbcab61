"""Changes that make stored documents agree with what they should hold.

Documents are compared by content, all their values but the id; nulls equal
nulls. Contents are counted, not listed, so a document stored very often costs
no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import checked_broadcast

CONTENT = ["station_id", "station_name", "date", "total_transits", "day_of_week", "week"]


def content_changes(stored: DataFrame, due: DataFrame, days: DataFrame) -> DataFrame:
    """Contents of the given days that are stored more or less often than is due.

    ``change`` says how many documents to insert or, if negative, to delete.
    """
    both = (stored.select(*CONTENT, F.lit(1).alias("_stored"), F.lit(0).alias("_due"))
            .unionByName(due.select(*CONTENT, F.lit(0).alias("_stored"), F.lit(1).alias("_due"))))
    return (both.join(checked_broadcast(days), "date", "left_semi").groupBy(*CONTENT)
            .agg(F.sum("_stored").alias("copies_stored"), F.sum("_due").alias("copies_due"))
            .withColumn("change", F.col("copies_due") - F.col("copies_stored")).where("change != 0"))


def with_change(rows: DataFrame, changes: DataFrame, how: str = "inner") -> DataFrame:
    """Rows with the ``change`` of their content."""
    named = checked_broadcast(changes.select(*[F.col(c).alias(f"_{c}") for c in CONTENT], "change"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CONTENT]
    return rows.join(named, same, how).drop(*[f"_{c}" for c in CONTENT])


def _rank(order: str):
    return F.row_number().over(Window.partitionBy(*CONTENT).orderBy(order))


def changed_documents(stored: DataFrame, due: DataFrame, changes: DataFrame) -> DataFrame:
    """``stored`` after the changes: surplus documents are gone and missing ones added, all others keep their ``_id``.

    ``due`` documents bring the ids for inserts; one whose id is stored already is not inserted again.
    """
    surplus = with_change(stored, changes.where("change < 0"))
    deleted = surplus.withColumn("_rank", _rank("_id")).where(F.col("_rank") <= -F.col("change")).select("_id")
    missing = with_change(due, changes.where("change > 0")).join(stored.select("_id"), "_id", "left_anti")
    inserted = missing.withColumn("_rank", _rank("_id")).where(F.col("_rank") <= F.col("change"))
    return stored.join(checked_broadcast(deleted), "_id", "left_anti").unionByName(inserted.select(*stored.columns))


def _common_divisor(counts):
    """The greatest common divisor of an array; Euclid's method ends within 92 steps on 64-bit numbers."""
    def divide(a, b):
        start = F.struct(a.alias("a"), b.alias("b"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(92)), start, lambda s, _: F.when(s["b"] == 0, s).otherwise(
            F.struct(s["b"].alias("a"), (s["a"] % F.when(s["b"] != 0, s["b"])).alias("b"))))["a"]

    return F.aggregate(counts, F.lit(0).cast("long"), divide)


def times_stored(docs: DataFrame) -> DataFrame:
    """How many times each day was stored as a whole, for days stored more than once.

    It is the greatest number that divides the copies of every content of the day.
    """
    copies = docs.where(F.col("date").isNotNull()).groupBy(*CONTENT).agg(F.count(F.lit(1)).alias("_n"))
    return (copies.groupBy("date").agg(_common_divisor(F.collect_set("_n")).alias("times")).where("times > 1"))


def without_restarts(docs: DataFrame) -> DataFrame:
    """Keep one copy of each day that was stored several times as a whole; readings repeated within a day stay."""
    times = checked_broadcast(times_stored(docs))  # one row for each such day
    content = Window.partitionBy(*CONTENT)
    repeated = (docs.join(times, "date").withColumn("_copies", F.count(F.lit(1)).over(content)).withColumn("_rank", _rank("_id"))
                .where(F.col("_rank") * F.col("times") <= F.col("_copies")))
    return docs.join(times, "date", "left_anti").unionByName(repeated.select(*docs.columns))
