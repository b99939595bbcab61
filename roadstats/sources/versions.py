"""Tables that change as a whole: readers see the old state or the new one, never a mixture.

Data is only ever written to new folders. What a table consists of is said by a
small log of changes: for each table and day, the folder that now holds it.
``publish`` appends all changes of a job as one file, which appears at once.
Until then nothing has changed; a job that stops half-way leaves folders that no
one reads. A day can be replaced by nothing, and several tables change together.

Only one job may publish to a store at a time. Folders that later changes
replaced stay, so that running readers can finish; ``replaced_folders`` lists
them for the store's owner to delete.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import path_exists

CHANGES = "version long, table string, day date, folder string, adds boolean"
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Change:
    """The new content of a table or of one of its days: a folder (or none), in place of the old ones or beside them."""

    table: str
    day: dt.date | None
    folder: str | None
    adds: bool = False


class VersionedStore:
    """The tables under one root folder of the shared file system."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> list[tuple[int, Change]]:
        """All changes in order: one for each written table and day, so they fit the driver."""
        path = f"{self.root}/changes"
        if not path_exists(self.spark, path):
            return []
        rows = self.spark.read.schema(CHANGES).parquet(path).collect()
        return sorted(((r["version"], Change(r["table"], r["day"], r["folder"], r["adds"])) for r in rows), key=lambda x: x[0])

    def contents(self, table: str, pending: list[Change] = ()) -> dict[dt.date | None, list[str]]:
        """The folders of each day of a table (of None for a table without days), oldest first."""
        found: dict[dt.date | None, list[str]] = {}
        for change in [*(c for _, c in self._log()), *pending]:
            if change.table == table:
                kept = found.get(change.day, []) if change.adds else []
                found[change.day] = kept + [change.folder] if change.folder else kept
        return found

    def write(self, table: str, rows: DataFrame, adds: bool = False) -> list[Change]:
        """Write a whole table, or an addition to it; ``publish`` makes it current."""
        folder = f"run={uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.root}/{table}/{folder}")
        return [Change(table, None, folder, adds)]

    def write_days(self, table: str, rows: DataFrame, days: list[dt.date | None] | None = None, adds: bool = False) -> list[Change]:
        """Write whole days (or additions to them) of a table with a ``date``.

        ``days`` are replaced even if they have no rows; by default the days of the rows.
        Tasks get ranges of dates, stations and, where rows have one, log positions, so
        that a task writes few days and a large day is written by many tasks.
        """
        folder = f"run={uuid.uuid4().hex[:12]}"
        order = [c for c in ("date", "station_id", "partition", "offset", "_id") if c in rows.columns]
        path = f"{self.root}/{table}/{folder}"
        rows.repartitionByRange(*order).write.partitionBy("date").parquet(path)
        filled = {r["date"] for r in self.spark.read.schema(rows.schema).parquet(path).select("date").distinct().collect()}
        if days is not None and not filled <= set(days):
            raise ValueError(f"rows of {table} lie outside the days to replace")
        return [Change(table, day, folder if day in filled else None, adds) for day in (filled if days is None else days)]

    def publish(self, changes: list[Change]) -> None:
        """Make all changes current at once."""
        if changes:
            version = 1 + max((v for v, _ in self._log()), default=0)
            rows = [(version, c.table, c.day, c.folder, c.adds) for c in changes]
            self.spark.createDataFrame(rows, CHANGES).coalesce(1).write.mode("append").parquet(f"{self.root}/changes")

    def read(self, table: str, schema: StructType, pending: list[Change] = ()) -> DataFrame:
        """A table without days, with all additions."""
        folders = self.contents(table, pending).get(None, [])
        return self._load([f"{self.root}/{table}/{f}" for f in folders], schema)

    def read_newest(self, table: str, schema: StructType, key: str, pending: list[Change] = ()) -> DataFrame:
        """A table without days whose additions replace earlier rows with the same key."""
        folders = self.contents(table, pending).get(None, [])
        if len(folders) < 2:
            return self.read(table, schema, pending)
        rows = None
        for age, folder in enumerate(folders):
            part = self._load([f"{self.root}/{table}/{folder}"], schema).select(F.struct("*").alias("row"), F.lit(age).alias("age"))
            rows = part if rows is None else rows.union(part)
        return rows.groupBy(F.col(f"row.{key}")).agg(F.max_by("row", "age").alias("row")).select("row.*")

    def read_days(self, table: str, schema: StructType, days: list[dt.date | None] | None = None,
                  pending: list[Change] = ()) -> DataFrame:
        """All days of a table, or the given ones; only their folders are read."""
        paths = [f"{self.root}/{table}/{folder}/date={day or _NO_DAY}" for day, folders in self.contents(table, pending).items()
                 if days is None or day in days for folder in folders]
        return self._load(paths, schema, f"{self.root}/{table}")

    def _load(self, paths: list[str], schema: StructType, base: str | None = None) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        return (reader.option("basePath", base) if base else reader).parquet(*paths).select(*schema.names)

    def replaced_folders(self, keep_versions: int = 1) -> list[str]:
        """Folders that none of the newest ``keep_versions`` states names; a day's folder is listed apart from its run's."""
        log = self._log()
        newest = sorted({v for v, _ in log})[-keep_versions:]
        named: set[tuple[str, dt.date | None, str]] = set()
        for version in newest:
            now: dict[tuple[str, dt.date | None], list[str]] = {}
            for v, c in log:
                if v <= version:
                    kept = now.get((c.table, c.day), []) if c.adds else []
                    now[c.table, c.day] = kept + [c.folder] if c.folder else kept
            named |= {(*place, folder) for place, folders in now.items() for folder in folders}
        by_day = {c.table for _, c in log if c.day is not None}
        return sorted(f"{self.root}/{table}/{folder}" + (f"/date={day or _NO_DAY}" if table in by_day else "")
                      for table, day, folder in {(c.table, c.day, c.folder) for _, c in log if c.folder} - named)
