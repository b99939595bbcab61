"""Join and ordering helpers that stay distributed under skew.

* ``checked_broadcast`` broadcasts a side only after counting it against a row
  bound; above the bound the caller's plan falls back to a shuffle join.
* ``global_position`` numbers rows in a total order without a single-partition
  window: rows are range-partitioned, sorted and numbered within their
  partition once (checkpointed), each partition is counted, and a partition's
  first position is the sum of the counts before it (a bounded table of one
  row per partition). A hot group is spread over many partitions instead of
  landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

# Largest side, in rows, that jobs broadcast. Above it they shuffle instead.
BROADCAST_MAX_ROWS = 2_000_000

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Largest table, in rows, that jobs bring to the driver as a local relation.
LOCAL_MAX_ROWS = 200_000


def bounded_local(df: DataFrame, max_rows: int = LOCAL_MAX_ROWS,
                  broadcast_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """Evaluate a small derived table once.

    Returns ``(table, broadcastable)``. When ``df`` has at most ``max_rows``
    rows it becomes a local relation (computed once, then broadcast to every
    task by the planner). Otherwise it is checkpointed in the shared
    checkpoint folder, so later uses do not recompute it either, and it is
    broadcastable only while it has at most ``broadcast_rows`` rows; beyond
    that, joins with it shuffle.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        return df.sparkSession.createDataFrame(rows, df.schema), True
    checkpoint_root(df.sparkSession)
    kept = df.checkpoint(eager=True)
    return kept, kept.limit(broadcast_rows + 1).count() <= broadcast_rows


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def global_position(df: DataFrame, order: Sequence[str | Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` should be a total order (add tie-breaking columns); ties get
    distinct positions in an arbitrary order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _cols(order)
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    # Range bounds come from sampling, and a second evaluation may sample other
    # rows; number the rows once and keep them in the shared checkpoint folder
    # so the counts and the rows agree.
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a proven bound, so the offsets are broadcast.
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_before"), F.lit(0)) + F.col("_idx") + 1)
            .drop("_pid", "_idx", "_before"))


def position_within(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column],
                    name: str = "position", broadcast_groups: bool = False) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group.

    Rows are numbered in (groups, order) globally, then each group's first
    global position is subtracted. The per-group minimum is a partial
    aggregate, and the join back is an equi-join on the group key that the
    adaptive planner splits when one group is hot. ``broadcast_groups`` states
    that the groups are few (such as shards), so their table is broadcast;
    otherwise it is broadcast only after its size is checked.
    """
    numbered = global_position(df, [*groups, *order], "_g")
    keys = [f"_k{i}" for i in range(len(groups))]
    first = (numbered.groupBy(*groups).agg(F.min("_g").alias("_g0"))
             .toDF(*keys, "_g0"))
    first = F.broadcast(first) if broadcast_groups else checked_broadcast(first)
    cond = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(groups, keys, strict=True)]
    return (numbered.join(first, cond)
            .select(*df.columns, (F.col("_g") - F.col("_g0") + 1).alias(name)))
