"""The message log: publishing and bounded reads.

On a cluster the log is a Kafka topic (``format='kafka'`` with the usual
``kafka.bootstrap.servers`` options; Spark's Kafka connector must be on the
classpath). Without a broker the same records are kept as a Parquet table with
the broker's columns, which is what the jobs default to.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

DEFAULT_TOPIC = "traffic"


def kafka_records(messages: DataFrame) -> DataFrame:
    """The records for a Kafka topic: each partition is written by one task, in the order of its messages.

    A broker numbers the messages itself, as they arrive.
    """
    return (messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                            F.col("partition").cast("int").alias("partition"), "offset")
            .repartition("partition").sortWithinPartitions("partition", "offset").drop("offset"))


def kafka_start(topic: str, offsets: dict[int, int]) -> str:
    """Kafka's ``startingOffsets`` for reading each partition from its own offset."""
    return json.dumps({topic: {str(p): offset for p, offset in sorted(offsets.items())}})


def from_offsets(log: DataFrame, offsets: dict[int, int]) -> DataFrame:
    """The messages from each partition's own offset on; partitions without one are read whole.

    The conditions reach the Parquet scan, which skips what lies before them.
    """
    if not offsets:
        return log
    wanted = [(F.col("partition") == p) & (F.col("offset") >= offset) for p, offset in sorted(offsets.items())]
    return log.where(reduce(lambda a, b: a | b, wanted, ~F.col("partition").isin(list(offsets))))


def write_log(messages: DataFrame, sink: str, fmt: str = "parquet",
              topic: str = DEFAULT_TOPIC, options: dict | None = None) -> None:
    """Publish ``partition, offset, key, value`` records.

    A broker assigns offsets itself; a Parquet log stores the given ones.
    """
    if fmt == "kafka":
        kafka_records(messages).write.format("kafka").options(**(options or {})).option("topic", topic).save()
        return
    records = messages.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"), F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"))
    # No shuffle: each task writes its rows in offset order. Messages numbered
    # by a range-partitioned ranking arrive as contiguous offset ranges, so
    # every file holds one range.
    (records.withColumn("timestamp", F.current_timestamp())
     .withColumn("timestamp_type", F.lit(0))
     .sortWithinPartitions("partition", "offset")
     .write.mode("overwrite").format(fmt).options(**(options or {})).save(sink))


def read_log(spark: SparkSession, source: str, fmt: str = "parquet",
             from_offset: int = 0, options: dict | None = None, starts: dict[int, int] | None = None,
             topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Bounded scan of the log from ``from_offset``, or each partition's own start, to its current end."""
    if starts:
        if fmt == "kafka":
            return read_log(spark, source, fmt, 0, {**(options or {}), "startingOffsets": kafka_start(topic, starts)})
        return from_offsets(read_log(spark, source, fmt, from_offset, options), starts)
    if fmt == "kafka":
        opts = dict(options or {})
        opts.setdefault("startingOffsets", "earliest")
        return (spark.read.format("kafka").options(**opts).load()
                .withColumnRenamed("timestampType", "timestamp_type")
                .where(F.col("offset") >= from_offset))
    return (spark.read.schema(schemas.TRAFFIC_LOG).format(fmt).options(**(options or {}))
            .load(source).where(F.col("offset") >= from_offset))
