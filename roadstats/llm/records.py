"""Files of token ids as length-delimited binary records, with an offset index.

A shard file is a run of records, each framing one sequence:

    length of the payload   8 bytes, little-endian
    masked checksum of the length field   4 bytes
    payload   the ids, little-endian, ``width`` bytes each
    masked checksum of the payload   4 bytes

Checksums are CRC-32, rotated right by 15 bits plus a constant, so that data
which itself holds checksums does not look valid by chance. The index, a
Parquet table beside the shards, has one row per sequence with its shard,
place and length: readers take any sequences in any order without scanning
the shards.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.common import checked_broadcast

MASK_DELTA = 0xA282EAD8
HEAD, FOOT = "<QI", "<I"
HEAD_BYTES, FOOT_BYTES = struct.calcsize(HEAD), struct.calcsize(FOOT)
INDEX = "key long, shard int, position long, offset long, n_tokens long, before long"


class DamagedRecord(ValueError):
    """A record whose length or checksum does not fit its bytes."""


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + struct.pack(FOOT, masked_checksum(length)) + payload + struct.pack(FOOT, masked_checksum(payload))


def unframe(record: bytes) -> bytes:
    """The payload of one whole record, checked."""
    if len(record) < HEAD_BYTES + FOOT_BYTES:
        raise DamagedRecord("the record is cut short")
    length, check = struct.unpack_from(HEAD, record)
    payload = record[HEAD_BYTES:-FOOT_BYTES]
    if check != masked_checksum(record[:8]) or length != len(payload):
        raise DamagedRecord("the length of the record is damaged")
    if struct.unpack_from(FOOT, record, len(record) - FOOT_BYTES)[0] != masked_checksum(payload):
        raise DamagedRecord("the payload of the record is damaged")
    return payload


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that all executors share."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


def write(sequences: DataFrame, folder: str, encode: Callable[[pa.Array], Iterator[bytes]], width: int) -> None:
    """Write (key, text) to ``folder`` in ascending order of key.

    ``encode`` turns a column of texts into the ids of each, as bytes. A task
    writes its shard under a name of its own and then gives it the final one,
    so a repeated task replaces the shard by the same bytes.
    """
    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        shard, offset, before, position = task.partitionId(), 0, 0, 0
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        name = f"{path}/shard-{shard:06d}.records"
        with store.open_output_stream(f"{name}.{task.taskAttemptId()}") as out:
            for batch in batches:
                rows = []
                for key, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1)), strict=True):
                    n = len(ids) // width
                    rows.append((key, shard, position, offset, n, before))
                    record = frame(ids)
                    out.write(record)
                    offset, before, position = offset + len(record), before + n, position + 1
                if rows:
                    columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "shard", "position", "offset", "n_tokens", "before"])
        store.move(f"{name}.{task.taskAttemptId()}", name)

    ordered = sequences.select("key", "text").repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(save, INDEX).write.parquet(f"{folder}/index")


def read(spark: SparkSession, folder: str, width: int) -> DataFrame:
    """Return (key, start, ids) of every sequence, ``start`` being the ids of all sequences before it."""
    kind = np.dtype(f"<u{width}")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            ids = []
            shards, offsets, counts = (batch.column(k).to_numpy() for k in (2, 3, 4))
            for shard in np.unique(shards):
                with store.open_input_file(f"{path}/shard-{shard:06d}.records") as source:
                    for offset, n in zip(offsets[shards == shard].tolist(), counts[shards == shard].tolist(), strict=True):
                        source.seek(offset)
                        payload = unframe(source.read(n * width + HEAD_BYTES + FOOT_BYTES))
                        ids.append(np.frombuffer(payload, kind).astype("<u4").tobytes())
            order = np.argsort(np.argsort(shards, kind="stable"), kind="stable")
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ids, pa.binary()).take(pa.array(order))],
                                             ["key", "start", "ids"])

    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    # One row per shard.
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        F.col("shard").alias("_shard"),
        F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    placed = index.join(checked_broadcast(shards), F.col("shard") == F.col("_shard"))
    return placed.select("key", (F.col("base") + F.col("before")).alias("start"), "shard", "offset", "n_tokens").mapInArrow(
        load, "key long, start long, ids binary")
