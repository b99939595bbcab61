"""Link texts whose SimHash fingerprints differ in a few bits.

Every shingle of a text votes with its 64-bit hash; the fingerprint has a bit
where more than half of the shingles have it. Two fingerprints within a
distance meet in the middle: some value lies within half the distance of both.
So every fingerprint lists all values within that radius, and equal values bring
the partners together.

Listing the whole ball is dear: 2,081 values for a distance of 4. Of two
fingerprints within the distance, one half of the bits differs in at most half
as many places. Therefore the balls are first drawn around the two halves (66
values), and fingerprints that meet there are verified. Only where very many
meet, as in a crowd of near copies, the whole balls are listed. There no check
is needed, as all that share a value are within the distance, and at most a
ball's worth of fingerprints can share one, so no group grows with the table.

A null text and a text without words have the fingerprint 0, which is linked like
any other. Equal fingerprints are one class. Rows without a key are linked too but
never name a component.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..operators.common import checked_broadcast
from .common import documents, empty_if_null, keep, parts
from .components import components

SHINGLE_WORDS = 5
DISTANCE = 4
HASH_SEED = 42
# Fingerprints that are compared with each other where they meet; more are a crowd.
CROWD = 64

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
# One 16-bit counter for every 16th bit; a part of a text has fewer shingles than such a counter holds.
_COUNTERS = np.uint64(0x0001000100010001)
_PART_BYTES = 100_000


def shingle_hashes(text: bytes, words: int) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``words`` words, A-Z lower-cased, repeats included; a shorter text is one run."""
    held: list[bytes] = []
    whole = True
    for start, end in parts(text, _SPACE, _PART_BYTES):
        held += text[start:end].lower().split()
        if len(held) >= words:
            whole = False
            joined = b" ".join(held)
            ends = np.cumsum(np.fromiter(map(len, held), np.int64, len(held)) + 1) - 1
            starts = np.concatenate(([0], ends[:-1] + 1))[:len(held) - words + 1]
            yield np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[words - 1:].tolist(), strict=True)),
                              np.uint64, len(starts))
            held = held[len(held) - words + 1:]
    if whole and held:
        yield np.array([xxh64_intdigest(b" ".join(held), HASH_SEED)], np.uint64)


def fingerprints(texts: pa.Array, words: int) -> np.ndarray:
    """The fingerprint of every text."""
    votes, total = np.zeros((len(texts), 64), np.int64), np.zeros(len(texts), np.int64)
    held: list[np.ndarray] = []
    owners: list[int] = []

    def count() -> None:
        hashes, starts = np.concatenate(held), np.cumsum([0, *map(len, held[:-1])])
        np.add.at(total, owners, [len(x) for x in held])
        for bit in range(16):
            four = np.add.reduceat((hashes >> np.uint64(bit)) & _COUNTERS, starts)
            for k in range(4):
                np.add.at(votes[:, bit + 16 * k], owners, ((four >> np.uint64(16 * k)) & np.uint64(0xFFFF)).astype(np.int64))
        held.clear()
        owners.clear()

    size = 0
    for k, text in enumerate(texts.cast(pa.binary() if pa.types.is_string(texts.type) else pa.large_binary())):
        for hashes in shingle_hashes(text.as_py() or b"", words):
            held.append(hashes)
            owners.append(k)
            size += len(hashes)
            if size > 1 << 17:
                count()
                size = 0
    if held:
        count()
    return np.packbits(2 * votes > total[:, None], axis=1, bitorder="little").view("<u8").ravel()


def flips(bits: int, radius: int) -> list[int]:
    """Every way to change up to ``radius`` of ``bits`` bits, as signed 64-bit masks."""
    masks = [sum(1 << b for b in chosen) for n in range(radius + 1) for chosen in combinations(range(bits), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _link_groups(distance: int):
    """Lists of fingerprints to links that join all of a list that are connected by steps within the distance."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, ends = batch.column(0).values.to_numpy(), batch.column(0).offsets.to_numpy()
            sizes = np.diff(ends)
            for size in np.unique(sizes).tolist():
                rows = ends[:-1][sizes == size]
                for first in range(0, len(rows), max(1, (1 << 20) // size ** 2)):
                    group = values[rows[first:first + max(1, (1 << 20) // size ** 2), None] + np.arange(size)]
                    near = np.bitwise_count((group[:, :, None] ^ group[:, None, :]).view(np.uint64)) <= distance
                    label = np.broadcast_to(np.arange(size), group.shape)
                    while True:
                        lower = np.where(near, label[:, None, :], size).min(axis=2)
                        if (lower == label).all():
                            break
                        label = lower
                    linked = label != np.arange(size)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(group[linked]), pa.array(np.take_along_axis(group, label, axis=1)[linked])], ["a", "b"])
    return link


def fingerprint_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(a, b) between different values of ``fingerprint``; they connect all that lie within the distance of each other."""
    halves = F.explode(F.array(F.col("fingerprint").bitwiseAND(0xFFFFFFFF),
                               F.shiftrightunsigned("fingerprint", 32) + F.lit(1 << 32))).alias("half")
    near = F.explode(F.lit(flips(32, (distance // 2 + 1) // 2))).alias("flip")
    met = (prints.select("fingerprint", halves).select("fingerprint", "half", near)
           .select("fingerprint", F.col("half").bitwiseXOR(F.col("flip")).alias("value")))
    shared = keep(met.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-halves")
    met = met.join(checked_broadcast(shared), "value")
    few = (met.where(F.col("n") <= CROWD).groupBy("value").agg(F.collect_list("fingerprint").alias("group"))
           .select("group").mapInArrow(_link_groups(distance), "a long, b long"))

    crowd = keep(met.where(F.col("n") > CROWD).select("fingerprint").distinct(), "crowded-fingerprints")
    balls = (crowd.select("fingerprint", F.explode(F.lit(flips(64, (distance + 1) // 2))).alias("flip"))
             .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
             .agg(F.collect_list("fingerprint").alias("group")).where(F.size("group") > 1)
             .select(F.explode("group").alias("a"), F.array_min("group").alias("b")).where("a != b"))
    return few.union(balls).distinct()


def similar_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                         distance: int = DISTANCE) -> DataFrame:
    """Return (key, fingerprint, component_id) for every row.

    Rows are linked when their fingerprints, signed 64-bit numbers here, differ in
    at most ``distance`` bits (an even number); a component is named by its
    smallest key.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fingerprints(batch.column(1), words).view(np.int64))],
                                             ["key", "fingerprint"])

    rows = keep(docs.select(F.col(key).cast("long").alias("key"), empty_if_null(text).alias("text"))
                .mapInArrow(describe, "key long, fingerprint long"), "fingerprints")
    prints = keep(rows.groupBy("fingerprint").agg(F.min("key").alias("least")), "different-fingerprints")
    owners = components(fingerprint_links(prints.select("fingerprint"), distance))
    named = (prints.join(owners, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def document_simhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in at most four bits."""
    found = similar_fingerprints(documents(spark, tables_dir), words=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
