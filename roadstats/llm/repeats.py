"""Remove long passages that occur more than once in a corpus, by prefix-free parsing.

A byte is removed if a string of ``length`` bytes that covers it also starts
anywhere else in the texts. Strings do not cross texts, and all are judged on
the input.

Every text is parsed into phrases that overlap like the strings do. A rolling
hash picks triggers: each string has one, the place of the smallest hash in it,
so equal strings have equal triggers. A phrase holds the consecutive strings
with the same trigger. Phrases, not bytes, are then brought into order:

* a phrase that occurs twice has only repeated strings;
* different phrases with equal triggers form a small dictionary, whose strings
  are ordered to find the equal ones;
* a phrase whose trigger occurs nowhere else has no repeated string.

Only phrases of the second kind are read again. Equality is decided on 64-bit
hashes. Null texts count as empty. Keys must be distinct; rows without a key
keep their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, empty_if_null, keep, mix, text_slices, utf8
from .similarity import _blocks

LENGTH = 200
TRIGGER = 50
_STEP = 0x5851F42D4C957F2D
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


class RangeHashes:
    """Hashes of any ranges of a run of bytes; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray) -> None:
        powers = np.full(len(data) + 1, _STEP, np.uint64)
        back = np.full(len(data) + 1, pow(_STEP, -1, 1 << 64), np.uint64)
        powers[0] = back[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.back = np.multiply.accumulate(back)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers[:-1], dtype=np.uint64)))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))

    def all(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.back[:n] + np.uint64(length))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def phrases(data: np.ndarray, offsets: np.ndarray, length: int, trigger: int):
    """(text, start in the text, bytes, trigger hash, phrase hash) of all phrases of a slice of texts."""
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    hashes = RangeHashes(data)
    grams = hashes.all(trigger)
    bits = np.uint64(len(grams).bit_length())
    ranked = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    at = (_sliding_minimum(ranked, length - trigger + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    rest = np.repeat(offsets[1:], np.diff(offsets))[:len(at)] - np.arange(len(at))
    inside = np.flatnonzero(rest >= length)  # starts of strings that end within their text
    if not len(inside):
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    new = np.flatnonzero(np.concatenate(([True], (np.diff(inside) != 1) | (np.diff(at[inside]) != 0))))
    start, last = inside[new], inside[np.append(new[1:], len(inside)) - 1]
    end = last + length
    text = np.searchsorted(offsets, start, "right") - 1
    return text, start - offsets[text], end - start, grams[at[start]], hashes(start, end)


PHRASES = "trigger long, phrase long, key long, start int, bytes int"


def _parse(length: int, trigger: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, data, offsets in text_slices(batch.column(1)):
                text, start, size, mark, phrase = phrases(data, offsets, length, trigger)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mark.view(np.int64)), pa.array(phrase.view(np.int64)), pa.array(keys[first + text]),
                     pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32))], ["trigger", "phrase", "key", "start", "bytes"])
    return parse


def _sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases in order of trigger and phrase: all that recur, and one of each that shares its trigger with others."""
    for table in _blocks(batches):
        mark, phrase = table.column(0).to_numpy(), table.column(1).to_numpy()
        new_mark = np.concatenate(([True], mark[1:] != mark[:-1]))
        new = new_mark | np.concatenate(([True], phrase[1:] != phrase[:-1]))
        number, block = np.cumsum(new) - 1, np.cumsum(new_mark) - 1
        recurs = np.bincount(number)[number] > 1
        shares = np.bincount(block[new])[block] > 1
        wanted = recurs | shares
        for batch in table.append_column("recurs", pa.array(recurs)).append_column(
                "compare", pa.array(new & shares)).filter(pa.array(wanted)).combine_chunks().to_batches():
            yield batch


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text, phrases) to the bytes of the phrases."""
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        keys, starts, marks, recurs, cuts = [], [], [], [], []
        for key, base, wanted in zip(batch.column(0).to_pylist(), offsets.tolist(), batch.column(2).to_pylist(), strict=False):
            for x in wanted:
                keys.append(key)
                marks.append(x["trigger"])
                starts.append(x["start"])
                recurs.append(x["recurs"])
                cuts.append(data[base + x["start"]:base + x["start"] + x["bytes"]].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(marks, pa.int64()), pa.array(keys, pa.int64()), pa.array(starts, pa.int32()),
                                          pa.array(recurs, pa.bool_()), pa.array(cuts, pa.binary())],
                                         ["trigger", "key", "start", "recurs", "content"])


def _compare(length: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Order the strings of different phrases with equal triggers; return spans of those that recur."""
        for table in _blocks(batches):
            contents = table.column(4).to_pylist()
            sizes = np.array([len(c) for c in contents])
            starts = np.cumsum(sizes) - sizes
            n = np.maximum(sizes - length + 1, 0)
            owner = np.repeat(np.arange(len(n)), n)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            strings = RangeHashes(np.frombuffer(b"".join(contents), np.uint8)).all(length)[starts[owner] + place]
            order = np.argsort(strings)
            same = strings[order[1:]] == strings[order[:-1]]
            equal = np.zeros(len(strings), bool)
            equal[order[1:][same]] = equal[order[:-1][same]] = True
            # Recurring phrases are removed as a whole already.
            equal &= ~table.column(3).to_numpy()[owner]
            found = np.flatnonzero(equal)
            new = np.flatnonzero(np.concatenate(([True], (np.diff(found) != 1) | (np.diff(owner[found]) != 0)))) if len(found) else found
            first, last = found[new], found[np.append(new[1:], len(found)) - 1] if len(found) else found
            begin = table.column(2).to_numpy()[owner[first]] + place[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(table.column(1).to_numpy()[owner[first]]), pa.array(begin.astype(np.int32)),
                 pa.array((begin + last - first + length).astype(np.int32))], ["key", "start", "end"])
    return compare


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, trigger: int = TRIGGER) -> DataFrame:
    """Return (key, spans) for texts with repeated strings: byte ranges, end exclusive, that may overlap."""
    texts = docs.select(F.col(key).cast("long").alias("key"), empty_if_null(text).alias("text")).where(F.col("key").isNotNull())
    parsed = texts.mapInArrow(_parse(length, trigger), PHRASES)
    sorted_out = keep(parsed.repartition("trigger").sortWithinPartitions("trigger", "phrase", "key", "start")
                      .mapInArrow(_sort_out, f"{PHRASES}, recurs boolean, compare boolean"), "recurring-phrases")
    compared = (sorted_out.where("compare").groupBy("key")
                .agg(F.collect_list(F.struct("trigger", "start", "bytes", "recurs")).alias("phrases")))
    partly = (texts.join(compared, "key").select("key", "text", "phrases")
              .mapInArrow(_cut, "trigger long, key long, start int, recurs boolean, content binary")
              .repartition("trigger").sortWithinPartitions("trigger").mapInArrow(_compare(length), "key long, start int, end int"))
    whole = sorted_out.where("recurs").select("key", "start", (F.col("start") + F.col("bytes")).alias("end"))
    return whole.union(partly).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = utf8(texts)
    rows = []
    for a, b, found in zip(offsets[:-1].tolist(), offsets[1:].tolist(), spans, strict=True):
        own, n_spans = data[a:b], 0
        if found.is_valid and len(found.values):
            edges = np.zeros(len(own) + 1, np.int32)
            np.add.at(edges, np.minimum(found.values.field(0).to_numpy(), len(own)), 1)
            np.add.at(edges, np.minimum(found.values.field(1).to_numpy(), len(own)), -1)
            removed = np.cumsum(edges[:-1]) > 0
            n_spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
            own = own[~removed]
        kept = own.tobytes()
        rows.append({"n_bytes": b - a, "n_removed": b - a - len(kept), "n_spans": n_spans,
                     "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept})
    return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                     ("kept_sha256", pa.string()), ("kept", pa.binary())]))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, trigger: int = TRIGGER) -> DataFrame:
    """Return (key, n_bytes, n_removed, n_spans, kept_sha256, kept) for every row; ``kept`` are the bytes that remain."""
    remove = F.arrow_udf(_remove, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string,kept:binary>")
    spans = repeated_spans(docs, key, text, length, trigger).withColumnRenamed("key", "_key")
    return (docs.select(F.col(key), F.col(text).alias("_text")).join(spans, F.col(key) == F.col("_key"), "left")
            .select(key, remove("_text", "spans").alias("r")).select(key, "r.*"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages of 200 bytes and more that recur in the corpus."""
    return without_repeats(documents(spark, tables_dir)).drop("kept")
