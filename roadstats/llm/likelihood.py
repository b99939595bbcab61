"""Score documents by masked pseudo-likelihood with a small bidirectional network.

Every word is hidden in turn and predicted from the two words on either side.
The sum of the log-probabilities of all words, each given its neighbours, is the
pseudo-log-likelihood of a text; odd or garbled text scores low for its length.

Words are counted over all documents. The most frequent ones have entries of
their own and all others share some by hash. A word of a shared entry gets its
own part of the entry's probability, by its count; a reserve is kept for words
that were never seen, so garbled words are unlikely. The list of counted words
grows with the input up to a bound; what is rarer than all listed words shares
the reserve. The number of entries grows with the fourth root of the number of
words in the corpus. The output of the network is a softmax in two steps, first
the shelf of a word and then the word on it, so a word costs two short softmaxes.

Training starts on a bounded sample of passages on the driver. Every task then
trains a copy on all words of its documents, and the copies are averaged by the
words they saw, a few at a time until one is left.

Words are lower-cased (A-Z) and separated by white space. Null texts and texts
without words have no words and a log-likelihood of 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, keep, mix, text_slices, unit_hash
from .shingles import word_hashes

SHARED = 64          # entries for words outside the vocabulary
VOCABULARY = 64      # entries of their own that words have, times the fourth root of all words
WIDTH = 16           # numbers an entry is described by
HIDDEN = 32
SIDES = (-2, -1, 1, 2)
RATE = 0.9
BATCH = 8_192
# Passages of the warm-up sample and their length in characters.
WARM_UP_PASSAGES = 2_000
PASSAGE = 4_000
# Trained copies that one task averages.
AVERAGED = 16
# Words whose counts every task holds, and what each leaves of its count to unseen words.
COUNTED_WORDS = 2_000_000
RESERVE = 0.25


@dataclass
class WordShares:
    """The log-probability of each word outside the vocabulary among the words of its shared entry."""

    words: np.ndarray     # sorted hashes
    log_share: np.ndarray
    log_unseen: np.ndarray  # for each shared entry

    @classmethod
    def from_counts(cls, words: np.ndarray, n: np.ndarray, rare_words: int = 0, rare_total: int = 0) -> WordShares:
        """From listed words and their counts, and how many rarer words there are and how often they occur.

        As many words are taken to be unseen as were seen. They and the rarer
        words share the reserve evenly.
        """
        order = np.argsort(words)
        words, weight = words[order], n[order] - RESERVE
        reserve = RESERVE * len(words) + rare_total
        unseen = reserve / (len(words) + 2 * rare_words) if reserve else 1.0
        entry = (words % np.uint64(SHARED)).astype(np.int64)
        # Hashes spread the reserve evenly; an entry has room for one unseen word at least.
        total = np.bincount(entry, weight, SHARED) + max(reserve / SHARED, unseen)
        return cls(words, np.log(weight / total[entry]).astype(np.float32), np.log(unseen / total).astype(np.float32))

    def log_p(self, hashes: np.ndarray) -> np.ndarray:
        out = self.log_unseen[(hashes % np.uint64(SHARED)).astype(np.int64)]
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = self.words[at] == hashes
            out[known] = self.log_share[at[known]]
        return out


class WindowNetwork:
    """Predicts a word's entry from the entries around it. ``weights`` is one flat array."""

    def __init__(self, vocabulary: np.ndarray, weights: np.ndarray | None = None, shares: WordShares | None = None) -> None:
        self.shares = shares
        # A word's entry follows from its place in ``vocabulary``, the most frequent first.
        order = np.argsort(vocabulary)
        self.vocabulary, self.entry = vocabulary[order], SHARED + order
        # As many shelves as places on each; ``pad`` stands for what lies beyond a text.
        self.side = math.isqrt(SHARED + len(vocabulary) - 1) + 1
        self.pad = self.side ** 2
        shapes = [(self.pad + 1, WIDTH), (len(SIDES) * WIDTH, HIDDEN), (HIDDEN,), (HIDDEN, self.side), (self.side,),
                  (self.side, HIDDEN, self.side), (self.side, self.side)]
        sizes = np.cumsum([0, *[int(np.prod(s)) for s in shapes]])
        if weights is None:
            draw = np.random.default_rng(0)
            weights = np.concatenate([(draw.normal(0, 0.3 if k == 0 else 0.1, int(np.prod(s))) if len(s) > 1 and k != 6
                                       else np.zeros(int(np.prod(s)))) for k, s in enumerate(shapes)])
        self.weights = weights.astype(np.float32)
        (self.words, self.inner, self.inner_bias, self.shelf, self.shelf_bias, self.place, self.place_bias) = (
            self.weights[a:b].reshape(s) for a, b, s in zip(sizes[:-1], sizes[1:], shapes, strict=True))

    def entries(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entries of all words of a slice, their neighbours, and the offsets of the texts."""
        return self.entries_of(*word_hashes(data, offsets))

    def entries_of(self, hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = (hashes % np.uint64(SHARED)).astype(np.int64)
        if len(self.vocabulary):
            at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
            known = self.vocabulary[at] == hashes
            own[known] = self.entry[at[known]]
        text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        around = np.full((len(own), len(SIDES)), self.pad, np.int64)
        for k, side in enumerate(SIDES):
            here = np.arange(max(0, -side), min(len(own), len(own) - side))
            here = here[text[here] == text[here + side]]
            around[here, k] = own[here + side]
        return own, around, ends

    def _forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        context = self.words.take(around.ravel(), axis=0).reshape(len(around), -1)
        hidden = context @ self.inner
        hidden += self.inner_bias
        return context, np.tanh(hidden, out=hidden)

    def word_log_p(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log-probability of each word of a slice given its neighbours, and the offsets of the texts."""
        hashes, ends = word_hashes(data, offsets)
        own, around, _ = self.entries_of(hashes, ends)
        out = self.log_p(own, around)
        shared = np.flatnonzero(own < SHARED)
        # Each word is looked up once, in order.
        different, which = np.unique(hashes[shared], return_inverse=True)
        out[shared] += self.shares.log_p(different)[which]
        return out, ends

    def log_p(self, own: np.ndarray, around: np.ndarray) -> np.ndarray:
        """The log-probability of each entry given its neighbours."""
        out = np.empty(len(own), np.float32)
        order = np.argsort(own // self.side, kind="stable")
        for start in range(0, len(own), 1 << 15):
            here = order[start:start + (1 << 15)]
            shelf, place = own[here] // self.side, own[here] % self.side
            _, hidden = self._forward(around[here])
            found = _log_share(hidden @ self.shelf + self.shelf_bias, shelf)
            for k, a, b in _runs(shelf):
                found[a:b] += _log_share(hidden[a:b] @ self.place[k] + self.place_bias[k], place[a:b])
            out[here] = found
        return out

    def train(self, own: np.ndarray, around: np.ndarray) -> None:
        """One pass of gradient steps over the given words."""
        for start in range(0, len(own), BATCH):
            here = start + np.argsort(own[start:start + BATCH] // self.side, kind="stable")
            n, shelf, place = len(here), own[here] // self.side, own[here] % self.side
            context, hidden = self._forward(around[here])
            error = _softmax(hidden @ self.shelf + self.shelf_bias)
            error[np.arange(n), shelf] -= 1
            back = error @ self.shelf.T
            steps = [(self.shelf, hidden.T @ error), (self.shelf_bias, error.sum(axis=0))]
            for k, a, b in _runs(shelf):
                error = _softmax(hidden[a:b] @ self.place[k] + self.place_bias[k])
                error[np.arange(b - a), place[a:b]] -= 1
                back[a:b] += error @ self.place[k].T
                steps += [(self.place[k], hidden[a:b].T @ error), (self.place_bias[k], error.sum(axis=0))]
            back *= 1 - hidden * hidden
            steps += [(self.inner, context.T @ back), (self.inner_bias, back.sum(axis=0))]
            # Places in the flat array, as numpy adds to rows of a matrix far more slowly.
            cells = around[here].reshape(-1, 1) * WIDTH + np.arange(WIDTH)
            np.add.at(self.words.reshape(-1), cells.ravel(), (np.float32(-RATE / n) * (back @ self.inner.T)).ravel())
            for weights, gradient in steps:
                weights -= (RATE / n) * gradient


def _softmax(x: np.ndarray) -> np.ndarray:
    """The softmax of each row, in place."""
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


def _log_share(x: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The logarithm of one place of each row's softmax; ``x`` is overwritten."""
    x -= x.max(axis=1, keepdims=True)
    found = x[np.arange(len(x)), place]
    return found - np.log(np.exp(x, out=x).sum(axis=1))


def _runs(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(value, start, end) of the runs of a sorted array."""
    bounds = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1], [True]))) if len(values) else np.zeros(1, int)
    yield from zip(values[bounds[:-1]].tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)


def count_words(texts: DataFrame, listed: int = COUNTED_WORDS) -> tuple[np.ndarray, WordShares]:
    """Hashes of the most frequent words of all texts, and the shares of all others, counted with Spark."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_hashes(data, offsets)[0] for _, data, offsets in text_slices(batch.column(0))]
            words, n = np.unique(np.concatenate([*found, np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    counts = keep(texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    # How many words occur how often tells from which count on words can be listed.
    by_count = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toArrow()
    often, words = (by_count.column(k).to_numpy() for k in range(2))
    kept = int(np.searchsorted(np.cumsum(words), listed, "right"))
    table = counts.where(F.col("n") > (int(often[kept]) if kept < len(often) else 0)).toArrow()
    word, n = table.column("word").to_numpy(), table.column("n").to_numpy()
    order = np.lexsort((word, -n))
    word, n = word[order].view(np.uint64), n[order]
    size = int(VOCABULARY * float((often * words).sum()) ** 0.25)
    return word[:size], WordShares.from_counts(word[size:], n[size:], int(words[kept:].sum()), int((words[kept:] * often[kept:]).sum()))


def _passages(texts: DataFrame) -> pa.Array:
    """About ``WARM_UP_PASSAGES`` different passages from anywhere in the texts, long ones included."""
    cut = texts.select("text", F.xxhash64("text").alias("mark"), F.ceil(F.length("text") / PASSAGE).alias("n")).where("n > 0")
    share = WARM_UP_PASSAGES / (cut.agg(F.sum("n")).first()[0] or 1)
    drawn = F.filter(F.sequence(F.lit(0).cast("long"), F.col("n") - 1), lambda k: unit_hash("mark", k) < share)
    passages = (cut.select("text", F.explode(drawn).alias("k"))
                .select(F.substring("text", (F.col("k") * PASSAGE + 1).cast("int"), F.lit(PASSAGE)).alias("text")))
    return pa.array(passages.distinct().limit(2 * WARM_UP_PASSAGES).toPandas()["text"], pa.string())


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The average of the copies of one task, by the words they saw."""
    total, seen = 0.0, 0
    for batch in batches:
        for weights, n in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            total = total + np.frombuffer(weights.as_buffer(), np.float32) * float(n)
            seen += n
    if seen:
        yield _copy(total / seen, seen)


COPY = "weights binary, n long"


def _copy(weights: np.ndarray, seen: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()], pa.binary()), pa.array([seen], pa.int64())], ["weights", "n"])


def fit(docs: DataFrame, text: str = "text") -> WindowNetwork:
    """Train on ``docs``: a warm-up on the driver, then all words on the executors."""
    texts = docs.select(F.col(text).alias("text")).where(F.col("text").isNotNull())
    vocabulary, shares = count_words(texts)
    network = WindowNetwork(vocabulary, shares=shares)

    def learn(model: WindowNetwork, part: pa.Array) -> int:
        seen = 0
        for _, data, offsets in text_slices(part):
            own, around, _ = model.entries(data, offsets)
            mixed = np.random.default_rng(0).permutation(len(own))
            model.train(own[mixed], around[mixed])
            seen += len(own)
        return seen

    learn(network, _passages(texts))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, network.weights))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = shared.value
        model = WindowNetwork(vocabulary, weights.copy())
        seen = sum(learn(model, batch.column(0)) for batch in batches)
        if seen:
            yield _copy(model.weights, seen)

    copies = keep(texts.mapInArrow(train, COPY), "trained-copies")
    while (n := copies.count()) > 1:
        copies = keep(copies.coalesce(-(-n // AVERAGED)).mapInArrow(_average, COPY), "averaged-copies")
    trained = copies.first()
    return WindowNetwork(vocabulary, np.frombuffer(trained["weights"], np.float32), shares) if trained else network


def score(docs: DataFrame, network: WindowNetwork, text: str = "text") -> DataFrame:
    """Add the struct column ``likelihood``: n_words, log_likelihood and its mean per word (null without words)."""
    shared = docs.sparkSession.sparkContext.broadcast((network.vocabulary[np.argsort(network.entry)], network.weights, network.shares))

    @F.arrow_udf("struct<n_words:bigint,log_likelihood:double,per_word:double>")
    def judge(texts: pa.Array) -> pa.Array:
        model = WindowNetwork(*shared.value)
        n_words, total = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for first, data, offsets in text_slices(texts):
            log_p, ends = model.word_log_p(data, offsets)
            sums = np.concatenate(([0.0], np.cumsum(log_p, dtype=np.float64)))
            n_words[first:first + len(ends) - 1] = np.diff(ends)
            total[first:first + len(ends) - 1] = sums[ends[1:]] - sums[ends[:-1]]
        mean = pa.array(total / np.maximum(n_words, 1), mask=n_words == 0)
        return pa.StructArray.from_arrays([pa.array(n_words), pa.array(total), mean], ["n_words", "log_likelihood", "per_word"])

    return docs.withColumn("likelihood", judge(text))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pseudo-log-likelihood of every document under a model of all of them."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return score(docs, fit(docs)).select("doc_id", "likelihood.*")
