"""Group the spelling variants of a corpus's words.

Two words are near when one inserted, deleted or replaced character turns one
into the other. Comparing all words is out of the question, so they are looked
up in an index of grams of variable length:

* The dictionary holds every pair of characters, and a longer gram only where
  the shorter one is frequent. Rare grams stay short and frequent ones grow until
  they are telling.
* A word is cut into the dictionary's longest gram at each of its places. One edit
  affects only the grams that cover its place, so near words share all others. The
  largest number of grams at one place bounds what an edit can affect in a word.
* Therefore near words share one of their rarest grams, one more than that bound,
  and a word is listed under those only. What an edit leaves alone on the gram's side is equal
  in both words, so a list holds the words that agree up to the gram or from it on.
* Words that meet in a list are verified. In a crowded list they are looked up by
  what is left after deleting one character, which never groups many words.

Texts that are null or without letters have no words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..operators.common import checked_broadcast
from .common import documents, keep, parts

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
# How many times as frequent as a word the form it is taken for must be.
DOMINANCE = 5
SHORTEST_GRAM, LONGEST_GRAM = 2, 6
# A gram is frequent above this number, or above one part in FREQUENT_SHARE of all grams, so the dictionary stays small.
FREQUENT, FREQUENT_SHARE = 100, 200_000
# Words that are compared with each other in one list; more are a crowd.
CROWD = 100

_FIRST, _LAST = "\x02", "\x03"
_PART = 1 << 20
# Different words that a task counts before it hands them on.
_HELD = 300_000


def counted(counts: Iterator[Counter], size: int = _HELD) -> Iterator[pa.RecordBatch]:
    """Sums of counters as (word, n), handed on whenever there are ``size`` different words."""
    held: Counter = Counter()
    for found in counts:
        held.update(found)
        if len(held) >= size:
            yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])
            held = Counter()
    yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", misspell_every: int = 0, min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """Return (word, n) for every run of letters, A-Z lower-cased, that is long and frequent enough.

    ``misspell_every`` adds known misspellings, to see whether they are found:
    a word loses one letter where a checksum of the row's key and the word is divisible by it.
    """
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")
    gap = re.compile(f"[^{LETTERS}]")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[Counter]:
            for batch in batches:
                for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    whole = (value.as_py() or b"").lower().decode("utf-8", "replace")
                    start = zlib.crc32(f"{'' if name is None else name}:".encode())
                    for a, b in parts(whole, gap, _PART):
                        found = Counter(runs.findall(whole, a, b))
                        if misspell_every:
                            for word in [w for w in found if zlib.crc32(w.encode(), start) % misspell_every == 0]:
                                at = zlib.crc32(word.encode(), start) % len(word)
                                if len(word) > min_length:
                                    yield Counter({word[:at] + word[at + 1:]: found[word]})
                                del found[word]
                        yield found
        yield from counted(each())

    return (docs.select(F.col(key), F.col(text).cast("binary")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def grams(word: str, frequent: set[str]) -> list[tuple[int, int]]:
    """(start, end) of the longest gram of the dictionary at every place of a word between its end marks."""
    found = []
    for start in range(len(word) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < len(word) and end - start < LONGEST_GRAM and word[start:end] in frequent:
            end += 1
        found.append((start, end))
    return found


def listed_under(word: str, frequent: set[str]) -> set[int]:
    """The lists that a word stands in: any near word stands in one of them too."""
    word = f"{_FIRST}{word}{_LAST}"
    found = grams(word, frequent)
    # How many grams cover a place rises where one starts and falls where one ends.
    steps = [0] * (len(word) + 1)
    for start, end in found:
        steps[start] += 1
        steps[end] -= 1
    affected = now = 0
    for step in steps:
        now += step
        affected = max(affected, now)
    rarest = sorted(found, key=lambda g: (word[g[0]:g[1]] in frequent, -(g[1] - g[0]), word[g[0]:g[1]], g[0]))[:affected + 1]
    return {xxh64_intdigest(side.encode(), seed) - (1 << 63)
            for start, end in rarest for seed, side in ((0, word[:end]), (1, word[start:]))}


def frequent_grams(words: DataFrame) -> set[str]:
    """Grams that the dictionary extends. Their number is bounded by FREQUENT_SHARE for each length."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from counted(Counter(whole[k:k + n] for n in range(SHORTEST_GRAM, LONGEST_GRAM) for k in range(len(whole) - n + 1))
                           for batch in batches for whole in (f"{_FIRST}{w}{_LAST}" for w in batch.column(0).to_pylist()))

    places = words.agg(F.sum(F.char_length("word") + 1)).first()[0] or 0
    found = words.select("word").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"] for r in found.where(F.col("n") > max(FREQUENT, places // FREQUENT_SHARE)).collect()}


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of near words of (word, n) once, as (a, b, a_n, b_n)."""
    frequent = frequent_grams(words)

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            under = [list(listed_under(w, frequent)) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(under, pa.list_(pa.int64())), batch.column(0), batch.column(1)], ["lists", "word", "n"])

    index = keep(words.select("word", "n").mapInArrow(lists, "lists array<long>, word string, n long")
                 .select(F.explode("lists").alias("list"), "word", "n"), "gram-index")
    sizes = keep(index.groupBy("list").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "gram-lists")
    shared = index.join(checked_broadcast(sizes), "list")
    crowd = shared.where(F.col("size") > CROWD).select("word", "n").distinct()
    left = F.expr("transform(sequence(0, char_length(word)), k -> concat(left(word, k), substring(word, k + 2)))")
    shortened = crowd.select(F.explode(F.array_distinct(left)).alias("list"), "word", "n")
    return _verified(shared.where(F.col("size") <= CROWD).select("list", "word", "n")).union(_verified(shortened)).distinct()


def _verified(lists: DataFrame) -> DataFrame:
    """Near words among those of (list, word, n) with the same list."""
    a, b = lists.toDF("list", "a", "a_n"), lists.toDF("list", "b", "b_n")
    near = (F.col("a") < F.col("b")) & (F.abs(F.char_length("a") - F.char_length("b")) <= 1) & (F.levenshtein("a", "b", 1) == 1)
    return a.join(b, "list").where(near).select("a", "b", "a_n", "b_n")


def spelling_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for every row of (word, n), whose words differ.

    ``form`` is the most frequent near word (of equals the first) if it is ``dominance`` times as
    frequent, else null; ``root`` is the end of the chain of forms, or the word itself.
    """
    words = keep(words.select("word", "n"), "words")
    pairs = keep(near_words(words), "near-words")
    both = pairs.toDF("word", "near", "n", "near_n").union(pairs.select("b", "a", "b_n", "a_n"))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    takes = -F.col("best").getField("col1") >= dominance * F.col("n")
    found = keep(words.join(best, "word", "left").select(
        "word", F.when(takes, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(takes, -F.col("best").getField("col1")).alias("form_n")), "word-forms")

    # Each turn doubles how far a word has followed its forms; their counts grow, so chains are short.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = keep(roots, "word-roots")
        further = roots.toDF("_word", "_root")
        if roots.join(further, F.col("root") == F.col("_word"), "left_semi").isEmpty():
            break
        roots = (roots.join(further, F.col("root") == F.col("_word"), "left")
                 .select("word", F.coalesce("_root", "root").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, some of which are misspelt on purpose."""
    return spelling_variants(word_counts(documents(spark, tables_dir), misspell_every=199))
