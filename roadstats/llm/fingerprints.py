"""Document fingerprints by one-permutation MinHash, in DataFrame operations only.

Every shingle of five words is hashed once. The hash names one of 128 bins and
each bin keeps its smallest hash. A bin that got none takes over the value of a
filled one, chosen by a hash of both bins, so that two documents with the same
filled bins choose alike. A fingerprint is the lowest 8 bits of each bin.

Two fingerprints agree in a bin with the documents' Jaccard similarity, plus
chance agreements of 8 bits, which ``likeness`` takes out.

Texts of one to four words are a single shingle. Null texts and texts without
words have an empty fingerprint, which is like another empty one and unlike
any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import WORD_PATTERN, documents, empty_if_null

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
VALUE_BITS = 8
CHANCE = 1 / (1 << VALUE_BITS)
# Runs of documents that a shuffle partition gets when each one's successor is looked for.
RUNS_PER_PARTITION = 4


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS).cast("int")


def _low(value: Column) -> Column:
    return value.bitwiseAND(F.lit((1 << VALUE_BITS) - 1).cast("long"))


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``words`` words, repeats included."""
    def runs(hashes: Column) -> Column:
        n = F.size(hashes)
        return (F.when(n == 0, F.array().cast("array<bigint>")).when(n < words, F.array(F.xxhash64(hashes)))
                .otherwise(F.transform(F.sequence(F.lit(1), F.greatest(n - (words - 1), F.lit(1))),
                                       lambda k: F.xxhash64(F.slice(hashes, k, words)))))

    return _let(F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), lambda w: F.xxhash64(w)), runs)


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text that is not null, two hexadecimal digits a bin."""
    digits = F.array(*[F.lit(f"{k:02x}") for k in range(1 << VALUE_BITS)])

    def smallest(hashes: Column) -> Column:
        # In order, the hashes of a bin lie side by side and its smallest comes first.
        return F.filter(hashes, lambda x, k: (k == 0) | (_bin(x) != _bin(F.element_at(hashes, F.greatest(k, F.lit(1))))))

    def fill(kept: Column) -> Column:
        def borrowed(k: Column) -> Column:
            rank = lambda x: F.xxhash64(k * BINS + _bin(x)).bitwiseAND(F.lit(-1 << VALUE_BITS).cast("long"))
            return F.array_min(F.transform(kept, lambda x: rank(x).bitwiseOR(_low(x))))

        def value(bins: Column) -> Column:
            return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda k: _let(F.array_position(bins, k), lambda at: _low(
                F.when(at > 0, F.element_at(kept, F.greatest(at, F.lit(1)).cast("int"))).otherwise(borrowed(k)))))

        filled = _let(F.transform(kept, _bin), value)
        return F.when(F.size(kept) == 0, F.lit("")).otherwise(
            F.array_join(F.transform(filled, lambda v: F.element_at(digits, (v + 1).cast("int"))), ""))

    return _let(F.sort_array(shingle_hashes(text, words)), lambda hashes: _let(smallest(hashes), fill))


def likeness(one: Column, other: Column) -> Column:
    """The estimated Jaccard similarity of two documents from their fingerprints."""
    equal = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)),
                            lambda k: F.substring(one, k * 2 + 1, 2) == F.substring(other, k * 2 + 1, 2)))
    return (F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0)
            .otherwise(F.greatest((equal / BINS - CHANCE) / (1 - CHANCE), F.lit(0.0))))


def with_next(rows: DataFrame, key: str, columns: list[str], runs: int | None = None) -> DataFrame:
    """Add ``next_<column>``: the values of the row with the next key; the first row follows the last.

    Keys are cut into ``runs`` of similar length (by default a few for each
    shuffle partition) at quantiles, which are keys of the table themselves. The
    row at each cut is also sent to the run before it, so every run is sorted on
    its own. The cuts are the only values that pass through the driver. A null
    key counts as the smallest.
    """
    size = rows.agg(F.count("*").alias("n"), F.min(key).alias("least"), F.count_if(F.col(key).isNull()).alias("nulls")).first()
    n_runs = min(size["n"], runs or RUNS_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = []
    if n_runs > 1 and size["least"] is not None:
        shares = [k / n_runs for k in range(1, n_runs)]
        found = rows.agg(F.percentile_approx(key, shares, max(10_000, 10 * n_runs)).alias("cuts")).first()["cuts"]
        cuts = sorted({x for x in found if x > size["least"]})
    run, is_cut = F.lit(0), F.lit(False)
    if cuts:
        table = F.lit(cuts).cast("array<bigint>")
        halves = F.array(*[F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))])
        run = F.aggregate(halves, F.lit(0), lambda at, half: F.when(
            (at + half <= len(cuts)) & (F.element_at(table, F.least(at + half, F.lit(len(cuts)))) <= F.col(key)), at + half).otherwise(at))
        is_cut = F.coalesce((F.col("_run") > 0) & (F.element_at(table, F.greatest("_run", F.lit(1))) == F.col(key)), F.lit(False))
    is_first = F.col(key).isNull() if size["nulls"] else F.col(key) == F.lit(size["least"])
    place = lambda number, visits: F.struct(number.alias("run"), F.lit(visits).alias("visits"))
    places = F.filter(F.array(place(F.col("_run"), False), F.when(is_cut, place(F.col("_run") - 1, True)),
                              F.when(is_first, place(F.lit(len(cuts)), True))), lambda x: x.isNotNull())
    order = Window.partitionBy("_place.run").orderBy("_place.visits", F.col(key).asc_nulls_first(), *columns)
    return (rows.withColumn("_run", run).withColumn("_place", F.explode(places))
            .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where(~F.col("_place.visits")).drop("_run", "_place"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version that ends like the next document.

    The edited text keeps the first half and replaces the rest by as many
    characters from the start of the next document, so its likeness to the
    original shows how the fingerprint reacts to a large edit.
    """
    docs = documents(spark, tables_dir).select("doc_id", empty_if_null("text").alias("text"))
    rows = with_next(docs.withColumn("fingerprint", fingerprint(F.col("text"))), "doc_id", ["text", "fingerprint"])
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    rows = (rows.select("doc_id", length.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
            .withColumn("edited_fingerprint", fingerprint(F.col("edited"))))
    return rows.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       "fingerprint", "edited_fingerprint",
                       likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
