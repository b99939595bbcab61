"""Audit how far the sources of a language differ in the terms they use.

The counts form a matrix with a row for each group (a language and a source) and
a column for each term of the language. Most of it is zero. It is cut into
stripes of columns, one to a task, and every stripe into squares. A square is the
root of a quadtree: a quadrant without counts is a leaf, any other is cut into
K x K smaller ones. The trees of two rows, or ranges of rows, are walked together.
Where both have an empty quadrant, all its terms have the same price, which is
computed once and multiplied; only cells with a count in either row are priced one
by one.

A term's share in a group is smoothed and an integer (parts of ``SCALE``, one
added), and so are the differences, so the results are exact and do not depend on
the order of the work.

Null texts, languages and sources count as ''. A language's terms must occur in
``MIN_DOCS`` of its documents. A group without terms is still compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import documents, empty_if_null, keep, parts

MIN_DOCS = 10
SCALE = 1_000_000_000
TOP_TERMS = 10
K = 2
# Cells of a stripe, empty ones included, and pairs of quadrants walked at once.
STRIPE_CELLS = 1 << 18
STEP = 1 << 18

# Terms are runs of ASCII letters and of all characters beyond ASCII; A-Z is lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_GAP = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")
_PART_BYTES = 1 << 20
_HELD = 300_000


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, text) to (lang, source, term, n, docs), partly summed: a term may have several rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def summed() -> pa.RecordBatch:
            sizes = [len(n) for n, _ in held.values()]
            names = [pa.array(np.repeat(np.array([g[k] for g in held] or [""], object), sizes or [0]), pa.string()) for k in (0, 1)]
            return pa.RecordBatch.from_arrays(
                [*names, pa.array([t.decode("utf-8", "replace") for n, _ in held.values() for t in n], pa.string()),
                 pa.array([x for n, _ in held.values() for x in n.values()], pa.int64()),
                 pa.array([d[t] for n, d in held.values() for t in n], pa.int64())], ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for lang, source, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                text = value.as_py()
                n, seen = held.setdefault((lang, source), (Counter(), Counter()))
                if len(text) <= _PART_BYTES:
                    found = Counter(text.translate(_TERM_BYTES).split())
                else:
                    found = Counter()
                    for a, b in parts(text, _GAP, _PART_BYTES):
                        found.update(text[a:b].translate(_TERM_BYTES).split())
                n.update(found)
                seen.update(found.keys())
            if sum(len(n) for n, _ in held.values()) >= _HELD:
                yield summed()
                held.clear()
        yield summed()

    return (docs.select("lang", "source", F.col("text").cast("binary"))
            .mapInArrow(count, "lang string, source string, term string, n long, docs long"))


def share(n: Column, total: Column) -> Column:
    """1 + floor(SCALE * n / total) for n <= total, in steps that stay within 64 bits."""
    whole, rest = F.lit(0), n
    for _ in range(3):
        rest = rest * 1000
        whole = whole * 1000 + F.call_function("div", rest, total)
        rest = rest % total
    return whole + 1


def square_levels(filled: np.ndarray) -> list[np.ndarray]:
    """Whether the quadrants of each size hold a count, the cells first; the last level has one row of squares."""
    levels = [filled]
    while len(levels[-1]) > 1:
        rows, columns = levels[-1].shape
        levels.append(levels[-1].reshape(rows // K, K, columns // K, K).any(axis=(1, 3)))
    return levels


def joint_prices(shares: np.ndarray, filled: np.ndarray, empty: np.ndarray) -> np.ndarray:
    """The summed differences of every two rows a < b of a stripe, as a matrix.

    ``shares`` holds the shares of the cells that are ``filled``, ``empty`` each
    row's share of a term that it lacks.
    """
    groups, terms = filled.shape
    size = 1
    while size < groups:
        size *= K
    # Columns with like rows stand together, which leaves larger quadrants empty.
    order = np.lexsort(filled)
    shares, filled = np.where(filled, shares, empty[:, None])[:, order], filled[:, order]
    levels = square_levels(np.pad(filled, ((0, size - groups), (0, -terms % size))))
    total, alike = np.zeros(groups * groups), np.zeros((size, size), np.int64)

    roots = np.arange(levels[-1].shape[1])
    walk = [(len(levels) - 1, np.zeros_like(roots), np.zeros_like(roots), roots)]
    while walk:
        depth, a, b, column = walk.pop()
        if len(a) > STEP:
            walk.append((depth, a[STEP:], b[STEP:], column[STEP:]))
            a, b, column = a[:STEP], b[:STEP], column[:STEP]
        width = K ** depth
        some = levels[depth][a, column] | levels[depth][b, column]
        none = ~some
        if none.any():
            terms_there = np.clip(terms - column[none] * width, 0, width)
            counts = np.bincount(a[none] * (size // width) + b[none], terms_there, (size // width) ** 2).astype(np.int64)
            alike += counts.reshape(size // width, size // width).repeat(width, axis=0).repeat(width, axis=1)
        a, b, column = a[some], b[some], column[some]
        if not len(a):
            continue
        if depth:
            i, j, k = (x.ravel() for x in np.indices((K, K, K)))
            a, b, column = ((x[:, None] * K + y).ravel() for x, y in ((a, i), (b, j), (column, k)))
            inside = (a <= b) & (b * (width // K) < groups) & (column * (width // K) < terms)
            if depth == 1:
                inside &= a != b
            walk.append((depth - 1, a[inside], b[inside], column[inside]))
        else:
            p, q = shares[a, column], shares[b, column]
            total += np.bincount(a * groups + b, (p - q) ** 2 // (p + q), groups * groups)
    p, q = empty[:, None], empty[None, :]
    return np.triu(total.astype(np.int64).reshape(groups, groups) + alike[:groups, :groups] * ((p - q) ** 2 // (p + q)), 1)


def pair_sums(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, a, b, value): the summed differences of the groups numbered a < b of each language.

    ``cells`` has (lang, number, term, share) for the terms that a group has,
    ``groups`` (lang, number, empty, terms). The result has a row for every two
    groups, so the list of groups is small beside it and goes to every task.
    """
    empty: dict[str, np.ndarray] = {}
    stripes: dict[str, int] = {}
    for g in groups.orderBy("lang", "number").collect():
        empty[g["lang"]] = np.append(empty.get(g["lang"], np.empty(0, np.int64)), g["empty"])
        stripes[g["lang"]] = g["terms"]
    stripes = {lang: 1 + terms * len(empty[lang]) // STRIPE_CELLS for lang, terms in stripes.items()}

    def price(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lang = key[0].as_py()
        row = table.column("number").to_numpy()
        term = table.column("term").combine_chunks().dictionary_encode()
        term = (term.combine_chunks() if isinstance(term, pa.ChunkedArray) else term).indices.to_numpy()
        filled = np.zeros((len(empty[lang]), term.max() + 1), bool)
        shares = np.zeros(filled.shape, np.int64)
        filled[row, term], shares[row, term] = True, table.column("share").to_numpy()
        a, b = np.triu_indices(len(filled), 1)
        return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": a, "b": b,
                         "value": joint_prices(shares, filled, empty[lang])[a, b]})

    if not stripes:
        return cells.select("lang", F.col("number").alias("a"), F.col("number").alias("b"), F.col("share").alias("value")).limit(0)
    counts = cells.sparkSession.createDataFrame(list(stripes.items()), "lang string, stripes long")
    return (cells.join(F.broadcast(counts), "lang").withColumn("stripe", F.pmod(F.xxhash64("term"), "stripes"))
            .select("lang", "stripe", "number", "term", "share").groupBy("lang", "stripe")
            .applyInArrow(price, "lang string, a long, b long, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Return (lang, source, part, item, value, rank).

    Part ``pair`` ranks the other sources of a language by their difference from
    the source, part ``term`` the ``top`` terms that the source has more of than its language.
    """
    named = docs.select(*[empty_if_null(c).alias(c) for c in ("lang", "source", "text")])
    counts = (term_counts(named).repartition("lang", "term").groupBy("lang", "term", "source")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    of_term = Window.partitionBy("lang", "term")
    cells = keep(counts.select("lang", "source", "term", "n", F.sum("n").over(of_term).alias("lang_n"), F.sum("docs").over(of_term).alias("docs"),
                               F.row_number().over(of_term.orderBy("source")).alias("place")).where(F.col("docs") >= min_docs).drop("docs"),
                 "term-counts")

    # One row for each source of each language, so these tables are as small as the list of sources.
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if(F.col("place") == 1).alias("firsts"))
    of_lang = Window.partitionBy("lang")
    groups = (named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0)
              .withColumn("terms", F.sum("firsts").over(of_lang)).withColumn("lang_total", F.sum("total").over(of_lang))
              .withColumn("number", F.row_number().over(of_lang.orderBy("source")).cast("long") - 1))
    room = F.greatest(2 * F.col("terms"), F.lit(2))
    groups = keep(groups.select("lang", "source", "number", "terms", (F.col("total") + room).alias("total"), (F.col("lang_total") + room).alias("lang_total"))
                  .withColumn("empty", share(F.lit(2), F.col("total"))), "sources")

    priced = (cells.join(F.broadcast(groups), ["lang", "source"])
              .select("lang", "source", "number", "term", share(F.col("n") + 2, F.col("total")).alias("share"),
                      share(F.col("lang_n") + 2, F.col("lang_total")).alias("usual")))
    sums = pair_sums(priced, groups)
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    pairs = (groups.join(other, "lang").where("number != other")
             .withColumn("a", F.least("number", "other")).withColumn("b", F.greatest("number", "other"))
             .join(sums, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value")))
    more = F.col("share") - F.col("usual")
    terms = (priced.where(more > 0)
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     F.expr("(share - usual) * (share - usual) div (share + usual)").alias("value")))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).union(terms.withColumn("rank", place).where(F.col("rank") <= top))


def document_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return source_divergence(documents(spark, tables_dir))
