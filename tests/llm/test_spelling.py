"""Spelling variants against a comparison of all words."""

import random
import re
import zlib
from collections import Counter

from roadstats.llm import spelling

from ..helpers import rows_of


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain_variants(words):
    out, forms = Counter(), {}
    for w, n in words.items():
        others = sorted((-m, v) for v, m in words.items() if near(v, w))
        takes = bool(others) and -others[0][0] >= 5 * n
        forms[w] = (others[0][1] if takes else None, len(others), -others[0][0] if takes else None)
    for w, n in words.items():
        root = w
        while forms[root][0]:
            root = forms[root][0]
        out[(w, forms[w][0], root, n, *forms[w][1:])] += 1
    return out


def plain_counts(docs, every):
    counts = Counter()
    for key, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{key}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % every == 0 else run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


def made_up_words(rng, n):
    """Words of a few syllables, many of them an edit apart."""
    words = {"".join(rng.choices(["an", "ti", "on", "é", "ß", "re", "s", "aaa"], k=rng.randrange(3, 7))) for _ in range(n)}
    for w in sorted(words)[:n // 3]:
        k = rng.randrange(len(w))
        words |= {w[:k] + w[k + 1:], w[:k] + "x" + w[k:], w[:k] + "y" + w[k + 1:]}
    return {w: rng.choice([5, 6, 25, 30, 150, 1000]) for w in sorted(words) if len(w) >= 6}


def test_variants_equal_a_full_comparison(spark, monkeypatch):
    words = made_up_words(random.Random(3), 400)
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    want = plain_variants(words)
    for frequent, crowd in ((100, 100), (3, 100), (3, 4), (30, 1)):
        monkeypatch.setattr(spelling, "FREQUENT", frequent)
        monkeypatch.setattr(spelling, "CROWD", crowd)
        assert rows_of(spelling.spelling_variants(table)) == want


def test_every_near_word_shares_a_list():
    rng = random.Random(4)
    words = list(made_up_words(rng, 300))
    marked = Counter(f"\x02{w}\x03"[k:k + n] for w in words for n in range(2, 6) for k in range(len(w) + 3 - n))
    for limit in (1, 10, 1000):
        lists = {w: spelling.listed_under(w, {g for g, n in marked.items() if n > limit}) for w in words}
        assert all(lists[a] & lists[b] for a in words for b in words if near(a, b))


def test_counts_of_odd_texts(spark, monkeypatch):
    rng = random.Random(8)
    vocabulary = ["Longer", "LONGER", "longest", "Élevée", "É", "naïveté", "short", "a×b÷cdef", "under_scored", "ßßßßßßß"]
    docs = [(k, " ".join(rng.choices(vocabulary, k=80))) for k in range(60)] + [(60, None), (61, ""), (62, "1234 \n"), (62, "Longer")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, word string")
    monkeypatch.setattr(spelling, "_PART", 50)
    for every in (2, 7):
        assert dict(map(tuple, spelling.word_counts(table, misspell_every=every).collect())) == plain_counts(docs, every)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.word_counts(docs)).count() == 0
