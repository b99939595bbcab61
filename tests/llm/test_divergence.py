"""Source divergence against dictionaries and loops over all terms."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from roadstats.llm import divergence

from ..helpers import rows_of


def plain_divergence(docs, min_docs, top):
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        found = Counter("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t)
                        for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
        counts[lang, source].update(found)
        seen[lang].update(found.keys())
    out = Counter()
    for lang in seen:
        terms = [t for t, n in seen[lang].items() if n >= min_docs]
        sources = sorted(s for g, s in counts if g == lang)

        def shares(found):
            room = sum(found[t] for t in terms) + 2 * len(terms)
            return {t: 1 + 10**9 * (found[t] + 2) // room for t in terms}

        share = {s: shares(counts[lang, s]) for s in sources}
        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            def gap(p, q):
                return (p - q) ** 2 // (p + q)
            pairs = [(-sum(gap(share[s][t], share[o][t]) for t in terms), o) for o in sources if o != s]
            tops = [(-gap(share[s][t], usual[t]), t) for t in terms if counts[lang, s][t] and share[s][t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(tops, key=lambda x: (x[0], x[1].encode()))[:top])):
                for k, (v, item) in enumerate(found):
                    out[(lang, s, part, item, -v, k + 1)] += 1
    return out


def made_up_docs(rng, n):
    words = ["Tea", "tea", "café", "über", "snake_case", "mid-word", "αβγ", "😀", "1234", "don't"] + [f"w{chr(97 + k)}" for k in range(26)]
    docs = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", "é", "", None, "Z"]),
             " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randrange(12)))) for _ in range(n)]
    return [*docs, ("en", "silent", None), ("en", "rare", "seldom"), ("xx", "alone", "word"), ("yy", "one", ""), ("yy", "two", "x"), docs[0], docs[0]]


def test_equals_plain_loops(spark, monkeypatch):
    docs = made_up_docs(random.Random(2), 400)
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, source string, text string, term int")
    for stripe, step, part in ((1 << 21, 1 << 18, 1 << 20), (40, 7, 3)):
        monkeypatch.setattr(divergence, "STRIPE_CELLS", stripe)
        monkeypatch.setattr(divergence, "STEP", step)
        monkeypatch.setattr(divergence, "_PART_BYTES", part)
        assert rows_of(divergence.source_divergence(table, min_docs=5, top=4)) == plain_divergence(docs, 5, 4)


def test_joint_walk_equals_all_cells():
    rng = np.random.default_rng(1)
    for groups, terms, density in ((1, 5, .5), (2, 1, 1), (5, 33, .1), (9, 200, .02), (16, 16, .9), (3, 7, 0)):
        filled = rng.random((groups, terms)) < density
        empty = rng.integers(1, 50, groups)
        shares = np.where(filled, rng.integers(50, 10**9, filled.shape), 0)
        full = np.where(filled, shares, empty[:, None])
        got = divergence.joint_prices(shares, filled, empty)
        for a in range(groups):
            for b in range(groups):
                want = sum((int(p) - int(q)) ** 2 // (int(p) + int(q)) for p, q in zip(full[a], full[b])) if a < b else 0
                assert got[a, b] == want


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
