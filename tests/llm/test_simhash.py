"""Fingerprints by plain counting, and components by comparing all pairs."""

import random

import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from roadstats.llm import simhash


def plain_fingerprint(text, words):
    found = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        found = found.replace(space, " ")
    found = [w for w in found.split(" ") if w]
    runs = [" ".join(found[k:k + words]) for k in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    owner = {k: k for k in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= distance and owner[a] != owner[b]:
                low, high = sorted((owner[a], owner[b]))
                owner = {k: low if o == high else o for k, o in owner.items()}
    return owner


def test_fingerprints_equal_plain_counting():
    rng = random.Random(5)
    texts = ["", None, "One", "one two  THREE", "a b c d", "a b c d\te\vf", " É è x É è É È", "word " * 90_000]
    texts += [" ".join(rng.choices(["alpha", "Beta", "gamma", "delta", "ü"], k=rng.randrange(60))) for _ in range(30)]
    for words in (4, 5):
        assert simhash.fingerprints(pa.array(texts), words).tolist() == [plain_fingerprint(t, words) for t in texts]


def test_long_texts_are_cut_without_a_trace(monkeypatch):
    monkeypatch.setattr(simhash, "_PART_BYTES", 7)
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["a", "bcd", "efghijklmnopq", ""], k=40)) for _ in range(20)]
    assert simhash.fingerprints(pa.array(texts), 4).tolist() == [plain_fingerprint(t, 4) for t in texts]


def test_links_equal_a_full_comparison(spark, monkeypatch):
    """Chains of fingerprints, with and without crowds."""
    rng = random.Random(7)
    prints = []
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 5, 12])):
            prints.append(value)
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 4, 5, 6])):
                value ^= 1 << bit
    prints = {k: v for k, v in enumerate(dict.fromkeys(prints))}
    signed = {v - (1 << 64) if v >> 63 else v: k for k, v in prints.items()}
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    want = plain_components(prints, 4)
    for crowd in (64, 1, 3):
        monkeypatch.setattr(simhash, "CROWD", crowd)
        links = [(signed[r.a], signed[r.b]) for r in simhash.fingerprint_links(table).collect()]
        owner = {k: k for k in prints}
        for a, b in links:
            low, high = sorted((owner[a], owner[b]))
            owner = {k: low if o == high else o for k, o in owner.items()}
        assert owner == want


def test_odd_rows(spark):
    text = " ".join(f"w{k}" for k in range(300))
    near = text.replace("w299", "x")
    rows = [(5, text, 1), (3, near, 1), (9, text, 1), (9, text, 1), (None, text, 1), (7, None, 1), (8, " \n", 1), (2, "other words", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = simhash.similar_fingerprints(docs, words=4)
    assert (plain_fingerprint(text, 4) ^ plain_fingerprint(near, 4)).bit_count() <= 4
    assert sorted(((r.doc_id, r.component_id) for r in found.collect()), key=str) == sorted(
        [(5, 3), (3, 3), (9, 3), (9, 3), (None, 3), (7, 7), (8, 7), (2, 2)], key=str)
    assert found.where(F.col("doc_id").isin(7, 8)).select("fingerprint").distinct().collect()[0][0] == 0
    assert simhash.similar_fingerprints(docs.limit(0)).count() == 0
