"""Fingerprints: estimates near the true similarity, edited texts, and odd rows."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from roadstats.llm import fingerprints as fp

ODD = [None, "", "one", "one", "a b c d e", "é" * 7, "x " * 30_000, " \t\n", "two words", "漢字 " * 11]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_likeness_estimates_the_jaccard_similarity(spark):
    draw = random.Random(3)
    pairs = []
    for n in (12, 60, 400, 3000):
        for share in (0.0, 0.3, 0.7, 0.95):
            for _ in range(12):
                a = [str(draw.random()) for _ in range(n)]
                b = a[:int(n * share)] + [str(draw.random()) for _ in range(n - int(n * share))]
                pairs.append((" ".join(a), " ".join(b)))
    found = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))).alias("j")).collect()
    errors = []
    for r in found:
        a, b = shingles(r["a"]), shingles(r["b"])
        errors.append(r["j"] - len(a & b) / len(a | b))
    assert abs(sum(errors) / len(errors)) < 0.02
    assert max(map(abs, errors)) < 0.25


def test_edited_texts_follow_the_order_of_ids(spark, scratch):
    rows = [(k * 13 - 40, ODD[k % len(ODD)]) for k in range(57)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: r for r in fp.document_fingerprints(spark, scratch).collect()}
    rows.sort()
    assert len(found) == len(rows)
    for k, (key, text) in enumerate(rows):
        text, after = text or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        r = found[key]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        if edited == text:
            assert r["near_edited"] == 1 and r["fingerprint"] == r["edited_fingerprint"]


def test_one_document_and_none(spark, scratch):
    one = spark.createDataFrame([(5, "abc def")], "doc_id long, text string")
    assert fp.with_next(one, "doc_id", ["text"]).first()["next_text"] == "abc def"
    assert fp.with_next(one.limit(0), "doc_id", ["text"]).count() == 0
    keys = spark.createDataFrame([(None, "n"), (1, "a"), (1, "b"), (2, "c")], "doc_id long, text string")
    assert {r["text"]: r["next_text"] for r in fp.with_next(keys, "doc_id", ["text"], 4).collect()} == {
        "n": "a", "a": "b", "b": "c", "c": "n"}
