"""Repeated passages against a count of all strings."""

import hashlib
import random
from collections import Counter

import pytest

from roadstats.llm import repeats


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for k in range(len(d) - length + 1):
            if counts[d[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        out.append((len(d), sum(gone), sum(g and not p for g, p in zip(gone, [False, *gone], strict=False)), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("length, trigger", [(20, 5), (33, 12)])
def test_every_repeated_byte_goes_and_no_other(spark, length, trigger):
    draw = random.Random(length)
    word = lambda n: "".join(draw.choice("abcdé ") for _ in range(n))
    passages = [word(draw.randrange(10, 90)) for _ in range(12)]
    texts = ["".join(draw.choice([word(draw.randrange(60)), draw.choice(passages)]) for _ in range(draw.randrange(1, 9))) for _ in range(250)]
    texts += [None, "", "a" * 19, "a" * 20, "a" * 500, "ab" * 300, texts[0], texts[0], word(30_000)]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, start int")
    found = repeats.without_repeats(docs.repartition(5), length=length, trigger=trigger).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in found] == plain(texts, length)


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
