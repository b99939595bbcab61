"""Pseudo-likelihood: exact gradients' effect, ordered text above shuffled text, odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from roadstats.llm import likelihood
from roadstats.llm.common import text_slices


def sentences(draw, n):
    """Made-up text in which each word depends on its neighbours."""
    return " ".join(f"{who} {what} the {thing} ." for who, what, thing in (draw.choice(
        [("dogs", "chase", "cat"), ("birds", "eat", "seed"), ("ships", "cross", "sea"), ("cooks", "salt", "soup")]) for _ in range(n)))


def test_probabilities_sum_to_one():
    network = likelihood.WindowNetwork(np.arange(1, 4000, dtype=np.uint64))
    own = np.arange(network.pad)
    around = np.tile([5, 70, 900, network.pad], (len(own), 1))
    assert np.exp(network.log_p(own, around).astype(float)).sum() == pytest.approx(1, abs=1e-3)


def test_order_matters_on_held_out_text(spark):
    draw = random.Random(5)
    docs = spark.createDataFrame([(k, sentences(draw, 80)) for k in range(600)], "doc_id long, text string")
    network = likelihood.fit(docs)
    pairs = []
    for k in range(40):
        words = sentences(draw, 30).split()
        pairs += [(k, " ".join(words)), (-k - 1, " ".join(draw.sample(words, len(words))))]
    found = {r["doc_id"]: r["likelihood"]["per_word"] for r in likelihood.score(
        spark.createDataFrame(pairs, "doc_id long, text string"), network).collect()}
    assert sum(found[k] > found[-k - 1] for k in range(40)) >= 38


def test_odd_rows_and_empty_table(spark):
    rows = [(1, None), (2, ""), (3, "one"), (4, "x " * 50_000), (5, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["likelihood"] for r in likelihood.score(docs, likelihood.fit(docs)).collect()}
    assert [found[k]["n_words"] for k in range(1, 6)] == [0, 0, 1, 50_000, 1]
    assert found[1]["log_likelihood"] == 0 and found[1]["per_word"] is None and found[3] == found[5]
    assert likelihood.score(docs.limit(0), likelihood.fit(docs.limit(0))).count() == 0


def test_neighbours_stay_within_a_text():
    network = likelihood.WindowNetwork(np.empty(0, np.uint64))
    _, data, offsets = next(text_slices(pa.array(["a b", "c"])))
    own, around, _ = network.entries(data, offsets)
    pad = network.pad
    assert around.tolist() == [[pad, pad, own[1], pad], [pad, own[0], pad, pad], [pad] * 4]


def test_unseen_garbled_words_score_below_ordinary_text(spark):
    draw = random.Random(7)
    # Half of the words are names that are too many for the vocabulary.
    names = ["name" + "".join(draw.choices("abcdefgh", k=6)) for _ in range(9_000)]
    text = lambda n: " ".join(f"{draw.choice(names)} {word}" for word in sentences(draw, n).split())
    docs = spark.createDataFrame([(k, text(60)) for k in range(400)], "doc_id long, text string")
    network = likelihood.fit(docs)
    # Garbled words made up for this test.
    garbled = lambda: " ".join("".join(draw.choices("qxzjkvw", k=9)) for _ in range(100))
    rows = [(k, text(10)) for k in range(30)] + [(-k - 1, garbled()) for k in range(30)]
    found = {r["doc_id"]: r["likelihood"]["per_word"] for r in likelihood.score(
        spark.createDataFrame(rows, "doc_id long, text string"), network).collect()}
    assert max(found[-k - 1] for k in range(30)) < min(found[k] for k in range(30))


def test_shares_of_an_entry_sum_to_one():
    words = np.random.default_rng(1).integers(0, 2 ** 63, 50_000).astype(np.uint64)
    n = np.random.default_rng(2).integers(3, 90, len(words))
    shares = likelihood.WordShares.from_counts(words, n, rare_words=20_000, rare_total=30_000)
    listed = np.bincount((shares.words % np.uint64(likelihood.SHARED)).astype(int), np.exp(shares.log_share.astype(float)))
    # The rarer words, and as many unseen ones as there are words, take the rest.
    others = (len(words) + 2 * 20_000) / likelihood.SHARED * np.exp(shares.log_unseen.astype(float))
    assert listed + others == pytest.approx(1, abs=1e-3)
    assert shares.log_unseen.max() < shares.log_share.max()


def test_score_equals_a_plain_walk_through_the_words(spark):
    draw = random.Random(11)
    docs = spark.createDataFrame([(k, sentences(draw, 40)) for k in range(50)], "doc_id long, text string")
    network = likelihood.fit(docs)
    text = "Dogs chase the cat . unheard birds eat"
    hashes = [likelihood.word_hashes(np.frombuffer(w.encode(), np.uint8), np.array([0, len(w)]))[0][0] for w in text.split()]
    entry = dict(zip(network.vocabulary.tolist(), network.entry.tolist(), strict=True))
    entries = [entry.get(int(h), int(h) % likelihood.SHARED) for h in hashes]
    at = lambda k: entries[k] if 0 <= k < len(entries) else network.pad
    share = lambda x: x - np.log(np.exp(x).sum())
    total = 0.0
    for k, own in enumerate(entries):
        context = np.concatenate([network.words[at(k + side)] for side in (-2, -1, 1, 2)]).astype(float)
        hidden = np.tanh(context @ network.inner + network.inner_bias)
        shelf, place = divmod(own, network.side)
        total += share(hidden @ network.shelf + network.shelf_bias)[shelf]
        total += share(hidden @ network.place[shelf] + network.place_bias[shelf])[place]
        if own < likelihood.SHARED:
            total += network.shares.log_p(np.array([hashes[k]]))[0]
    found = likelihood.score(spark.createDataFrame([(1, text)], "doc_id long, text string"), network).first()["likelihood"]
    assert found["n_words"] == 8 and found["log_likelihood"] == pytest.approx(total, rel=1e-4)


def test_entries_grow_with_the_corpus_and_long_texts_are_sampled(spark):
    words = " ".join(f"word{k}" for k in range(9_000))
    sizes = [len(likelihood.count_words(spark.createDataFrame([(words,)] * n, "text string"))[0]) for n in (1, 16)]
    assert sizes[0] == int(64 * 9_000 ** 0.25) and abs(sizes[1] - 2 * sizes[0]) <= 1
    assert len(likelihood._passages(spark.createDataFrame([(words,)], "text string"))) == -(-len(words) // likelihood.PASSAGE)
