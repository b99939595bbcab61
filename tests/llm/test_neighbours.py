"""Nearest neighbours: recall against a full comparison, exact scores and ties, odd vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadstats.llm import neighbours


def full(ids, vectors, query, k=5):
    score = neighbours.cosine(vectors[ids.index(query)], vectors)
    return sorted((-s, i) for s, i in zip(score.tolist(), ids, strict=True) if i != query)[:k]


def test_recall_and_scores(spark, sf001, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 10)
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    ids, vectors = [r["vec_id"] for r in rows], np.array([r["embedding"] for r in rows], float)
    found = {}
    for r in neighbours.embedding_neighbours(spark, sf001).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(found) == {i for i in ids if i % 50 == 0}
    hits = 0
    for query, ranked in found.items():
        true = full(ids, vectors, query)
        assert sorted(ranked) == [1, 2, 3, 4, 5]
        assert [ranked[k] for k in range(1, 6)] == sorted(ranked.values(), key=lambda x: (-x[1], x[0]))
        hits += len({i for _, i in true} & {i for i, _ in ranked.values()})
        for i, score in ranked.values():
            assert score == pytest.approx(neighbours.cosine(vectors[ids.index(query)], vectors[ids.index(i)]), abs=1e-15)
    assert hits / (5 * len(found)) >= 0.9


def test_copies_odd_vectors_and_few_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 7)
    draw = np.random.default_rng(1)
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(40)] + [(i, draw.normal(size=3).tolist()) for i in range(40, 60)]
    odd = [(100, None), (101, [0.0, 0.0, 0.0]), (102, [1.0, None, 2.0]), (103, [float("nan"), 1.0, 1.0]), (104, [1.0]), (105, []),
           (106, [float("inf"), 1.0, 1.0]), (None, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id").isin(0, 3, 50, 100, 101)).orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in found if r["query_id"] == 3] == [0, 1, 2, 4, 5]
    assert [r["vec_id"] for r in found if r["query_id"] == 0] == [1, 2, 3, 4, 5]
    assert {r["query_id"] for r in found} == {0, 3, 50}
    few = neighbours.nearest(table.where("vec_id in (0, 1, 45)"), F.lit(True)).collect()
    assert len(few) == 6
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
