"""Hard negatives against a search over all pairs, with rows that take no part, ties and copies."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketmood.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, rank string, score int, _row int"


def made_vectors() -> list[tuple]:
    """Clustered vectors, many of them equal, and rows with missing or endless values."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 10)) * 0.3
    rows = [(i, int(rng.integers(4)), (centres[i % 6] + rng.normal(size=10) * 0.05 * (i % 3)).tolist()) for i in range(900)]
    rows += [(900 + i, i % 4, rows[6][2]) for i in range(200)]  # copies: every score ties
    rows += [(2000, None, rows[0][2]), (2100, 1, None), (2200, 1, [None] * 10), (2300, 1, [math.nan] * 10),
             (2400, 1, [math.inf] * 10), (None, 1, rows[0][2]), (2500, 2, [1e30] * 10), (2600, 3, rows[0][2][:4]), (2700, 1, [])]
    return rows


def expected(rows: list[tuple]) -> list[tuple]:
    taken = [r for r in rows if None not in r and None not in r[2] and np.isfinite(r[2]).all() and max([0, *r[2]]) < 1e9]
    ids, labels = np.array([r[0] for r in taken]), np.array([r[1] for r in taken])
    vectors = np.zeros((len(taken), 10), int)
    for row, (_, _, v) in zip(vectors, taken, strict=True):
        row[:len(v)] = np.floor(np.array(v, np.float32).astype(float) * 256)
    found = []
    for i in np.flatnonzero(ids % 100 == 0):
        score = vectors @ vectors[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            near = [j for j in order if labels[j] != labels[i] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]]
            found += [(ids[i], ids[p], k, ids[j], score[p], score[j]) for k, j in enumerate(near[:5], 1)]
    return sorted(tuple(map(int, f)) for f in found)


@pytest.mark.parametrize("blocks", [(4096, 8192), (4, 100)])
def test_equal_to_a_search_over_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(hn, "ROW_BLOCK", blocks[1])
    rows = made_vectors()
    df = spark.createDataFrame([(*r, "r", 1, 2) for r in rows + rows[:50]], SCHEMA)
    got = hn.hard_negatives(df, F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_bounds_exclude_pairs_but_never_a_wanted_one():
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(400, 64)) * 20 + rng.normal(size=(400, 1)) * 40)
    block = hn.Block.of(np.arange(400), np.zeros(400, int), vectors)
    scores = vectors @ vectors.T
    low, high = np.quantile(scores, 0.99, axis=1), np.full(400, 1e12)
    left = hn.possible_pairs(block, block, np.ones((400, 400), bool), low, high)
    assert left[scores >= low[:, None]].all() and left.mean() < 0.3


def test_no_rows_give_no_negatives(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 100 == 0).count() == 0
    one = spark.createDataFrame([(100, 1, [0.5], "", 0, 0)], SCHEMA)
    assert hn.hard_negatives(one, F.col("vec_id") % 100 == 0).count() == 0
