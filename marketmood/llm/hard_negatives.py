"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Every anchor is compared with all rows, in blocks of bounded size:

1.  Each vector is cut into segments, of which the mean and the deviation are kept.
    In a segment, the product of two vectors lies within the product of their
    deviations around the product of their means.  The sums of these are bounds of
    the score, first of few long segments, then of many short ones; only pairs that
    both leave possible are scored exactly.
2.  A first search finds each anchor's positives, a second one the rows of other
    labels within the band that each positive's score opens.  A block returns its best
    few per anchor; the best of those are the result.

Scores are inner products of the components times ``scale``, rounded down.  Higher
scores come first, ties by smaller id.

Defined cases: rows without id or label, or whose vector is null or holds a null or
non-finite component, take no part; neither do vectors whose scaled length reaches
2**26.5, as their scores would not be exact.  Of rows with the same id, the one with the
greatest label, then vector, counts.  Shorter vectors are continued with zeros.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketmood.llm.joins import written

SEGMENTS = (4, 16)
ANCHOR_BLOCK, ROW_BLOCK = 4096, 8192
TILE = 2048  # rows scored at once
FOUND = pa.schema({"anchor_id": pa.int64(), "slot": pa.int32(), "vec_id": pa.int64(), "score": pa.int64()})


@dataclass
class Block:
    """Some vectors: ids, labels, scaled components and, per level, segment means and deviations."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    summaries: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Block:
        """Means and deviations carry the root of the segment's width, so that their products bound the score."""
        summaries = []
        for n in SEGMENTS:
            parts = vectors.reshape(len(ids), n, -1)
            root = np.sqrt(parts.shape[2])
            summaries.append((parts.mean(axis=2) * root, parts.std(axis=2) * root))
        return cls(ids, labels, vectors, summaries)

    def take(self, where: np.ndarray | slice) -> Block:
        return Block(self.ids[where], self.labels[where], self.vectors[where],
                     [(m[where], d[where]) for m, d in self.summaries])


def first_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best of each group: highest score, then smallest id."""
    order = np.lexsort((ids, -score, group))
    place, ordered = np.arange(len(order)), group[order]
    starts = np.maximum.accumulate(np.where(np.r_[True, ordered[1:] != ordered[:-1]], place, 0)) if len(order) else place
    return order[place - starts < k]


def possible_pairs(anchors: Block, rows: Block, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The ``wanted`` pairs whose bounds allow a score between the anchor's ``low`` and ``high``, level by level."""
    for (mean, deviation), (row_mean, row_deviation) in zip(anchors.summaries, rows.summaries, strict=True):
        a, r = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
        middle, spread = mean[a] @ row_mean[r].T, deviation[a] @ row_deviation[r].T
        spread += 1e-9 * (np.abs(middle) + spread) + 1e-3  # rounding must not exclude a pair
        wanted[np.ix_(a, r)] &= (middle + spread >= low[a, None]) & (middle - spread <= high[a, None])
    return wanted


def best_matches(anchors: Block, rows: Block, low: np.ndarray, high: np.ndarray, same_label: bool,
                 k: int) -> tuple[np.ndarray, ...]:
    """For each anchor and each of its slots, the ``k`` best rows scoring between ``low`` and ``high`` of that slot.

    Returns arrays of anchor place, slot, row id and score.
    """
    low = low.copy()  # rises to the k-th best score found so far
    best = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, int)) for _ in range(low.shape[1])]
    for start in range(0, len(rows.ids), TILE):
        tile = rows.take(slice(start, start + TILE))
        wanted = (anchors.labels[:, None] == tile.labels) == same_label
        wanted &= anchors.ids[:, None] != tile.ids
        floor, ceiling = low.min(axis=1), high.max(axis=1)
        wanted = possible_pairs(anchors, tile, wanted, floor, ceiling)
        a, r = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
        scores = anchors.vectors[a] @ tile.vectors[r].T
        i, j = np.nonzero(wanted[np.ix_(a, r)] & (scores >= floor[a, None]) & (scores <= ceiling[a, None]))
        score, anchor, ids = scores[i, j].astype(np.int64), a[i], tile.ids[r[j]]
        for slot, kept in enumerate(best):
            fits = (score >= low[anchor, slot]) & (score <= high[anchor, slot])
            anchor_, score_, ids_ = (np.concatenate(pair) for pair in zip(kept, (anchor[fits], score[fits], ids[fits])))
            first = first_of_each(anchor_, score_, ids_, k)
            best[slot] = anchor_[first], score_[first], ids_[first]
            full = np.flatnonzero(np.bincount(anchor_[first], minlength=len(low)) == k)
            worst = np.full(len(low), np.iinfo(np.int64).max)
            np.minimum.at(worst, anchor_[first], score_[first])
            low[full, slot] = np.maximum(low[full, slot], worst[full])
    slots = np.concatenate([np.full(len(b[0]), slot) for slot, b in enumerate(best)])
    anchor, score, ids = (np.concatenate(parts) for parts in zip(*best, strict=True))
    return anchor, slots, ids, score


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _widest(*tables: pa.Table) -> int:
    """The length of the longest vector, rounded up so that every level cuts it evenly."""
    longest = max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max() for t in tables)
    return max(1, -(-int(longest) // SEGMENTS[-1])) * SEGMENTS[-1]


def _ranges(scores: list[list[int]], slots: int, band: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score allowed per anchor and positive; without that positive, none is."""
    low, high = np.ones((len(scores), slots), np.int64), np.zeros((len(scores), slots), np.int64)
    for i, known in enumerate(scores):
        known = np.array(known, dtype=np.int64)
        low[i, :len(known)], high[i, :len(known)] = -(-known * band[0] // 100), known * band[1] // 100
    return low, high


def _search(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], k: int,
            slots: int = 0, band: tuple[int, int] = (0, 0)) -> DataFrame:
    """The ``k`` best rows of each anchor, ranked; every block of anchors meets every block of rows.

    With ``slots``, those of other labels within the ``band`` of each of the anchor's positive ``scores``.
    """
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 4
        if len(left) and len(right):
            width = _widest(left, right)
            near, far = (Block.of(t["vec_id"].to_numpy(), t["label"].to_numpy(), _matrix(t["vector"], width))
                         for t in (left, right))
            if slots:
                low, high = _ranges(left["scores"].to_pylist(), slots, band)
            else:
                low, high = (np.full((len(left), 1), sign << 53) for sign in (-1, 1))
            place, *rest = best_matches(near, far, low, high, not slots, k)
            found = [near.ids[place], *rest]
        return pa.table([pa.array(f, t) for f, t in zip(found, FOUND.types, strict=True)], schema=FOUND)

    def dealt(df: DataFrame, own: str, other: str, n: int, m: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n))) \
            .withColumn(other, F.explode(F.sequence(*[F.lit(i).cast("long") for i in (0, m - 1)])))

    pairs = dealt(anchors, "_a", "_r", *blocks).groupBy("_a", "_r") \
        .cogroup(dealt(rows, "_r", "_a", *reversed(blocks)).groupBy("_a", "_r"))
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return pairs.applyInArrow(search, from_arrow_schema(FOUND)) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def scaled_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and integer ``vector`` of the rows that take part, one per id."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    whole = F.struct("label", F.col("vector").cast("array<int>").alias("vector"))
    return rows.where("vec_id is not null and label is not null and embedding is not null").where(finite) \
        .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled.alias("vector")) \
        .where(size < 2.0 ** 53).groupBy("vec_id").agg(F.max(whole).alias("_row")).select("vec_id", "_row.*")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   band: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels within the band.

    ``rows`` has ``vec_id``, ``embedding`` and an integer ``label``; ``is_anchor`` is a condition on
    ``vec_id``.  An anchor's positives are its ``positives`` best rows of the same label.  ``band`` is in
    per cent of the positive's score, both ends included.
    """
    vectors = written(scaled_vectors(rows, scale))
    anchors = written(vectors.where(is_anchor))
    blocks = tuple(max(1, -(-df.count() // size)) for df, size in ((anchors, ANCHOR_BLOCK), (vectors, ROW_BLOCK)))
    nearest = written(_search(anchors, vectors, blocks, positives).select(
        "anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")))
    scores = nearest.groupBy(F.col("anchor_id").alias("vec_id")) \
        .agg(F.array_sort(F.collect_list(F.struct("slot", "positive_score"))).alias("_sorted")) \
        .select("vec_id", F.col("_sorted.positive_score").alias("scores"))
    return _search(anchors.join(scores, "vec_id"), vectors, blocks, negatives, positives, band) \
        .join(nearest, ["anchor_id", "slot"]) \
        .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score"))
