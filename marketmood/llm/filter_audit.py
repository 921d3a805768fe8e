"""What each filter of a chain removes, for every order in which the filters could run.

1.  Every text is read once: it leaves a mask of the filters it fails and a digest.
2.  Each partition counts its digests in a sparse counting sketch.  The merged sketch
    (``SLOTS`` bits at most, whatever the input) clears every text with a counter of 1,
    which no other text can share.  Only the digests of the rest are shuffled, to find the
    smallest document id of each text.
3.  Masks are counted per part.  As a filter at some step removes the documents that fail it
    and pass all filters before it, these counts give the result of every order.

Filters: A too few words, B too few distinct words, C too many capitals, D unusual symbols,
E same text as a document with a smaller id.

Defined cases: a null text is empty; a null part is the empty string; a document without id
neither repeats another nor is repeated; rows with the same id and text don't repeat each
other; labels of the same document count if any of them is 1.  An empty table gives no rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.llm.joins import written
from marketmood.llm.repeated_lines import UPPER, stripped
from marketmood.sources.tables import table_path

FILTERS = "ABCDE"
ORDERS = factorial(len(FILTERS))
SPACE = r"[\x20\x09-\x0D]+"
SLOTS = 1 << 26
SEGMENT = 1 << 20  # counters merged by one task
HASHES = 2


def failed_filters(text: Column, words: Column) -> Column:
    """The filters A to D that a text fails, as bits 1, 2, 4 and 8."""
    capitals = F.char_length(text) - F.char_length(F.translate(text, UPPER, ""))
    fails = [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * capitals.cast("long") > 5 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))


def _slots(digests: np.ndarray) -> np.ndarray:
    """One row per hash function: the counters of each 64-bit digest."""
    bits = SLOTS.bit_length() - 1
    return np.stack([digests.view(np.uint64) >> np.uint64(64 - bits * (i + 1)) & np.uint64(SLOTS - 1)
                     for i in range(HASHES)]).astype(np.int64)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counters a batch of digests raises, per segment; those raised more than once stand twice."""
    for batch in batches:
        slots, times = np.unique(_slots(batch.column(0).to_numpy()), return_counts=True)
        slots = np.repeat(slots, np.minimum(times, 2))
        segments, starts = np.unique(slots // SEGMENT, return_index=True)
        parts = [p.astype(np.int32).tobytes() for p in np.split(slots % SEGMENT, starts[1:])] if len(slots) else []
        yield pa.RecordBatch.from_arrays([pa.array(segments, pa.int64()), pa.array(parts, pa.binary())],
                                         names=["segment", "raised"])


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the counters of each segment; a bit per counter tells whether it exceeds 1."""
    once, more = (defaultdict(lambda: np.zeros(SEGMENT, bool)) for _ in range(2))
    for batch in batches:
        for segment, raised in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            slots = np.frombuffer(raised, np.int32)
            again = np.r_[False, slots[1:] == slots[:-1]]
            more[segment][slots[once[segment][slots] | again]] = True
            once[segment][slots] = True
    for segment, bits in more.items():
        yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int64()), pa.array([np.packbits(bits).tobytes()], pa.binary())],
                                         names=["segment", "repeated"])


def possibly_repeated(digests: DataFrame) -> Column:
    """A condition on ``digest``: false for every 64-bit digest that occurs only once in ``digests``."""
    segments = digests.select("digest").mapInArrow(_count, "segment long, raised binary") \
        .repartition("segment").mapInArrow(_merge, "segment long, repeated binary")
    merged = np.zeros(SLOTS // 8, np.uint8)
    for segment, repeated in segments.toLocalIterator():
        merged[segment * SEGMENT // 8:(segment + 1) * SEGMENT // 8] = np.frombuffer(repeated, np.uint8)
    sketch = digests.sparkSession.sparkContext.broadcast(merged)  # 8 MB

    @F.pandas_udf("boolean")
    def repeated(digest: pd.Series) -> pd.Series:
        slots = _slots(digest.to_numpy())
        return pd.Series((sketch.value[slots // 8] >> (7 - slots % 8).astype(np.uint8) & 1).all(axis=0))

    return repeated("digest")


def filter_masks(docs: DataFrame, part: str) -> DataFrame:
    """``doc_id``, ``part`` and ``mask``, the filters that each document fails, as bits 1 (A) to 16 (E)."""
    text = stripped(F.coalesce("text", F.lit("")))
    words = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, SPACE))
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    flags = written(docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                                failed_filters(F.coalesce("text", F.lit("")), words).alias("mask"),
                                digest.alias("text_digest"), F.xxhash64(digest).alias("digest")))
    sorted_out = written(flags.withColumn("_shared", possibly_repeated(flags) & F.col("doc_id").isNotNull()).drop("digest"))
    shared = sorted_out.where("_shared")
    first = shared.groupBy("text_digest").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    repeats = F.when(F.col("_first").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return shared.join(first, ["text_digest", "doc_id"], "left") \
        .select("doc_id", "part", (F.col("mask") + repeats).alias("mask")) \
        .union(sorted_out.where("not _shared").select("doc_id", "part", "mask"))


def chain_effects() -> list[tuple]:
    """For each order, step and mask, what happens there to a document with that mask.

    Columns: order, step, mask, then 1 or 0 for kept, removed, redundant and the only failure; last, in how many
    orders this step's filter is the one that removes it.
    """
    rows = []
    for order in permutations(FILTERS):
        bits = [1 << FILTERS.index(name) for name in order]
        for step, bit in enumerate(bits, 1):
            before = sum(bits[:step - 1])
            for mask in range(1 << len(FILTERS)):
                fails, gone = bool(mask & bit), bool(mask & before)
                rows.append(("".join(order), step, mask, int(not fails and not gone), int(fails and not gone),
                             int(fails and gone), int(mask == bit), fails * ORDERS // max(1, mask.bit_count())))
    return rows


def filter_interactions(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """One row per part, filter order and step, with what that step keeps, removes and loses."""
    marks = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("long")).alias(c) for c in ("quality", "toxic")])
    counts = filter_masks(docs, part).join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("quality", "toxic")])
    effects = docs.sparkSession.createDataFrame(
        chain_effects(), "filter_order string, step int, mask int, keeps long, removes long, late long, alone long, share long")
    total = lambda what, of="n": F.sum(F.col(what) * F.col(of))
    return counts.join(F.broadcast(effects), "mask").groupBy("part", "filter_order", "step").agg(
        total("keeps").alias("kept"), total("removes").alias("removed"), total("late").alias("redundant"),
        total("alone").alias("unique_fails"), total("removes", "quality").alias("good_lost"),
        total("removes", "toxic").alias("toxic_lost"), total("share").alias("shapley"))


def source_filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of all documents, per source."""
    return filter_interactions(*[spark.read.parquet(table_path(base_dir, t)) for t in ("documents", "labels")])
