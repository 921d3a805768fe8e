"""Removal of passages that a document shares, word for word, with an earlier one.

A window is ``WINDOW`` words in a row.  A window that also starts in a document with
a smaller id is a repeat, and every word that a repeat covers is removed.

1.  Whole copies are settled by a hash of the text; only the first of each goes on.
2.  Every window names its anchor, the smallest hash of its eight-word runs.  Equal
    windows have equal anchors, and neighbouring windows mostly share theirs, so few
    anchors stand for all windows.  Anchors of a single document rule their windows out.
3.  The windows left are compared by hash: the smallest document id of each hash is
    found with partial sums and brought back to the windows.

Defined cases: words are separated by ASCII white space and kept as they are; windows
are judged on the input, not on what is left; null texts are empty; a null id ranks
below all others; rows with the same id don't remove each other's passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.llm.joins import keep_possible, salted_join, written
from marketmood.llm.rows import map_rows
from marketmood.sources.tables import table_path

WINDOW = 50
RUN = 8
FACTOR = 0x9E3779B97F4A7C15
NO_ID = -(1 << 63)


def _hashes(text: str) -> np.ndarray:
    return pd.util.hash_array(np.array(text.encode().split(), dtype=object), categorize=False)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` words in a row, put together from runs of doubling length."""
    total, done, run, size = None, 0, hashes, 1
    while True:
        if length & size:
            part = run[done:]
            power = np.uint64(pow(FACTOR, size, 1 << 64))
            total = part if total is None else total[:len(part)] * power + part[:len(total)]
            done += size
        if done == length:
            return total[:len(hashes) - length + 1]
        run = run[:-size] * np.uint64(pow(FACTOR, size, 1 << 64)) + run[size:]
        size *= 2


def anchors(hashes: np.ndarray) -> np.ndarray:
    """For every window, the smallest hash of its runs of ``RUN`` words."""
    runs = run_hashes(hashes, RUN)
    runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(FACTOR)
    span, size = WINDOW - RUN + 1, 1
    while size * 2 <= span:
        runs = np.minimum(runs[:-size], runs[size:])
        size *= 2
    return np.minimum(runs[:len(runs) - (span - size)], runs[span - size:])


def _anchor_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    for order, key, text in rows:
        hashes = _hashes(text)
        if len(hashes) >= WINDOW:
            yield from ((order, key, a) for a in np.unique(anchors(hashes)).astype(np.int64).tolist())


def _window_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    for order, key, text, shared in rows:
        hashes = _hashes(text)
        at = np.flatnonzero(np.isin(anchors(hashes), np.array(shared, dtype=np.int64).astype(np.uint64)))
        windows = run_hashes(hashes, WINDOW)[at].astype(np.int64)
        yield from ((order, key, w, i) for w, i in zip(windows.tolist(), at.tolist(), strict=True))


def _cut(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, copied, starts in rows:
        words = text.encode().split()
        keep = np.ones(len(words), bool)
        if copied and len(words) >= WINDOW:
            keep[:] = False
        elif starts:
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, np.array(starts) + WINDOW, -1)
            keep = np.cumsum(edges)[:-1] == 0
        kept = b" ".join(w for w, k in zip(words, keep.tolist(), strict=True) if k)
        yield doc_id, kept.decode(), len(words), len(words) - int(keep.sum())


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the ``kept`` words, ``n_words`` before and ``n_removed``."""
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("order"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    ids = texts.select("order", "key")
    groups = ids.groupBy("key").agg(F.min("order").alias("first"), F.max("order").alias("last")).where("first < last")
    copies = written(salted_join(ids, groups.drop("last"), ["key"], F.col("order")).where("order > first")
                     .select("order", "key").distinct())

    long = texts.where(F.octet_length("text") >= 2 * WINDOW - 1)
    found = written(map_rows(long.select("order", "key", "text"), _anchor_rows, "order long, key long, anchor long")
                    .join(copies, ["order", "key"], "left_anti"))
    shared = found.groupBy("anchor").agg(F.min("order").alias("first"), F.max("order").alias("last")) \
        .where("first < last").select("anchor")
    suspects = written(salted_join(found, shared, ["anchor"], F.col("order"))
                       .groupBy("order", "key").agg(F.collect_set("anchor").alias("anchors")))
    held = keep_possible(long, F.col("key"), suspects.select("key")).join(suspects, ["order", "key"])
    windows = written(map_rows(held.select("order", "key", "text", "anchors"), _window_rows,
                               "order long, key long, window long, start int"))
    earliest = windows.groupBy("window").agg(F.min("order").alias("first"), F.max("order").alias("last")) \
        .where("first < last").drop("last")
    repeats = salted_join(windows, earliest, ["window"], F.col("order"), salts=4).where("order > first") \
        .groupBy("order", "key").agg(F.collect_set("start").alias("starts"))

    marks = repeats.select("order", "key", F.lit(False).alias("copied"), "starts") \
        .union(copies.select("order", "key", F.lit(True), F.lit(None)))
    return map_rows(texts.join(marks, ["order", "key"], "left").select("doc_id", "text", "copied", "starts"), _cut,
                    "doc_id long, kept string, n_words long, n_removed long")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words before and removed, and a digest of the kept words, for every document."""
    done = drop_repeated_passages(spark.read.parquet(table_path(base_dir, "documents")))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
