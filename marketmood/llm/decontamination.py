"""Search for benchmark items inside training documents.

A document leaks an item when it holds at least ``threshold`` of the item's
distinct five-word shingles.  Items are short and documents long, so the
likeness of the two whole sets says little; the search asks for containment:

1.  Items are partitioned by size (powers of two of their shingle count).  Each
    size has one sketch length: the item's smallest hashes, one more than an item
    of that size can miss and still reach the threshold.  A document that holds
    enough of an item therefore holds at least one hash of its sketch, and no
    leak is lost.
2.  Document shingles are hashed in place.  Those in no bucket of any sketch go
    before anything is shuffled.
3.  The candidates are verified on the shingles' text.

Defined cases: words are compared in lower case and without punctuation; an
item of fewer than five words has no shingle and matches nothing; null texts are
empty; rows with equal id and text are reported once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.llm.joins import computed_once, keep_possible, salted_join
from marketmood.sources.tables import table_path

SHINGLE = 5


# White space, controls and punctuation of ASCII, Latin-1, general and CJK punctuation.
SEPARATORS = r"[\x00-/:-@\[-`{-\u00BF\u2000-\u206F\u3000-\u303F]+"


def words(text: Column) -> Column:
    """Lower-case words of a text, without punctuation."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _shingle_texts(column: str) -> Column:
    """All five-word shingles of an array column of words, as text; none if it is too short."""
    starts = F.when(F.size(column) >= SHINGLE, F.sequence(F.lit(0), F.size(column) - SHINGLE))
    return F.array_distinct(F.coalesce(
        F.transform(starts, lambda i: F.concat_ws(" ", *[F.get(column, i + k) for k in range(SHINGLE)])),
        F.array().cast("array<string>")))


def _item_sketches(benchmark: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Items with their shingles, and one row per item and sketch hash."""
    items = benchmark.select("item_id", F.col("text").alias("_item_text")).distinct() \
        .withColumn("_item", F.xxhash64("item_id", "_item_text")) \
        .withColumn("_words", words(F.col("_item_text"))) \
        .select("item_id", "_item", _shingle_texts("_words").alias("_shingles")) \
        .where(F.size("_shingles") > 0)
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("_shingles"))) + 1) - 1  # of the item's size partition
    may_miss = F.floor(largest * (1 - threshold) + 1e-9)
    hashes = F.sort_array(F.transform("_shingles", lambda s: F.xxhash64(s)))
    sketches = items.select("_item", F.explode(F.slice(hashes, 1, (may_miss + 1).cast("int"))).alias("_hash"))
    return items, sketches


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of document and item: ``doc_id``, ``text_key``, ``item_id``, ``shared``, ``item_shingles``, ``containment``."""
    items, sketches = _item_sketches(benchmark, threshold)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").alias("_text"))
    shingles = computed_once(texts, F.col("doc_id"), F.col("text_key"), words(F.col("_text")).alias("_words")) \
        .where(F.size("_words") >= SHINGLE) \
        .select("doc_id", "text_key", "_words", F.explode(F.sequence(F.lit(0), F.size("_words") - SHINGLE)).alias("_i")) \
        .select("doc_id", "text_key",
                F.xxhash64(F.concat_ws(" ", *[F.get("_words", F.col("_i") + k) for k in range(SHINGLE)])).alias("_hash"))
    hits = keep_possible(shingles, F.col("_hash"), sketches.select("_hash"))
    candidates = salted_join(hits, sketches, ["_hash"], F.col("text_key") + F.coalesce("doc_id", F.lit(0))) \
        .select("doc_id", "text_key", "_item").distinct()
    wanted = salted_join(candidates, items, ["_item"], F.col("text_key") + F.coalesce("doc_id", F.lit(0))) \
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "item_id", "_shingles")
    suspects = keep_possible(texts, F.col("text_key"), candidates.select("text_key")).distinct()
    pairs = suspects.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
    pairs = computed_once(pairs, *[F.col(c) for c in ("doc_id", "text_key", "item_id", "_shingles")],
                          words(F.col("_text")).alias("_words"))
    pairs = computed_once(pairs, *[F.col(c) for c in ("doc_id", "text_key", "item_id")],
                          F.size("_shingles").alias("item_shingles"),
                          F.size(F.array_intersect("_shingles", _shingle_texts("_words"))).alias("shared"))
    return pairs.withColumn("containment", F.col("shared") / F.col("item_shingles")) \
        .where(F.col("containment") >= threshold)


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    leaks = find_leaks(docs, benchmark, threshold).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    row = docs.select(F.struct("*").alias("_doc"))
    return row.join(leaks, F.col("_doc.doc_id").eqNullSafe(F.col("_id"))
                    & (F.xxhash64("_doc.text") == F.col("_key")), "left_anti").select("_doc.*")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the share of the item's shingles found in it."""
    return find_leaks(spark.read.parquet(table_path(base_dir, "documents")),
                      spark.read.parquet(table_path(base_dir, "benchmark"))).drop("text_key")
