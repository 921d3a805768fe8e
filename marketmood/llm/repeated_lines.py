"""Removal of lines that recur across documents: menus, licence lines, boilerplate.

Every line is normalised to a key (white space stripped at both ends, A-Z in
lower case).  Keys of at least ``min_chars`` characters found in at least
``min_docs`` documents are boilerplate: all their lines go, except in the
document with the largest id that holds them.  Keys are compared by 128 bits of
hash, and only ids, positions and hashes are shuffled to find them; the text
itself moves once, to meet the positions it loses.

Defined cases: a null or empty text is one empty line; a null id counts as one
document that ranks below all others; rows with the same id are one document; a
repeated row loses the same lines as its twin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.llm.joins import computed_once, salted_join
from marketmood.session import shared_root
from marketmood.sources.tables import table_path

EDGE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stripped(line: Column) -> Column:
    """The line without white space at its ends; most lines have none there and are passed on as they are."""
    edges = [F.substring(line, 1, 1), F.substring(line, -1, 1)]
    spaced = edges[0].isin(*EDGE_SPACE) | edges[1].isin(*EDGE_SPACE)
    return F.when(spaced, F.btrim(line, F.lit(EDGE_SPACE))).otherwise(line)


def lower_ascii(line: Column) -> Column:
    """A-Z, and no other letter, in lower case; ``lower`` is faster and does the same to a plain ASCII line."""
    plain = F.octet_length(line) == F.char_length(line)
    return F.when(plain, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_line_positions(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Per document that loses lines: ``_id``, ``_text_key`` and the zero-based ``_drop`` positions."""
    shared_root(docs.sparkSession)
    lines = computed_once(docs, F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text_key"),
                          _lines(F.col("text")).alias("_lines")) \
        .select("_id", "_text_key", F.posexplode("_lines").alias("_pos", "_line"))
    lines = lines.withColumn("_line", stripped(F.col("_line"))).where(F.char_length("_line") >= min_chars) \
        .withColumn("_key", lower_ascii(F.col("_line"))) \
        .select("_id", "_text_key", "_pos", F.xxhash64("_key").alias("_h1"), F.xxhash64(F.lit(1), "_key").alias("_h2")) \
        .checkpoint()  # ids and hashes only; both uses below read them
    repeated = lines.select("_h1", "_h2", "_id").distinct() \
        .groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_docs"), F.max("_id").alias("_keeper")) \
        .where(F.col("_docs") >= min_docs).drop("_docs")
    return salted_join(lines, repeated, ["_h1", "_h2"], F.col("_id")) \
        .where(~F.col("_id").eqNullSafe(F.col("_keeper"))) \
        .groupBy("_id", "_text_key").agg(F.collect_set("_pos").alias("_drop"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with ``kept`` text, ``n_lines`` before dropping and ``n_dropped``."""
    drops = repeated_line_positions(docs, min_chars, min_docs)
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("_doc_id"),
                       F.xxhash64("text").alias("_doc_key"))
    joined = rows.join(drops, F.col("_doc_id").eqNullSafe(F.col("_id")) & (F.col("_doc_key") == F.col("_text_key")),
                       "left").withColumn("_lines", _lines(F.col("doc.text")))
    n_lines = F.size("_lines")
    left = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.col("_drop"))
    kept = F.concat_ws("\n", F.transform(left, lambda i: F.get("_lines", i)))
    return joined.select(
        "doc",
        F.when(F.col("_drop").isNull(), F.coalesce("doc.text", F.lit(""))).otherwise(kept).alias("kept"),
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("_drop"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def without_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with the same rows and columns, ``text`` without its repeated lines and ``n_chars``, if any, to match."""
    done = drop_repeated_lines(docs, min_chars, min_docs)
    new = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    return done.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines before and dropped, and a digest of the kept text, for every document."""
    done = drop_repeated_lines(spark.read.parquet(table_path(base_dir, "documents")))
    return done.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
