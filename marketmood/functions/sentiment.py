"""Lexicon sentiment scoring as native Spark expressions.

Method (after Taboada et al., "Lexicon-Based Methods for Sentiment Analysis",
Computational Linguistics 37(2), 2011), with these rules:

1. Lower-case the text and take the tokens: maximal runs of ``a``-``z`` and
   the apostrophe.
2. A token equal to a lexicon term is a hit, with the term's polarity and
   subjectivity.
3. An intensifier token just before a hit multiplies both values by its factor.
4. A negator token just before the hit, or just before that intensifier,
   multiplies the polarity by its factor (-0.5).
5. Each hit's polarity is clamped to [-1, 1] and subjectivity to [0, 1]; the
   scores are the means over all hits.  No hit scores (0, 0); null text
   scores (null, null).

A lexicon value that is missing counts as 0 (the token is still a hit); an
intensifier without a factor changes nothing, a negator without one counts as -0.5.

Of several lexicon rows for one word, the least by kind, polarity, subjectivity
and factor counts.  The lexicon is joined to the texts' tokens, whatever its
size; adaptive execution broadcasts it where it measures small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = "[a-z']+"
NEGATION = -0.5


def tokens(text: Column) -> Column:
    """Lower-cased tokens of ``a``-``z`` and apostrophes."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def _clamp(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def _entries(lexicon: DataFrame) -> DataFrame:
    """One row per word: ``word`` and its entry ``e``."""
    entry = F.struct("kind", "polarity", "subjectivity", "factor")
    return lexicon.where("word is not null").groupBy("word").agg(F.min(entry).alias("e"))


def _hits(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per text key ``_h1``, ``_h2``: its hits in text order, as structs of place, polarity and subjectivity.

    Every token is emitted with its two predecessors; the join with the terms
    keeps only hits.  Copies of a text give the same hits, which the set holds
    once, already before the shuffle.
    """
    entries = _entries(lexicon)
    modifiers = entries.where(F.col("e.kind").isin("intensifier", "negator"))
    earlier = lambda n: F.get("_tokens", F.col("i") - n).alias(f"p{n}")
    found = texts.select("_h1", "_h2", "_tokens", F.posexplode("_tokens").alias("i", "word")) \
        .select("_h1", "_h2", "i", "word", earlier(1), earlier(2)) \
        .join(entries.where("e.kind = 'term'"), "word") \
        .join(modifiers.select(F.col("word").alias("p1"), F.col("e").alias("m1")), "p1", "left") \
        .join(modifiers.select(F.col("word").alias("p2"), F.col("e").alias("m2")), "p2", "left")
    one, zero = F.lit(1.0), F.lit(0.0)
    intensified = F.coalesce(F.col("m1.kind") == "intensifier", F.lit(False))
    stronger = F.when(intensified, F.coalesce("m1.factor", one)).otherwise(one)
    before = F.when(intensified, F.col("m2")).otherwise(F.col("m1"))
    turned = F.when(before["kind"] == "negator", F.coalesce(before["factor"], F.lit(NEGATION))).otherwise(one)
    hit = F.struct(
        "i",
        _clamp(F.coalesce("e.polarity", zero) * stronger * turned, -1.0, 1.0).alias("polarity"),
        _clamp(F.coalesce("e.subjectivity", zero) * stronger, 0.0, 1.0).alias("subjectivity"),
    )
    return found.groupBy("_h1", "_h2").agg(F.array_sort(F.collect_set(hit)).alias("_hits"))


def _mean_of(hits: Column, field: str) -> Column:
    total = F.aggregate(hits, F.lit(0.0), lambda acc, h: acc + h[field])
    return F.coalesce(total / F.size(hits), F.lit(0.0))


def add_sentiment_scores(df: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``sentiment_polarity`` and ``sentiment_subjectivity`` (doubles) from ``text_col``.

    ``lexicon`` has the columns ``word, kind, polarity, subjectivity, factor``.
    Scores are computed per text and joined back by two hashes of it, so the
    text itself is shuffled only if the caller keeps it.
    """
    text = F.col(text_col)
    keyed = df.withColumn("_h1", F.xxhash64(text)).withColumn("_h2", F.xxhash64(F.lit(1), text)) \
        .withColumn("_has_text", text.isNotNull())
    texts = df.select(F.xxhash64(text).alias("_h1"), F.xxhash64(F.lit(1), text).alias("_h2"),
                      tokens(text).alias("_tokens"))
    scores = _hits(texts, lexicon).select("_h1", "_h2", _mean_of(F.col("_hits"), "polarity").alias("_polarity"),
                                          _mean_of(F.col("_hits"), "subjectivity").alias("_subjectivity"))
    score = lambda name: F.when(F.col("_has_text"), F.coalesce(name, F.lit(0.0)))
    return keyed.join(scores, ["_h1", "_h2"], "left") \
        .withColumn("sentiment_polarity", score("_polarity")) \
        .withColumn("sentiment_subjectivity", score("_subjectivity")) \
        .drop("_h1", "_h2", "_has_text", "_polarity", "_subjectivity")


def sentiment_label(polarity: Column) -> Column:
    """``positive`` above 0, ``negative`` below 0, ``neutral`` at exactly 0, null for null."""
    return (
        F.when(polarity > 0, F.lit("positive"))
        .when(polarity < 0, F.lit("negative"))
        .when(polarity == 0, F.lit("neutral"))
    )
