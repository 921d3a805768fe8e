"""Lexicon scoring: the documented examples and a brute-force Python scorer on whole tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from marketmood.functions.sentiment import add_sentiment_scores, sentiment_label

# A small lexicon for the examples: (word, kind, polarity, subjectivity, factor).
LEXICON = [
    ("good", "term", 0.5, 0.5, None), ("great", "term", 0.75, 0.75, None),
    ("weak", "term", -0.25, 0.5, None), ("terrible", "term", -1.0, 1.0, None),
    ("very", "intensifier", None, None, 1.5), ("not", "negator", None, None, -0.5),
    ("never", "negator", None, None, None), ("really", "intensifier", None, None, None),
]
CASES = [
    ("Good!", 0.5, 0.5, "positive"), ("very good", 0.75, 0.75, "positive"),
    ("not good", -0.25, 0.5, "negative"), ("not very good", -0.375, 0.75, "negative"),
    ("very terrible", -1.0, 1.0, "negative"), ("great but weak", 0.25, 0.625, "positive"),
    ("never really good", -0.25, 0.5, "negative"), ("another day", 0.0, 0.0, "neutral"), (None, None, None, None),
]


def lexicon_df(spark):
    return spark.createDataFrame(LEXICON, "word string, kind string, polarity double, subjectivity double, factor double")


def test_examples(spark):
    texts = spark.createDataFrame([(i, t) for i, (t, *_rest) in enumerate(CASES)], "i int, text string")
    scored = add_sentiment_scores(texts, lexicon_df(spark)).withColumn("label", sentiment_label(F.col("sentiment_polarity")))
    got = {r.i: (r.sentiment_polarity, r.sentiment_subjectivity, r.label) for r in scored.collect()}
    assert got == {i: tuple(c[1:]) for i, c in enumerate(CASES)}


def test_scores_do_not_depend_on_the_lexicon_size(spark):
    more = spark.range(20_000).selectExpr(
        "concat('zz', translate(cast(id as string), '0123456789', 'abcdefghij')) as word", "'term' as kind",
        "1.0D as polarity", "1.0D as subjectivity", "cast(null as double) as factor")
    texts = spark.createDataFrame([(i, t) for i, (t, *_rest) in enumerate(CASES * 2)], "i int, text string")
    few, many = (sorted(add_sentiment_scores(texts, lex).collect())
                 for lex in (lexicon_df(spark), lexicon_df(spark).union(more)))
    assert few == many
    assert [(r.sentiment_polarity, r.sentiment_subjectivity) for r in few] == [c[1:3] for c in CASES * 2]


def test_custom_scorer_fills_columns(spark, odd):
    from marketmood.plans.topics import custom_sentiment

    rows = custom_sentiment(spark, odd).collect()
    assert rows
    for r in rows:
        t = r["text"]
        assert r["exclamations"] == (None if t is None else t.count("!"))
        assert r["shouted_words"] == (None if t is None else len(re.findall(r"\b[A-Z]{3,}\b", t)))


def python_score(text, lex):
    """Brute-force reading of the scoring rules, token by token (missing values count as 0, missing factors as 1 or -0.5)."""
    if text is None:
        return None, None
    toks = re.findall(r"[a-z']+", text.lower())
    pols, subs = [], []
    for i, t in enumerate(toks):
        e = lex.get(t)
        if not e or e["kind"] != "term":
            continue
        p1 = lex.get(toks[i - 1]) if i >= 1 else None
        p2 = lex.get(toks[i - 2]) if i >= 2 else None
        f_int = (p1["factor"] or 1.0) if p1 and p1["kind"] == "intensifier" else 1.0
        neg = p2 if p1 and p1["kind"] == "intensifier" else p1
        f_neg = (-0.5 if neg["factor"] is None else neg["factor"]) if neg and neg["kind"] == "negator" else 1.0
        pols.append(min(max((e["polarity"] or 0.0) * f_int * f_neg, -1.0), 1.0))
        subs.append(min(max((e["subjectivity"] or 0.0) * f_int, 0.0), 1.0))
    if not pols:
        return 0.0, 0.0
    return sum(pols) / len(pols), sum(subs) / len(subs)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_python_scorer(spark, request, which):
    from marketmood.plans import inputs

    base = request.getfixturevalue(which)
    lexicon = inputs.lexicon(spark, base)
    lex = {r["word"]: r.asDict() for r in lexicon.collect()}
    scored = add_sentiment_scores(inputs.decoded_posts(spark, base), lexicon) \
        .select("text", "sentiment_polarity", "sentiment_subjectivity").collect()
    assert scored
    for r in scored:
        p, s = python_score(r["text"], lex)
        if p is None:
            assert r["sentiment_polarity"] is None and r["sentiment_subjectivity"] is None
        else:
            assert r["sentiment_polarity"] == pytest.approx(p, abs=1e-12)
            assert r["sentiment_subjectivity"] == pytest.approx(s, abs=1e-12)
