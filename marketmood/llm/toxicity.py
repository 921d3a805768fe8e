"""Toxicity of texts: boosted trees over a few dense features, calibrated to a probability.

1.  A lexicon is learned from labelled documents: word stems that occur in far more
    toxic documents than clean ones, with their log odds as weights.
2.  Each text becomes a vector of rates: lexicon words and their weights, how many of
    them stand near a word of address ("you"), capitals, punctuation, and words with
    digits or signs in place of letters.
3.  Gradient-boosted trees are fitted on most of the training rows, and isotonic
    regression maps their output to a probability on the others.

Training reads at most ``max_rows`` labelled rows, taken by a hash of their id;
scoring reads every text, whole, and never sees labels, languages, sources or ids.

Defined cases: null texts are empty and get a score like any other; null labels are
left out, of several labels of an id the highest counts; without labels of both
kinds every text gets the share of toxic labels, or 0.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from math import log

import pandas as pd
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.llm.decontamination import words
from marketmood.session import shared_root
from marketmood.sources.tables import table_path

MAX_ROWS = 20_000
MAX_STEMS = 5_000
STEM = 5
THRESHOLD = 0.7
STEP_SHARE = 0.98  # of the calibrated score; the rest, from the trees, orders texts within one calibration step

# Words of address in English, German, French and Spanish.
ADDRESS = frozenset("you your yours du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti tuyo usted".split())
NEAR = 5
WORD = re.compile(r"[^\W_]+")
SHOUTED = re.compile(r"\b[^\W\d_a-zß-öø-ÿ]{3,}\b")
DISGUISED = re.compile(r"[^\W\d_][0-9@$*!]+[^\W\d_]")
LETTERS = str.maketrans("013457@$!", "oieastasi")  # usual stand-ins


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    """Rates per word (or character) of one text."""
    lowered = text.lower()
    if disguised := len(DISGUISED.findall(text)):
        lowered = re.sub(r"\S*[^\W\d_][0-9@$!]\S*", lambda m: m[0].translate(LETTERS), lowered)
    found = WORD.findall(lowered)
    n, chars = max(1, len(found)), max(1, len(text))
    hits = [i for i, w in enumerate(found) if w[:STEM] in lexicon]
    weights = [lexicon[found[i][:STEM]] for i in hits]
    near = sum(not ADDRESS.isdisjoint(found[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    return [
        len(hits) / n, sum(weights) / n, max(weights, default=0.0), sum(weights), float(len({found[i] for i in hits})),
        near / n, sum(map(str.isupper, text)) / chars, len(SHOUTED.findall(text)) / n,
        (text.count("!") + text.count("?")) / n, (text.count(".") + text.count(",")) / n, disguised / n, log(n),
    ]


def held_out(doc_id: Column) -> Column:
    """A third of all ids, kept from training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def learn_lexicon(rows: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Stems whose log odds of being in a toxic document are surely high, at most ``MAX_STEMS`` of them."""
    stems = rows.select("label", F.explode(F.array_distinct(
        F.transform(words(F.col("text")), lambda w: F.substring(w, 1, STEM)))).alias("stem"))
    counts = stems.groupBy("stem").agg(F.sum("label").alias("t"), F.count(F.lit(1)).alias("n")).where("t >= 3")
    rate = lambda n, total: (n + 0.5) / (total + 1.0)
    odds = F.log(rate(F.col("t"), toxic)) - F.log(rate(F.col("n") - F.col("t"), clean))
    doubt = F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("n") - F.col("t") + 0.5))
    sure = counts.select("stem", odds.alias("odds"), (odds - doubt).alias("least")).where("least > 1")
    return {r.stem: r.odds for r in sure.orderBy(F.desc("least"), "stem").limit(MAX_STEMS).collect()}


@dataclass
class Scorer:
    """A fitted scorer; ``share`` alone when there was nothing to learn from."""

    share: float
    lexicon: dict[str, float]
    trees: Model | None = None
    steps: Model | None = None

    def vector(self) -> Callable[[Column], Column]:
        lexicon = self.lexicon

        @F.pandas_udf("array<double>")
        def rates(texts: pd.Series) -> pd.Series:
            return pd.Series([features(t or "", lexicon) for t in texts])

        return lambda text: array_to_vector(rates(text))

    def raw(self, docs: DataFrame) -> DataFrame:
        """Adds ``_raw``, the trees' probability."""
        scored = self.trees.transform(docs.withColumn("_features", self.vector()(F.col("text"))))
        return scored.withColumn("_raw", vector_to_array("_probability")[1]) \
            .drop("_features", "_rawPrediction", "_probability", "_prediction")

    def score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """``docs`` with their probability of being toxic in column ``name``."""
        if self.trees is None:
            return docs.withColumn(name, F.lit(self.share))
        done = self.steps.transform(self.raw(docs))
        score = F.col("_step") * STEP_SHARE + F.col("_raw") * (1 - STEP_SHARE)
        return done.withColumn(name, F.greatest(F.lit(0.0), F.least(F.lit(1.0), score))).drop("_raw", "_step")


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Scorer:
    """Learns from labelled rows of ``docs`` that are not held out."""
    shared_root(docs.sparkSession)
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id") \
        .select("text", "label", (F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(4)) == 0).alias("checks")) \
        .repartition(docs.sparkSession.sparkContext.defaultParallelism).checkpoint()
    count = {r.label: r.n for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = count.get(1.0, 0), count.get(0.0, 0)
    if not toxic or not clean:
        return Scorer(toxic / max(1, toxic + clean), {})
    scorer = Scorer(toxic / (toxic + clean), learn_lexicon(rows, toxic, clean))
    train = rows.withColumn("_features", scorer.vector()(F.col("text"))).drop("text").checkpoint()
    boost = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_prediction", maxIter=20, maxDepth=3,
                          stepSize=0.3, subsamplingRate=0.8, seed=7) \
        .setRawPredictionCol("_rawPrediction").setProbabilityCol("_probability")
    scorer.trees = boost.fit(train.where("not checks"))
    checked = scorer.trees.transform(train.where("checks")).withColumn("_raw", vector_to_array("_probability")[1])
    scorer.steps = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="_step").fit(checked)
    return scorer


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose score is below ``threshold``."""
    return fit(docs, labels).score(docs, "_score").where(F.col("_score") < threshold).drop("_score")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and decision for every document."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    scorer = fit(docs, spark.read.parquet(table_path(base_dir, "labels")))
    return scorer.score(docs.select("doc_id", "text")) \
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
