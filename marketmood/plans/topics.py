"""Jobs that decode, expose and re-encode the recorded topics, and the text jobs."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession

from marketmood.operators import records, sentiment, text
from marketmood.plans import inputs
from marketmood.schemas import BAR_TOPIC
from marketmood.session import work_dir
from marketmood.sinks.files import sink_multi_format
from marketmood.sources.tables import read_table

log = logging.getLogger(__name__)


def decode_key_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post-topic record's key and value as UTF-8 text."""
    return records.decode_key_value(inputs.post_messages(spark, base_dir))


def parse_post_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post envelopes decoded into typed posts, exact for 19-digit ids."""
    return inputs.decoded_posts(spark, base_dir)


def parse_bar_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bar envelopes decoded into typed minute bars."""
    return inputs.decoded_bars(spark, base_dir)


def parse_flat_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-quoted one-level post records decoded into typed posts."""
    return records.parse_flat_posts(inputs.post_messages(spark, base_dir))


def parse_flat_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat bars of the secondary bar topic decoded into snake_case bars."""
    return records.parse_flat_bars(inputs.bar_messages(spark, base_dir))


def reject_bad_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of both topics that decode as neither an envelope nor a flat record, with a reason."""
    posts = records.reject_bad_messages(inputs.post_messages(spark, base_dir))
    bars = records.reject_bad_messages(inputs.bar_messages(spark, base_dir))
    return posts.unionByName(bars)


def topic_fill_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every partition of the recorded topics has filled, and how many of its records the decoders can use."""
    return records.topic_fill(inputs.post_messages(spark, base_dir).unionByName(inputs.bar_messages(spark, base_dir)))


def post_envelope_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The post topic's envelope fields as the SQL view ``post_envelopes``."""
    return records.stream_sql_view(inputs.post_messages(spark, base_dir), "post_envelopes")


def bar_envelope_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bar topic's envelope fields as the SQL view ``bar_envelopes``."""
    return records.stream_sql_view(inputs.bar_messages(spark, base_dir), "bar_envelopes", BAR_TOPIC)


def extract_post_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving-store ingestion of posts: typed path lookups under strict JSON."""
    return records.extract_post_fields(inputs.post_messages(spark, base_dir))


def extract_bar_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving-store ingestion of bars: typed path lookups under strict JSON."""
    return records.extract_bar_fields(inputs.bar_messages(spark, base_dir))


def parse_post_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact semicolon post lines split into five typed fields."""
    return inputs.post_lines(spark, base_dir)


def encode_rows_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each lexicon row serialised as one JSON value, null fields left out."""
    lex = read_table(spark, base_dir, "lexicon_terms", spread=False)
    return records.encode_json(lex.select("word", "kind", "polarity", "subjectivity", "factor"), keep=("word",))


_SHOUTED = re.compile(r"\b[A-Z]{3,}\b")


def _emphasis(t: str | None) -> dict | None:
    """A small per-text scorer: how loud a post is."""
    return None if t is None else {"exclamations": t.count("!"), "shouted_words": len(_SHOUTED.findall(t))}


def custom_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded posts with a caller-supplied scorer's struct result flattened into columns.

    The scorer counts exclamation marks and words in capitals; any Python
    function of the text can take its place.
    """
    posts = inputs.decoded_posts(spark, base_dir).select("partition", "offset", "id", "text")
    return sentiment.custom_sentiment(posts, _emphasis, "exclamations long, shouted_words long")


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each space-separated word in the book."""
    return text.word_count(read_table(spark, base_dir, "book_lines"))


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent words of the book."""
    return text.top_words(word_count(spark, base_dir), 10)


def word_count_formats(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Word counts saved as JSON, CSV and Parquet (overwriting); the top ten are logged.

    Returns the counts read back from the Parquet copy.
    """
    out = out or work_dir(spark, "word_count_formats")
    counts = word_count(spark, base_dir)
    paths = sink_multi_format(counts, out, ("json", "csv", "parquet"))
    saved = spark.read.parquet(paths["parquet"])
    for r in text.top_words(saved, 10).collect():
        log.info("%d. %r %d", r["rank"], r["word"], r["count"])
    return saved
