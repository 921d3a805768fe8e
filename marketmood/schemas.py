"""Record layouts and fixed constants of the study.

Wire formats keep the field names the producers use.  Canonical frames rename
two that are SQL keywords: ``user`` becomes ``author`` and ``timestamp``
becomes ``ts``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Study period: 2016-01-01 up to, but excluding, 2019-03-29 (UTC).
STUDY_START = "2016-01-01 00:00:00"
STUDY_END = "2019-03-29 00:00:00"

# Topic names.
POST_TOPIC = "TWEET_INGESTION"
BAR_TOPIC = "BITCOIN_INGESTION"
FLAT_BAR_TOPIC = "BTC_INGESTION"
SENTIMENT_TOPIC = "TWEET_SENTIMENT"
POST_AGGREGATE_TOPIC = "TWEET_AGGREGATE"
BAR_AGGREGATE_TOPIC = "BITCOIN_AGGREGATE"

# Raw scraped post file: nine text columns.
RAW_POST_COLUMNS = ["id", "user", "fullname", "url", "timestamp", "replies", "likes", "retweets", "text"]
RAW_POST_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_POST_COLUMNS])

# Exported minute bars, as in the CSV export.
RAW_BAR_CSV_COLUMNS = [
    "Timestamp", "Open", "High", "Low", "Close", "Volume_(BTC)", "Volume_(Currency)", "Weighted_Price",
]
BAR_VALUES = ["open", "high", "low", "close", "volume_btc", "volume_currency", "weighted_price"]
RAW_BAR_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.LongType())] + [T.StructField(c, T.DoubleType()) for c in BAR_VALUES]
)

# Canonical typed records.
POST_COLUMNS = ["id", "author", "fullname", "url", "ts", "replies", "likes", "retweets", "text"]
POST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("fullname", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("replies", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("retweets", T.LongType()),
    T.StructField("text", T.StringType()),
])
BAR_COLUMNS = ["ts"] + BAR_VALUES
BAR_SCHEMA = T.StructType(
    [T.StructField("ts", T.TimestampType())] + [T.StructField(c, T.DoubleType()) for c in BAR_VALUES]
)

# Columns of a message-broker record.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

LEXICON_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("polarity", T.DoubleType()),
    T.StructField("subjectivity", T.DoubleType()),
    T.StructField("factor", T.DoubleType()),
])
