"""Round trips under generated input: envelopes and the cleaned CSV keep every value.

The generated posts are made up for the tests; their text mixes quotes,
separators, line breaks, emoji and other scripts.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketmood.operators import records
from marketmood.schemas import POST_SCHEMA
from marketmood.sinks.files import read_clean_csv, write_clean_csv

TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("ab ;,'\"\\\n\r\t") + ["é", "🙌", "暴", " "]), max_size=40),
)
IDS = st.integers(min_value=-(2**63), max_value=2**63 - 1)
COUNTERS = st.one_of(st.none(), st.integers(min_value=0, max_value=2**40))
TIMES = st.integers(min_value=1262304000, max_value=1893456000).map(
    lambda s: dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None))
POSTS = st.lists(st.tuples(IDS, TEXT, TEXT, TEXT, TIMES, COUNTERS, COUNTERS, COUNTERS, TEXT), min_size=1, max_size=12)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=POSTS)
def test_post_envelopes_round_trip(spark, rows):
    posts = spark.createDataFrame(rows, POST_SCHEMA)
    wrapped = records.wrap_post_envelopes(posts, 1700000000.25).select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("TWEET_INGESTION").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"))
    back = records.parse_post_envelopes(wrapped)
    got = Counter(tuple(r) for r in back.drop("partition", "offset", "created_at", "schema_version").collect())
    assert got == Counter(rows)
    assert {(r.created_at, r.schema_version) for r in back.collect()} == {(1700000000.25, 1)}


@SETTINGS
@given(rows=POSTS)
def test_clean_csv_round_trip(spark, rows):
    posts = spark.createDataFrame(rows, POST_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-rt-") + "/out"
    write_clean_csv(posts, path, "post")
    got = Counter(tuple(r) for r in read_clean_csv(spark, path, "post").collect())
    assert got == Counter(rows)
