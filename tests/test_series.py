"""Correlations, positional pairing, global numbering, resampling and top-k rankings."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketmood.operators import charts, series, text
from marketmood.operators.sequence import number_rows
from marketmood.operators.stats import corr_matrix


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 5.0), (4.0, 3.0), (None, 9.0), (7.0, None)], "a double, b double")
    got = {(r.col_a, r.col_b): (r.n, r.corr) for r in corr_matrix(df).collect()}
    assert got[("a", "b")][0] == 3 and got[("a", "b")][1] == pytest.approx(0.327327, abs=1e-6)
    assert got[("a", "b")] == got[("b", "a")]
    assert got[("a", "a")] == (4, pytest.approx(1.0))


def test_constant_column_gives_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "a double, b double")
    got = {(r.col_a, r.col_b): r.corr for r in corr_matrix(df).collect()}
    assert got[("a", "b")] is None and got[("a", "a")] is None and got[("b", "b")] == pytest.approx(1.0)


def test_number_rows_is_a_dense_global_order(spark):
    random.seed(7)
    vals = [(random.randint(0, 50), random.random()) for _ in range(3000)]
    df = spark.createDataFrame(vals, "k int, v double")
    got = [(r.seq, r.k, r.v) for r in number_rows(df, ["k", "v"], "seq", partitions=7).orderBy("seq").collect()]
    want = [(i + 1, k, v) for i, (k, v) in enumerate(sorted(vals))]
    assert got == want


def test_join_by_position_pads_the_shorter_side(spark):
    left = spark.createDataFrame([(3,), (1,), (2,)], "a int")
    right = spark.createDataFrame([(20,), (10,)], "b int")
    got = sorted(tuple(r) for r in series.join_by_position(left, right, ["a"], ["b"]).collect())
    assert got == [(1, 1, 10), (2, 2, 20), (3, 3, None)]


def test_resample_fills_gaps_only_for_means(spark):
    df = spark.createDataFrame([("2018-03-04 10:00:00", 1.0), ("2018-03-04 10:10:00", 3.0)], "t string, v double") \
        .select(F.to_timestamp("t").alias("ts"), "v")
    got = [tuple(r) for r in series.resample_mean(df, ["v"], "5 minutes").orderBy("bucket_start").collect()]
    assert got == [(dt.datetime(2018, 3, 4, 10, 0), 1.0), (dt.datetime(2018, 3, 4, 10, 5), None),
                   (dt.datetime(2018, 3, 4, 10, 10), 3.0)]


def test_word_count_keeps_empty_pieces_and_case(spark):
    lines = spark.createDataFrame([("a  A",), ("",), (" The the,",)], "value string")
    got = {r.word: r["count"] for r in text.word_count(lines).collect()}
    assert got == {"a": 1, "": 3, "A": 1, "The": 1, "the,": 1}
    top = [tuple(r) for r in text.top_words(text.word_count(lines), 2).collect()]
    assert top == [(1, "", 3), (2, "A", 1)]


def test_latest_record_wins_whatever_the_order(spark):
    rows = [(1, "a", 10, 0, 0, 5.0, 0, 1), (1, "a", 3, 0, 0, 9.0, 0, 2), (1, "a", 3, 0, 0, 9.0, 0, 3),
            (2, "b", 7, 1, 1, None, 1, 1), (2, "b", 1, 1, 1, 2.0, 1, 2), (None, "c", 99, 0, 0, 1.0, 0, 4)]
    cols = "id bigint, author string, likes bigint, replies bigint, retweets bigint, created_at double, " \
           "partition int, offset bigint"
    df = spark.createDataFrame(rows, cols).withColumn("ts", F.lit(None).cast("timestamp")).withColumn("text", F.lit("t"))
    got = {r.id: (r.likes, r.created_at) for r in charts.latest_post_counters(df).collect()}
    assert got == {1: (3, 9.0), 2: (1, 2.0)}
    shuffled = df.orderBy(F.rand(3))
    assert sorted(charts.latest_post_counters(shuffled).collect()) == sorted(charts.latest_post_counters(df).collect())
    hot = [(r["rank"], r.id, r.engagement) for r in charts.hottest_posts(df, 10).collect()]
    assert hot == [(1, 1, 3), (2, 2, 3)]
