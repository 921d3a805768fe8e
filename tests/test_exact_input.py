"""Inputs that look almost right: text behind a JSON object, trailing line breaks, padded times, tables of many files."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketmood.functions import json as js
from marketmood.functions import parsing
from marketmood.plans import charts, history
from marketmood.streaming import jobs


def _one(spark, value, column):
    return spark.createDataFrame([(value,)], "v string").select(column(F.col("v")).alias("r")).first()["r"]


def test_json_text_must_be_one_object(spark):
    assert _one(spark, "{'a': 'x', 'n': NaN}", lambda t: js.json_text(js.lenient_object(t)["a"])) == "x"
    for text in ('{"a": 1} trailing', '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', "", None, "[]", "3"):
        assert _one(spark, text, js.lenient_object) is None, text
    strict = lambda c: js.strict_integer(js.strict_parse(c), "$.a")
    assert _one(spark, '{"a": 1234567890123456789}', strict) == 1234567890123456789
    for text in ('{"a": 1} trailing', '{"a": 1}, {"a": 2}', "{'a': 1}"):
        assert _one(spark, text, strict) is None, text


def test_a_trailing_line_break_is_not_part_of_a_number(spark):
    for text in ("12\n", "12\r", "12\r\n"):
        assert _one(spark, text, parsing.integer_text_to_long) is None
    assert _one(spark, "12", parsing.integer_text_to_long) == 12


def test_padded_epoch_seconds_are_times(spark):
    assert _one(spark, "0000001551398400", parsing.parse_time_text) == _one(spark, "1551398400", parsing.parse_time_text)
    assert _one(spark, "9" * 30, parsing.parse_time_text) is None


def test_streams_read_a_table_of_several_files(spark, small, tmp_path):
    spark.read.parquet(f"{small}/post_lines.parquet").repartition(3).write.parquet(f"{tmp_path}/post_lines.parquet")
    parts = jobs.stream_engagement_update_query(spark, str(tmp_path)).collect()
    assert parts and sorted(parts) == sorted(jobs.stream_engagement_update_query(spark, small).collect())


def test_running_mean_stream_equals_the_batch_result(spark, small):
    streamed = jobs.stream_running_mean_by_key_query(spark, small).collect()
    means = {r.event_type: (r.n, round(r.mean_value, 6)) for r in charts.running_mean_by_key(spark, small).collect()}
    assert {r.event_type: (r.n, round(r.mean_value, 6)) for r in streamed} == means


def test_history_scans_read_only_what_they_use(spark, small):
    posts = history.kept_posts(spark, small).groupBy("ts").agg(F.avg("likes"))
    read = posts._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[1]
    assert "likes:string" in read and "text:string" not in read
    bars = history.kept_bars(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp" in bars
