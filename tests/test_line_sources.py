"""A folder of text files as a line stream, shown on the console, and a sorted preview."""

from __future__ import annotations

from compare import diff
from marketmood.operators import cleaning, records, windows
from marketmood.sinks.topics import sink_console
from marketmood.sources.topics import source_line_stream
from marketmood.streaming import jobs
from marketmood.streaming.logs import last_row_per_key, run_available

LINES = [f"{i};user{i};{1551398400 + 100 * i};{i % 7};some text; more" for i in range(50)] + ["", "7;short", "x;y;z"]


def test_delimited_windows_of_a_folder_of_text_files(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    for part in range(2):
        (tmp_path / "lines" / f"{part}.txt").write_text("\n".join(LINES[part::2]))
    drain = {"availableNow": True}
    stream = lambda: source_line_stream(spark, path=f"{tmp_path}/lines")
    shown = sink_console(stream(), f"{tmp_path}/console", trigger=drain)
    run_available([jobs.line_windows_update(stream(), f"{tmp_path}/log", f"{tmp_path}/ck", trigger=drain), shown])
    columns = ["window_start", "window_end", "total_likes", "total_tweets"]
    got = last_row_per_key(spark.read.parquet(f"{tmp_path}/log"), ["window_start"]).select(*columns)
    posts = records.parse_post_lines(spark.createDataFrame([(line,) for line in LINES], "value string"))
    want = windows.tumbling_engagement(posts).select(*columns)
    assert diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) == ({}, {})
    assert sum(p["numInputRows"] for p in shown.recentProgress) == len(LINES)
    assert [r.id for r in cleaning.sort_by_time(posts.where("ts is not null"), limit=3).collect()] == [0, 1, 2]
