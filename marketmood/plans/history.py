"""Jobs over the historical post file and minute-bar export.

The cleaning jobs write their output files below a fresh folder in the
session's shared work root and return the rows read back from those files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmood.operators import cleaning, series
from marketmood.operators import records as rec
from marketmood.operators.sequence import number_rows
from marketmood.operators.stats import corr_matrix
from marketmood.schemas import BAR_TOPIC, BAR_VALUES, POST_TOPIC
from marketmood.session import work_dir
from marketmood.sinks.files import read_clean_csv, read_clean_csv_text, write_clean_csv
from marketmood.sinks.topics import publish_keyed
from marketmood.sources.tables import read_table
from marketmood.sources.topics import read_topic

log = logging.getLogger(__name__)

PUBLISH_CREATED_AT = 1700000000.25


def raw_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "post_history")


def raw_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bar_history")


def typed_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.coerce_posts(raw_posts(spark, base_dir))


def typed_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.coerce_bars(raw_bars(spark, base_dir))


def kept_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts the cleaning keeps: no header records, accepted times, inside the study period."""
    raw = cleaning.skip_header_rows(raw_posts(spark, base_dir))
    return cleaning.filter_date_range(cleaning.coerce_posts(raw), computed=True)


def kept_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars the cleaning keeps: complete rows inside the study period, repeats included."""
    studied = cleaning.in_epoch_range(read_table(spark, base_dir, "bar_history"))
    return cleaning.drop_incomplete_rows(cleaning.coerce_bars(studied))


# -- typing and filtering -------------------------------------------------

def coerce_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scraped posts typed field by field: exact ids, truncated counters, UTC times."""
    return typed_posts(spark, base_dir)


def coerce_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minute bars with a UTC timestamp and NaN turned into null."""
    return typed_bars(spark, base_dir)


def normalize_post_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post time text as one UTC timestamp and its zoneless text."""
    return cleaning.normalize_post_times(raw_posts(spark, base_dir))


def skip_header_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scraped post file without its repeated header records."""
    return cleaning.skip_header_rows(raw_posts(spark, base_dir))


def skip_gap_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars whose open price is present (gap minutes dropped)."""
    return cleaning.skip_gap_bars(typed_bars(spark, base_dir))


def drop_bad_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scraped posts whose time parses; the number of dropped rows is logged beside the result.

    The count comes from an aggregate over the three columns it needs, so it
    does not read the text.
    """
    raw = raw_posts(spark, base_dir)
    dropped = raw.select("id", "user", "timestamp").agg(
        F.count_if(cleaning.is_header_record() | cleaning.parse_time_text_col().isNull()).alias("n")
    ).first()["n"]
    log.info("drop_bad_timestamps dropped %d rows with a header or an unparseable time", dropped)
    kept, _ = cleaning.drop_bad_timestamps(raw)
    return kept


def filter_study_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed posts inside the study period [2016-01-01, 2019-03-29) UTC."""
    return cleaning.filter_date_range(typed_posts(spark, base_dir), computed=True)


def incomplete_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars with any missing value (NaN counted as missing)."""
    return cleaning.incomplete_rows(typed_bars(spark, base_dir))


def drop_incomplete_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars with no missing value."""
    return cleaning.drop_incomplete_rows(typed_bars(spark, base_dir))


def incomplete_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and percentage of bars with and without a missing value."""
    return cleaning.incomplete_share(typed_bars(spark, base_dir))


def time_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last time of posts and bars, before and after limiting them to the study period."""
    posts = cleaning.time_extent(typed_posts(spark, base_dir), "posts")
    bars = cleaning.time_extent(typed_bars(spark, base_dir), "bars")
    return posts.unionByName(bars)


def posts_by_half_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per half-year, labelled YYYY-1 and YYYY-3."""
    return cleaning.count_by_half_year(typed_posts(spark, base_dir))


def cumulative_posts_by_half_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total of posts over half-years in time order."""
    return cleaning.cumulative_by_half_year(posts_by_half_year(spark, base_dir))


# -- cleaning pipelines ---------------------------------------------------

def clean_post_history(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Raw scraped posts to typed, UTC, study-period posts in a time-ordered comma CSV.

    Steps: drop header records; count and drop rows whose time does not parse;
    keep the study period; write the CSV ordered by ``ts`` then ``id``.
    Returns the rows read back from the written file.
    """
    out = out or work_dir(spark, "clean_post_history")
    kept, dropped = cleaning.drop_bad_timestamps(raw_posts(spark, base_dir))
    typed = cleaning.filter_date_range(cleaning.coerce_posts(kept.drop("ts")), computed=True)
    write_clean_csv(typed, out, "post")
    log.info("clean_post_history dropped %s rows with bad times", cleaning.observed(dropped, "dropped"))
    return read_clean_csv(spark, out, "post")


def clean_bar_history(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Raw minute bars to complete, study-period bars in a time-ordered comma CSV.

    Steps: type the bars; count (report) and drop incomplete rows; keep the
    study period; write the CSV ordered by ``ts``.  Returns the rows read back.
    """
    out = out or work_dir(spark, "clean_bar_history")
    observed, obs = cleaning.observe_incomplete(typed_bars(spark, base_dir))
    kept = cleaning.filter_date_range(cleaning.drop_incomplete_rows(observed))
    write_clean_csv(kept, out, "bar")
    log.info("clean_bar_history dropped %s incomplete rows", cleaning.observed(obs, "incomplete"))
    return read_clean_csv(spark, out, "bar")


def publish_clean_history(spark: SparkSession, base_dir: str, out: str, created_at: float = PUBLISH_CREATED_AT) -> str:
    """The loader: cleans both histories and publishes them as keyed envelopes; returns the topics' folder.

    The cleaned CSVs are written, then read back by column position (a byte-order mark tolerated).
    Bars without an open price are skipped.  Within a key, records are published in event-time order.
    """
    post_csv, bar_csv = f"{out}/clean_posts", f"{out}/clean_bars"
    clean_post_history(spark, base_dir, post_csv)
    clean_bar_history(spark, base_dir, bar_csv)
    posts = cleaning.coerce_posts(read_clean_csv_text(spark, post_csv, "post"))
    bar_text = read_clean_csv_text(spark, bar_csv, "bar")
    bars = cleaning.skip_gap_bars(cleaning.coerce_bars(
        bar_text.withColumn("timestamp", F.unix_seconds(F.to_timestamp("timestamp")))
    ))
    keep = ("ts", "topic")
    records = rec.wrap_bar_envelopes(bars.withColumn("topic", F.lit(BAR_TOPIC)), created_at, keep=keep) \
        .unionByName(rec.wrap_post_envelopes(posts.withColumn("topic", F.lit(POST_TOPIC)), created_at, keep=keep))
    publish_keyed(records, "ts", path=f"{out}/topics")
    return f"{out}/topics"


def publish_history(spark: SparkSession, base_dir: str, out: str | None = None,
                    created_at: float = PUBLISH_CREATED_AT) -> DataFrame:
    """Both cleaned histories as published: keyed envelopes, merged in event-time order.

    ``seq`` numbers all records in event-time order, bars before posts at equal times, then by
    key and value text.
    """
    topics = publish_clean_history(spark, base_dir, out or work_dir(spark, "publish_history"), created_at)
    # The written records carry the event time, so the merged order needs no second look at the CSVs.
    published = spark.read.parquet(topics).select(
        "topic", "timestamp", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.when(F.col("topic") == BAR_TOPIC, F.lit(0)).otherwise(F.lit(1)).alias("_k"))
    return number_rows(published, ["timestamp", "_k", "key", "value"], "seq").select("seq", "topic", "key", "value")


def delivery_faults(published: DataFrame) -> dict[str, int]:
    """How many keys of ``published`` are split over partitions, and how many leave event-time order."""
    keyed = published.where("key is not null")
    split = keyed.groupBy("topic", "key").agg((F.min("partition") != F.max("partition")).alias("split"))
    before = F.lag("ts").over(Window.partitionBy("topic", "key").orderBy("offset"))
    unordered = keyed.select("topic", "key", (F.col("ts") < before).alias("late")).where("late").select("topic", "key").distinct()
    return {"split": split.where("split").count(), "unordered": unordered.count()}


def publish_history_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both topics of the loader read back, each record with its place and the event time inside its value.

    Keys that are split over partitions or out of event-time order are counted in the log.
    """
    path = publish_clean_history(spark, base_dir, work_dir(spark, "publish_history_topics"))
    text = lambda topic: read_topic(spark, topic, path).withColumns(
        {"_key": F.col("key").cast("string"), "_value": F.col("value").cast("string")})
    keep = ("topic", "_key", "_value")
    columns = ["topic", "partition", "offset", F.col("_key").alias("key"), F.col("_value").alias("value"), "ts"]
    found = rec.parse_post_envelopes(text(POST_TOPIC), keep=keep).select(*columns) \
        .unionByName(rec.parse_bar_envelopes(text(BAR_TOPIC), keep=keep).select(*columns))
    log.info("publish_history_topics: keys %s", delivery_faults(found))
    return found


# -- series ---------------------------------------------------------------

def join_on_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned bars and posts that share the exact same second."""
    return series.join_on_timestamp(kept_bars(spark, base_dir), kept_posts(spark, base_dir))


def join_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """The n-th cleaned post (by time) paired with the n-th cleaned bar, the shorter side padded."""
    posts = kept_posts(spark, base_dir).select(
        F.col("ts").alias("post_ts"), F.col("id").alias("post_id"), "likes", "replies", "retweets"
    )
    bars = kept_bars(spark, base_dir).select(F.col("ts").alias("bar_ts"), "close")
    post_order = [F.col(c).asc_nulls_first() for c in ("post_ts", "post_id", "likes", "replies", "retweets")]
    paired = series.join_by_position(posts, bars, post_order, [F.col("bar_ts").asc_nulls_first(), "close"])
    return paired.select("pos", "post_ts", "post_id", "likes", "bar_ts", "close")


def resample_bar_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly means of every bar column, empty hours included as null rows."""
    return series.resample_mean(kept_bars(spark, base_dir), BAR_VALUES, "1 hour")


def resample_post_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean likes, replies and retweets, empty hours included as null rows."""
    return series.resample_mean(kept_posts(spark, base_dir), ["likes", "replies", "retweets"], "1 hour")


def bar_corr_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of bar columns, time as epoch seconds included."""
    bars = typed_bars(spark, base_dir).select(F.unix_seconds("ts").alias("timestamp"), *BAR_VALUES)
    return corr_matrix(bars, ["timestamp"] + BAR_VALUES)


def corr_across_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of post time, likes, bar time and close, posts and bars paired by position."""
    paired = join_by_position(spark, base_dir).select(
        F.unix_seconds("post_ts").alias("post_ts"), "likes", F.unix_seconds("bar_ts").alias("bar_ts"), "close"
    )
    return corr_matrix(paired, ["post_ts", "likes", "bar_ts", "close"])


def corr_by_timeframe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation matrices of posts, bars and their exact-second join at 5 minutes, 1 hour and 1 day."""
    posts = kept_posts(spark, base_dir)
    bars = kept_bars(spark, base_dir)
    joined = series.join_on_timestamp(bars, posts)
    return series.corr_by_timeframe({
        "posts": (posts, ["likes", "replies", "retweets"]),
        "bars": (bars, BAR_VALUES),
        "joined": (joined, ["likes", "replies", "retweets", "close", "volume_btc"]),
    })


def merge_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned posts and bars in one event-time sequence of hourly replay slices."""
    return series.merge_timeline(kept_posts(spark, base_dir), kept_bars(spark, base_dir), 3600)


def ingest_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per replay slice: bars and posts published, running totals and share of the period."""
    posts, bars = kept_posts(spark, base_dir), kept_bars(spark, base_dir)
    p = posts.select(F.lit("post").alias("kind"), "ts")
    b = bars.select(F.lit("bar").alias("kind"), "ts")
    return series.ingest_progress(b.unionByName(p), 3600)


def wrap_post_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned posts as keyed envelopes with a fixed creation time."""
    return rec.wrap_post_envelopes(kept_posts(spark, base_dir), PUBLISH_CREATED_AT)


def wrap_bar_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned bars as keyed envelopes with a fixed creation time."""
    return rec.wrap_bar_envelopes(kept_bars(spark, base_dir), PUBLISH_CREATED_AT)


def pipeline_clean(spark: SparkSession, raw_posts_path: str, raw_bars_path: str, out: str) -> dict[str, DataFrame]:
    """Raw CSV exports to cleaned, study-period, time-ordered comma CSVs below ``out``.

    Posts: header records dropped, times normalised to UTC (unparseable ones
    counted and dropped), study period kept.  Bars: NaN made null, incomplete
    rows counted and dropped, study period kept.  Returns both results read
    back from the written files.
    """
    from marketmood.sources.csv import source_bars_csv, source_posts_csv

    kept, dropped = cleaning.drop_bad_timestamps(source_posts_csv(spark, raw_posts_path))
    posts = cleaning.filter_date_range(cleaning.coerce_posts(kept.drop("ts")), computed=True)
    write_clean_csv(posts, f"{out}/posts", "post")
    log.info("pipeline_clean dropped %s post rows with bad times", cleaning.observed(dropped, "dropped"))
    observed, obs = cleaning.observe_incomplete(cleaning.coerce_bars(source_bars_csv(spark, raw_bars_path)))
    bars = cleaning.filter_date_range(cleaning.drop_incomplete_rows(observed))
    write_clean_csv(bars, f"{out}/bars", "bar")
    log.info("pipeline_clean dropped %s incomplete bars", cleaning.observed(obs, "incomplete"))
    return {"posts": read_clean_csv(spark, f"{out}/posts", "post"), "bars": read_clean_csv(spark, f"{out}/bars", "bar")}
