"""Structured Streaming jobs: enrichment, windowed metrics, live dashboard tables, archives.

Library functions build and start queries on any streaming input (a Kafka
subscription or a file topic); the ``*_query`` helpers at the end replay the
stored tables as streams until they are drained and return what the sinks
hold, read back as a DataFrame.  Every query has its own checkpoint, so a
restarted query resumes from its stored offsets and window state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketmood.functions.sentiment import add_sentiment_scores
from marketmood.operators import charts, records, windows
from marketmood.schemas import BAR_AGGREGATE_TOPIC, POST_AGGREGATE_TOPIC, SENTIMENT_TOPIC
from marketmood.session import work_dir
from marketmood.sources.tables import read_table, stream_folder, stream_table
from marketmood.storage import names_in
from marketmood.streaming.logs import (
    in_pieces,
    last_row_per_key,
    read_log,
    run_available,
    update_log_writer,
    write_batch,
)
from marketmood.streaming.tables import BucketedTable, read_kept, table_keeper

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
DELAY = "4 hours"

# Columns of a scored post as published to the sentiment topic.
SCORED_POST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("fullname", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("replies", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("retweets", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("sentiment_polarity", T.DoubleType()),
    T.StructField("sentiment_subjectivity", T.DoubleType()),
])
_SCORED_TOPIC_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
])


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append", name: str | None = None):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {"processingTime": "10 seconds"}))


# -- enrichment -------------------------------------------------------------

def scored_post_values(posts: DataFrame) -> DataFrame:
    """Scored posts as published: the post fields, ``timestamp`` in epoch seconds, the two scores."""
    return posts.select(
        "partition", "offset",
        "id", F.col("author").alias("user"), "fullname", "url",
        F.unix_seconds("ts").alias("timestamp"), "replies", "likes", "retweets", "text",
        "sentiment_polarity", "sentiment_subjectivity",
    )


def enrich_post_stream(
    messages: DataFrame, lexicon: DataFrame, topic_path: str, rejects_path: str, checkpoint: str,
    trigger: dict | None = None, servers: str | None = None,
) -> StreamingQuery:
    """The deployed job: post envelopes in, scored posts out as JSON, rejects quarantined.

    Each micro-batch is cut into pieces of about equal size, however large its files are, then
    decoded once and persisted; posts are scored
    and written to the sentiment topic (keyed by their source partition and
    offset, by which readers tell repeated messages), undecodable records to the rejects folder.  Both are written
    once per batch id, so a retried batch adds nothing.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = records.posts_and_rejects(in_pieces(batch)).persist()
        try:
            posts = decoded.where("reason is null").drop("topic", "reason", "value")
            values = scored_post_values(add_sentiment_scores(posts, lexicon))
            out = values.select(
                "partition", "offset",
                F.concat_ws(":", "partition", "offset").alias("key"),
                F.to_json(F.struct(*[c for c in values.columns if c not in ("partition", "offset")])).alias("value"),
                F.lit(SENTIMENT_TOPIC).alias("topic"),
            )
            if servers:
                out.select("key", "value").write.format("kafka") \
                    .option("kafka.bootstrap.servers", servers).option("topic", SENTIMENT_TOPIC).save()
            else:
                write_batch(out, topic_path, batch_id)
            rejects = decoded.where("reason is not null").select("topic", "partition", "offset", "reason", "value")
            write_batch(rejects, rejects_path, batch_id)
        finally:
            decoded.unpersist()

    return _start(messages, checkpoint, trigger).foreachBatch(process).start()


def read_scored_topic(spark: SparkSession, path: str, tagged: bool = False) -> DataFrame:
    """Scored posts read back from a sentiment file topic (optionally with partition and offset)."""
    log = read_log(spark, path, _SCORED_TOPIC_SCHEMA)
    cols = [F.col("v")[f.name].alias(f.name) for f in SCORED_POST_SCHEMA.fields]
    tags = ["partition", "offset"] if tagged else []
    return log.select(*tags, F.from_json("value", SCORED_POST_SCHEMA).alias("v")).select(*tags, *cols)


# -- windowed metrics ---------------------------------------------------------

def scored_post_stream(spark: SparkSession, topic_path: str) -> DataFrame:
    """Posts already scored by the enrichment job, as a stream over its file topic.

    The topic may still be empty when the stream starts.
    """
    value = F.from_json("value", SCORED_POST_SCHEMA)
    return stream_folder(spark, f"{topic_path}/*", _SCORED_TOPIC_SCHEMA).select(value.alias("v")).select("v.*") \
        .withColumn("ts", F.timestamp_seconds("timestamp"))


def post_window_stream(scored: DataFrame, width: str = "5 minutes", delay: str = DELAY) -> DataFrame:
    return windows.tumbling_sentiment(scored, width, delay=delay)


def price_window_stream(bars: DataFrame, width: str = "5 minutes", delay: str = DELAY) -> DataFrame:
    return windows.tumbling_price(bars, width, delay=delay)


def sentiment_price_join_stream(scored: DataFrame, bars: DataFrame, width: str = "5 minutes",
                                delay: str = DELAY) -> DataFrame:
    """Closed sentiment windows joined to closed price windows, for an append-mode sink.

    Both sides are watermarked aggregates; the join emits a window once both
    aggregates have finalised it, and the global watermark is the lesser of
    the two inputs'.
    """
    p = windows.windowed_agg(scored, [
        F.count(F.lit(1)).alias("total_tweets"), F.avg("sentiment_polarity").alias("sentiment"),
    ], width=width, delay=delay, keep_window=True)
    b = windows.windowed_agg(bars, [
        F.count(F.lit(1)).alias("total_records"), F.avg("close").alias("average_close"),
        F.avg("weighted_price").alias("average_weighted_price"),
    ], width=width, delay=delay, keep_window=True)
    return p.join(b.drop("window_start", "window_end"), "window", "inner").select(
        "window_start", "window_end", "total_tweets", "sentiment",
        "total_records", "average_close", "average_weighted_price",
    )


def window_metrics(
    post_messages: DataFrame, bar_messages: DataFrame, lexicon: DataFrame, base: str,
    trigger: dict | None = None, width: str = "5 minutes", mode: str = "update",
) -> tuple[StreamingQuery, StreamingQuery, StreamingQuery]:
    """The metrics job: scored posts, price windows and post windows as three concurrent queries.

    The post windows read the scored topic that the first query writes.  Each query has its own
    checkpoint below ``base`` and publishes JSON rows to a topic there: in ``update`` mode the
    windows that changed, in ``complete`` mode all windows, so that a record counts however late
    it comes.  Wait with ``logs.run_available``: a failing query stops the others.
    """
    def start_windows(rows: DataFrame, topic: str, name: str) -> StreamingQuery:
        values = records.encode_json(rows).withColumn("topic", F.lit(topic))
        return _start(values, f"{base}/checkpoints/{name}", trigger, mode) \
            .foreachBatch(update_log_writer(f"{base}/topics/{topic}")).start()

    scored_path = f"{base}/topics/{SENTIMENT_TOPIC}"
    scoring = enrich_post_stream(post_messages, lexicon, scored_path, f"{base}/rejects", f"{base}/checkpoints/sentiment", trigger)
    prices = start_windows(price_window_stream(records.parse_bar_envelopes(bar_messages), width), BAR_AGGREGATE_TOPIC,
                           "price_windows")
    scored = scored_post_stream(post_messages.sparkSession, scored_path)
    return scoring, prices, start_windows(post_window_stream(scored, width), POST_AGGREGATE_TOPIC, "post_windows")


def run_window_metrics(post_messages: DataFrame, bar_messages: DataFrame, lexicon: DataFrame, base: str,
                       width: str = "5 minutes", mode: str = "update") -> None:
    """Runs the metrics job over what its topics hold, and ends; raises the error of a query that fails.

    The post windows may end before the last posts are scored, so the job runs a second time,
    in which only they find anything new.
    """
    for _ in range(2):
        run_available(window_metrics(post_messages, bar_messages, lexicon, base, _DRAIN, width, mode))


def published_windows(spark: SparkSession, base: str) -> DataFrame:
    """Both aggregate topics of a metrics job read back: the last published row of every window.

    Columns: ``topic``, ``window_start``, ``window_end``, ``records``, ``total_likes`` and
    ``sentiment`` (posts only), ``average_close`` (bars only).
    """
    fields = {"window_start": "timestamp", "window_end": "timestamp", "total_tweets": "long", "total_records": "long",
              "total_likes": "long", "sentiment": "double", "average_close": "double"}
    schema = T.StructType([T.StructField(name, T._parse_datatype_string(kind)) for name, kind in fields.items()])
    topics = [read_window_topic(spark, f"{base}/topics/{topic}", schema, ["window_start"]).withColumn("topic", F.lit(topic))
              for topic in (POST_AGGREGATE_TOPIC, BAR_AGGREGATE_TOPIC)]
    return topics[0].unionByName(topics[1]).select(
        "topic", "window_start", "window_end", F.coalesce("total_tweets", "total_records").alias("records"),
        "total_likes", "sentiment", "average_close")


def read_window_topic(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Current window rows of a JSON update-log topic: the last row per key."""
    raw = read_log(spark, path, T.StructType([T.StructField("value", T.StringType())]))
    rows = raw.select("batch", F.from_json("value", schema).alias("v")).select("batch", "v.*")
    return last_row_per_key(rows, keys)


# -- line streams ---------------------------------------------------------------

def line_windows_update(lines: DataFrame, path: str, checkpoint: str, width: str = "5 minutes",
                        delay: str = DELAY, trigger: dict | None = None, as_json: bool = False) -> StreamingQuery:
    """Tumbling engagement of a compact line stream in update mode, logged per batch.

    With ``as_json`` each window row is written as one JSON value, as the
    topic sink publishes it.
    """
    agg = windows.tumbling_engagement(records.parse_post_lines(lines), width, delay=delay)
    if as_json:
        agg = records.encode_json(agg)
    return _start(agg, checkpoint, trigger, "update").foreachBatch(update_log_writer(path)).start()


def union_resolutions_update(lines: DataFrame, path: str, checkpoint: str,
                             delays: Sequence[str] = ("10 minutes", "1 hour", "2 hours"),
                             trigger: dict | None = None) -> StreamingQuery:
    """Five-minute, thirty-minute and one-hour engagement unioned in one update-mode query.

    Each branch asks for its own delay; Spark runs the query on one global
    watermark, the least advanced of them.
    """
    posts = records.parse_post_lines(lines).where(F.col("ts").isNotNull())
    parts = []
    for width, delay in zip(windows.RESOLUTIONS, delays):
        parts.append(windows.tumbling_engagement(posts.withWatermark("ts", delay), width).withColumn("bucket", F.lit(width)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select("bucket", "window_start", "window_end", "total_likes", "total_tweets")
    return _start(out, checkpoint, trigger, "update").foreachBatch(update_log_writer(path)).start()


# -- capped complete-mode windows ---------------------------------------------------

def newest_windows_complete(lines: DataFrame, path: str, checkpoint: str, n: int = 576,
                            width: str = "5 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Engagement windows of a line stream in complete mode, capped to the newest ``n`` per batch.

    Complete mode re-emits the whole result each batch and keeps every
    window in state, so the cap bounds what is written, not what is kept;
    long-running jobs should prefer update mode (``line_windows_update``).
    Each batch's snapshot goes to its own folder; the last one is current.
    """
    agg = windows.newest_windows(windows.tumbling_engagement(records.parse_post_lines(lines), width), n)
    return _start(agg, checkpoint, trigger, "complete").foreachBatch(update_log_writer(path)).start()


def read_latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest batch folder of a snapshot log."""
    return spark.read.parquet(_previous_version(spark, path, 1 << 62)).drop("batch")


# -- running means ----------------------------------------------------------------

def running_mean_update(readings: DataFrame, key: str, value: str, path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Unwindowed running mean per key in update mode: each batch logs the keys it changed.

    The state is one row per key (a count and a sum), so it stays small
    however long the stream runs; the log's last row per key is the current
    mean, equal to the batch result whatever the batch boundaries.
    """
    agg = windows.running_mean_by_key(readings, key, value)
    return _start(agg, checkpoint, trigger, "update").foreachBatch(update_log_writer(path)).start()


def read_running_mean(spark: SparkSession, path: str, key: str) -> DataFrame:
    return last_row_per_key(spark.read.parquet(path), [key]).select(key, "n", "mean_value")


# -- live dashboard tables ------------------------------------------------------

POST_TABLE_COLUMNS = ["id", "author", "ts", "text", "likes", "replies", "retweets", "created_at", "partition", "offset"]
POST_TABLE_SCHEMA = ("id long, author string, ts timestamp, text string, likes long, replies long, retweets long, "
                     "created_at double, partition int, offset long, bucket long")
RANKINGS = {"recent": charts.recent_posts, "hottest": charts.hottest_posts}


def post_table_stream(posts: DataFrame, base: str, checkpoint: str, kind: str | None = None, k: int = 10,
                      trigger: dict | None = None, buckets: int = 64) -> StreamingQuery:
    """Upserts each micro-batch into a post table keyed by id; optionally keeps a top-``k`` table.

    The post table holds each id's newest record (greatest ``created_at``, then partition, then
    offset), so an older record never overwrites a newer one.  Posts lie in ``buckets`` by a hash of
    their id, a number that must stay the same for the table's life; a batch rewrites only those it
    touches (see ``streaming.tables``).

    With ``kind`` (``recent`` or ``hottest``) each bucket keeps its own top ``k`` as well, and the
    dashboard's table is ranked from these after every batch.  A post that left the top ``k``
    re-enters as soon as its counters rise.
    """
    spark, cols = posts.sparkSession, [*POST_TABLE_COLUMNS, "bucket"]
    dashboard = BucketedTable(spark, f"{base}/table")

    def prepare(batch: DataFrame) -> DataFrame:
        return batch.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets))).select(*cols)

    def merge(rows: DataFrame) -> DataFrame:
        return charts.latest_per_post(rows, cols, ["bucket"]).select(*cols)

    def rank(batch_id: int) -> None:
        leaders = read_kept(spark, base, "summaries", POST_TABLE_SCHEMA)
        dashboard.write(RANKINGS[kind](leaders, k).withColumn("bucket", F.lit(0)), batch_id)

    leaders = (lambda rows: charts.leaders_per_bucket(rows, kind, k)) if kind else None
    keeper = table_keeper(spark, base, prepare, merge, leaders, rank if kind else None)
    return _start(posts.select(*POST_TABLE_COLUMNS), checkpoint, trigger).foreachBatch(keeper).start()


def kept_table_stream(posts: DataFrame, base: str, checkpoint: str, kind: str, k: int = 10,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keeps the dashboard's top-``k`` table (``recent`` or ``hottest``) current per micro-batch."""
    return post_table_stream(posts, base, checkpoint, kind, k, trigger)


def read_post_table(spark: SparkSession, base: str) -> DataFrame:
    """The current rows of an upserted post table."""
    return read_kept(spark, base, "rows", POST_TABLE_SCHEMA).drop("bucket")


def read_kept_table(spark: SparkSession, base: str, kind: str) -> DataFrame:
    """The current dashboard table of a ``kind`` (``recent`` or ``hottest``)."""
    columns = {"recent": "rank int, id long, author string, ts timestamp, created_at double, text string",
               "hottest": "rank int, id long, author string, text string, likes long, replies long, retweets long, "
                          "engagement long"}
    return read_kept(spark, base, "table", columns[kind])


def _previous_version(spark: SparkSession, path: str, batch_id: int) -> str | None:
    done = [int(name.removeprefix("batch=")) for name in names_in(spark, path) if name.startswith("batch=")]
    return max((f"{path}/batch={n}" for n in done if n < batch_id), key=lambda p: int(p.rpartition("=")[2]), default=None)


# -- archives -------------------------------------------------------------------

def archive_stream(rows: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                   trigger: dict | None = None, files_per_date: int = 4) -> StreamingQuery:
    """Continuously appends rows to a folder partitioned by ``date`` (the UTC day of ``ts``).

    Rows are grouped by date first, so a batch adds at most ``files_per_date``
    files to a date; raise it when one day's rows are too many for four tasks.

    The file sink commits each batch's files in its metadata log, so a
    restart neither loses nor rewrites committed files.
    """
    dated = rows.withColumn("date", F.to_date("ts"))
    grouped = dated.repartition("date", F.pmod(F.hash("offset"), F.lit(files_per_date)))
    return _start(grouped, checkpoint, trigger).format(fmt).partitionBy("date").option("path", path).start()


# -- query helpers: replay stored tables as streams -------------------------------

_DRAIN = {"availableNow": True}
_REJECT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("reason", T.StringType()), T.StructField("value", T.StringType()),
])


def _enriched(spark: SparkSession, base_dir: str, base: str) -> None:
    """Runs the enrichment stream over the whole post topic, into ``topic`` and ``rejects`` below ``base``."""
    lexicon = read_table(spark, base_dir, "lexicon_terms", spread=False)
    run_available([enrich_post_stream(stream_table(spark, base_dir, "post_messages"), lexicon, f"{base}/topic",
                                      f"{base}/rejects", f"{base}/enrichment", _DRAIN)])


def enrich_post_stream_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored posts published by the enrichment stream over the whole post topic."""
    base = work_dir(spark, "enrich_post_stream")
    _enriched(spark, base_dir, base)
    return read_scored_topic(spark, f"{base}/topic")


def post_rejects_stream_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine of the enrichment stream over the whole post topic: records it can't decode, with a reason."""
    base = work_dir(spark, "post_rejects_stream")
    _enriched(spark, base_dir, base)
    return read_log(spark, f"{base}/rejects", _REJECT_SCHEMA).select(*_REJECT_SCHEMA.fieldNames())


def stream_running_mean_by_key_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The running count and mean of event values per type, kept by an update-mode stream."""
    base = work_dir(spark, "stream_running_mean_by_key")
    q = running_mean_update(stream_table(spark, base_dir, "events"), "event_type", "value", f"{base}/log",
                            f"{base}/checkpoint", _DRAIN)
    run_available([q])
    return read_running_mean(spark, f"{base}/log", "event_type")


def stream_tumbling_sentiment_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed five-minute post windows emitted by an append-mode stream."""
    base = work_dir(spark, "stream_tumbling_sentiment")
    _enriched(spark, base_dir, base)
    scored = scored_post_stream(spark, f"{base}/topic")
    q = _start(post_window_stream(scored), f"{base}/checkpoint", _DRAIN) \
        .format("parquet").option("path", f"{base}/out").start()
    run_available([q])
    return spark.read.parquet(f"{base}/out")


def stream_tumbling_price_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed five-minute price windows emitted by an append-mode stream."""
    base = work_dir(spark, "stream_tumbling_price")
    bars = records.parse_bar_envelopes(stream_table(spark, base_dir, "bar_messages"))
    q = _start(price_window_stream(bars), f"{base}/checkpoint", _DRAIN) \
        .format("parquet").option("path", f"{base}/out").start()
    run_available([q])
    return spark.read.parquet(f"{base}/out")


def stream_sentiment_price_join_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute sentiment and price windows joined as they close, from two streams."""
    base = work_dir(spark, "stream_sentiment_price_join")
    _enriched(spark, base_dir, base)
    scored = scored_post_stream(spark, f"{base}/topic")
    bars = records.parse_bar_envelopes(stream_table(spark, base_dir, "bar_messages"))
    q = _start(sentiment_price_join_stream(scored, bars), f"{base}/checkpoint", _DRAIN) \
        .format("parquet").option("path", f"{base}/out").start()
    run_available([q])
    return spark.read.parquet(f"{base}/out")


_ENGAGEMENT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("total_likes", T.LongType()), T.StructField("total_tweets", T.LongType()),
])


def stream_engagement_update_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute engagement of the line stream in update mode, read as the last row per window."""
    base = work_dir(spark, "stream_engagement_update")
    q = line_windows_update(stream_table(spark, base_dir, "post_lines"), f"{base}/log", f"{base}/checkpoint",
                            trigger=_DRAIN)
    run_available([q])
    return last_row_per_key(read_log(spark, f"{base}/log", _ENGAGEMENT_SCHEMA), ["window_start"]) \
        .select("window_start", "window_end", "total_likes", "total_tweets")


def delimited_window_stream_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact lines to five-minute totals published as JSON rows; the topic's current state."""
    base = work_dir(spark, "delimited_window_stream")
    q = line_windows_update(stream_table(spark, base_dir, "post_lines"), f"{base}/topic", f"{base}/checkpoint",
                            trigger=_DRAIN, as_json=True)
    run_available([q])
    return read_window_topic(spark, f"{base}/topic", _ENGAGEMENT_SCHEMA, ["window_start"]) \
        .select("window_start", "window_end", "total_likes", "total_tweets")


def stream_union_resolutions_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three engagement resolutions in one update-mode stream, read as the last row per key."""
    base = work_dir(spark, "stream_union_resolutions")
    q = union_resolutions_update(stream_table(spark, base_dir, "post_lines"), f"{base}/log",
                                 f"{base}/checkpoint", trigger=_DRAIN)
    run_available([q])
    schema = T.StructType([T.StructField("bucket", T.StringType())] + list(_ENGAGEMENT_SCHEMA.fields))
    return last_row_per_key(read_log(spark, f"{base}/log", schema), ["bucket", "window_start"]) \
        .select("bucket", "window_start", "window_end", "total_likes", "total_tweets")


def _kept_query(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    base = work_dir(spark, f"stream_{kind}_posts")
    posts = records.parse_post_envelopes(stream_table(spark, base_dir, "post_messages"))
    q = kept_table_stream(posts, base, f"{base}/checkpoint", kind, 10, _DRAIN)
    run_available([q])
    return read_kept_table(spark, base, kind)


def latest_post_counters_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The post table upserted from the whole post topic: one current row per id."""
    base = work_dir(spark, "latest_post_counters")
    posts = records.parse_post_envelopes(stream_table(spark, base_dir, "post_messages"))
    run_available([post_table_stream(posts, base, f"{base}/checkpoint", trigger=_DRAIN)])
    return read_post_table(spark, base).select("id", "author", "ts", "likes", "replies", "retweets", "created_at")


def stream_recent_posts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's ten most recently ingested posts, kept current by a stream."""
    return _kept_query(spark, base_dir, "recent")


def stream_hottest_posts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's ten hottest posts, kept current by a stream."""
    return _kept_query(spark, base_dir, "hottest")


def window_metrics_stream_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three-query metrics job; returns the post-window topic's current rows."""
    base = work_dir(spark, "window_metrics_stream")
    run_window_metrics(stream_table(spark, base_dir, "post_messages"), stream_table(spark, base_dir, "bar_messages"),
                       read_table(spark, base_dir, "lexicon_terms", spread=False), base)
    schema = T.StructType(list(_ENGAGEMENT_SCHEMA.fields) + [T.StructField("sentiment", T.DoubleType())])
    return read_window_topic(spark, f"{base}/topics/{POST_AGGREGATE_TOPIC}", schema, ["window_start"]) \
        .select("window_start", "window_end", "total_likes", "total_tweets", "sentiment")


def archive_bars_query(spark: SparkSession, base_dir: str, base: str | None = None) -> DataFrame:
    """Decoded bars archived as Parquet partitioned by date, read back."""
    base = base or work_dir(spark, "archive_bars_parquet")
    bars = records.parse_bar_envelopes(stream_table(spark, base_dir, "bar_messages")) \
        .drop("created_at", "schema_version")
    run_available([archive_stream(bars, f"{base}/archive", f"{base}/checkpoint", "parquet", _DRAIN)])
    return spark.read.parquet(f"{base}/archive")


def archive_posts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded posts archived as Avro partitioned by date, read back."""
    base = work_dir(spark, "archive_posts_avro")
    posts = records.parse_post_envelopes(stream_table(spark, base_dir, "post_messages")).drop("schema_version")
    run_available([archive_stream(posts, f"{base}/archive", f"{base}/checkpoint", AVRO_FORMAT, _DRAIN)])
    return spark.read.format(AVRO_FORMAT).load(f"{base}/archive")


def export_history_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """January 2018 of the bar archive, reading only that month's date folders, written as files."""
    from marketmood.sinks.files import export_history

    base = work_dir(spark, "export_history")
    archive_bars_query(spark, base_dir, base)
    return export_history(spark, f"{base}/archive", "2018-01-01 00:00:00", "2018-02-01 00:00:00",
                          f"{base}/extract")
