"""Live tables over several topics: the hourly chart, and totals per author.

Both keep small mergeable rows in buckets (see ``streaming.tables``), so a record counts however
late it comes, and a replayed batch or a message written twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketmood.functions.sentiment import add_sentiment_scores
from marketmood.operators import charts, records
from marketmood.schemas import POST_TOPIC
from marketmood.streaming.jobs import SCORED_POST_SCHEMA
from marketmood.streaming.logs import in_pieces
from marketmood.streaming.tables import read_kept, table_keeper

CHART_COLUMNS = ["window_start", "open", "high", "low", "close", "bars", "posts", "sentiment"]
_CHART_SCHEMA = ("window_start timestamp, open double, high double, low double, close double, bars long, posts long, "
                 "sentiment double")
_BAR_FIELDS = ["open", "high", "low", "close", "volume_btc", "volume_currency"]
_BAR_RECORD = ["broker_ts", "partition", "offset", *_BAR_FIELDS]
_AUTHOR_SCHEMA = "author string, posts long, total_likes long, polarity double, scored long"


# -- hourly chart -----------------------------------------------------------------

def _hour() -> Column:
    return F.date_trunc("hour", "ts").alias("window_start")


def chart_rows(messages: DataFrame, lexicon: DataFrame, days_per_bucket: int = 30) -> DataFrame:
    """What topic records add to the chart: a row per bar, and a row per post with its score.

    A bar's row has its ``ts``; posts have none, so that they add up to one row per hour.
    """
    broker = messages.withColumnRenamed("timestamp", "broker_ts")
    bars = records.parse_bar_envelopes(broker, keep=("broker_ts",)).drop("created_at", "schema_version") \
        .unionByName(records.parse_flat_bars(broker, keep=("broker_ts",)))
    posts = add_sentiment_scores(records.parse_post_envelopes(messages, POST_TOPIC).select("ts", "text"), lexicon)
    polarity = F.col("sentiment_polarity")
    both = bars.select(_hour(), "ts", F.struct(*_BAR_RECORD).alias("bar")).unionByName(posts.select(
        _hour(), F.lit(1).cast("long").alias("posts"), polarity.isNotNull().cast("long").alias("scored"),
        polarity.alias("polarity")), allowMissingColumns=True)
    bucket = F.floor(F.unix_date(F.to_date("window_start")) / F.lit(days_per_bucket)).alias("bucket")
    return both.where("window_start is not null").select(bucket, "*")


def merge_chart_rows(rows: DataFrame) -> DataFrame:
    """One row per bar, its newest record, and one per hour with its posts' sums."""
    return rows.groupBy("bucket", "window_start", "ts").agg(
        F.max("bar").alias("bar"), *[F.sum(c).alias(c) for c in ("posts", "scored", "polarity")])


def hourly_chart(rows: DataFrame) -> DataFrame:
    """The chart's hours from merged rows."""
    bars = rows.where("ts is not null").select("ts", "bar.*")
    prices = charts.price_development(bars, "1 hour").select("window_start", "open", "high", "low", "close", "bars")
    posts = rows.where("ts is null").select("bucket", "window_start", "posts", F.try_divide("polarity", "scored").alias("sentiment"))
    hours = rows.select("bucket", "window_start").distinct()
    none = F.lit(0).cast("long")
    return hours.join(prices, "window_start", "left").join(posts.drop("bucket"), "window_start", "left") \
        .withColumns({"bars": F.coalesce("bars", none), "posts": F.coalesce("posts", none)}).select("bucket", *CHART_COLUMNS)


def hourly_chart_stream(posts: DataFrame, bars: DataFrame, lexicon: DataFrame, base: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keeps the hourly price and sentiment chart current as records of both topics arrive.

    One query reads both topics, so the chart has one writer.  A batch revises the months that its
    records fall into, at most 43,200 minute bars each.
    """
    keeper = table_keeper(posts.sparkSession, base, lambda batch: chart_rows(in_pieces(batch), lexicon), merge_chart_rows,
                          hourly_chart)
    query = posts.unionByName(bars).writeStream.option("checkpointLocation", checkpoint)
    return query.trigger(**(trigger or {"processingTime": "10 seconds"})).foreachBatch(keeper).start()


def read_hourly_chart(spark: SparkSession, base: str) -> DataFrame:
    return read_kept(spark, base, "summaries", _CHART_SCHEMA)


# -- totals per author -------------------------------------------------------------

def author_totals_stream(scored: DataFrame, base: str, checkpoint: str, trigger: dict | None = None,
                         offsets_per_bucket: int = 1_000_000) -> StreamingQuery:
    """Keeps posts, likes and mean polarity per author from the sentiment topic alone.

    The topic may repeat messages, as its writer sends a batch again after a failure.  Each message's
    ``key`` names the record that it was scored from, by which it counts once.  Records lie in
    buckets by ranges of source offsets: new ones leave old buckets alone, each of which keeps its
    own totals per author.
    """
    def prepare(batch: DataFrame) -> DataFrame:
        source = F.split("key", ":")
        rows = batch.select(source[0].cast("long").alias("partition"), source[1].cast("long").alias("offset"),
                            F.from_json("value", SCORED_POST_SCHEMA).alias("v"))
        bucket = F.shiftleft("partition", 40) + F.floor(F.col("offset") / F.lit(offsets_per_bucket))
        post = F.struct(F.col("v.user").alias("author"), F.col("v.likes").alias("likes"),
                        F.col("v.sentiment_polarity").alias("polarity"))
        return rows.select(bucket.alias("bucket"), "partition", "offset", post.alias("post"))

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("bucket", "partition", "offset").agg(F.max("post").alias("post"))

    def totals(rows: DataFrame) -> DataFrame:
        return rows.select("bucket", "post.*").groupBy("bucket", "author").agg(
            F.count(F.lit(1)).alias("posts"), F.sum("likes").alias("total_likes"), F.sum("polarity").alias("polarity"),
            F.count("polarity").alias("scored"))

    keeper = table_keeper(scored.sparkSession, base, prepare, merge, totals)
    return scored.writeStream.option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or {"processingTime": "10 seconds"})).foreachBatch(keeper).start()


def read_author_totals(spark: SparkSession, base: str) -> DataFrame:
    """``author``, ``posts``, ``total_likes`` and mean ``sentiment`` of all messages so far."""
    return read_kept(spark, base, "summaries", _AUTHOR_SCHEMA).groupBy("author").agg(
        F.sum("posts").alias("posts"), F.sum("total_likes").alias("total_likes"),
        F.try_divide(F.sum("polarity"), F.sum("scored")).alias("sentiment"))
