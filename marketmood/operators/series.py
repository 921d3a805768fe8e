"""Time-series operators: exact-time and positional joins, resampling, timelines.

Resampling fills empty buckets from a distributed ``spark.range`` spine
between the first and last bucket, so no array or driver-side list grows with
the length of the history.  Positional pairing numbers each side with the
distributed numbering of ``operators.sequence``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmood.operators.sequence import number_rows
from marketmood.operators.stats import corr_matrix
from marketmood.session import kept_once

WIDTH_SECONDS = {"5 minutes": 300, "30 minutes": 1800, "1 hour": 3600, "1 day": 86400}


def width_seconds(width: str | int) -> int:
    if isinstance(width, int):
        return width
    if width in WIDTH_SECONDS:
        return WIDTH_SECONDS[width]
    n, unit = width.split()
    mult = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(n) * mult


def bucket_index(ts: str, width: str | int):
    """Epoch-aligned bucket number of a timestamp (floor of epoch seconds over the width)."""
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(width_seconds(width))).cast("bigint")


def join_on_timestamp(bars: DataFrame, posts: DataFrame) -> DataFrame:
    """Bars and posts sharing the exact same ``ts``; each pair is a row, so repeats multiply.

    Adaptive execution picks broadcast or sort-merge from the measured sizes
    and splits a skewed second if one holds many posts.
    """
    b = bars.where(F.col("ts").isNotNull()).select("ts", "close", "volume_btc")
    p = posts.where(F.col("ts").isNotNull()).select("ts", "id", "likes", "replies", "retweets")
    return b.join(p, "ts", "inner").select("ts", "close", "volume_btc", "id", "likes", "replies", "retweets")


def join_by_position(left: DataFrame, right: DataFrame, left_order: Sequence, right_order: Sequence,
                     name: str = "pos") -> DataFrame:
    """Pairs the n-th row of ``left`` with the n-th row of ``right``; the shorter side is padded with nulls."""
    lp = number_rows(left, list(left_order), name)
    rp = number_rows(right, list(right_order), name)
    return lp.join(rp, name, "full")


def resample_mean(df: DataFrame, cols: Sequence[str], width: str | int = "1 hour", fill_gaps: bool = True,
                  time_col: str = "ts") -> DataFrame:
    """Mean of each column per epoch-aligned bucket, ``bucket_start`` first.

    With ``fill_gaps`` every bucket from the first to the last non-empty one
    appears, empty ones with null means.
    """
    w = width_seconds(width)
    src = df.where(F.col(time_col).isNotNull()).withColumn("_b", bucket_index(time_col, w))
    means = src.groupBy("_b").agg(*[F.avg(c).alias(c) for c in cols])
    if fill_gaps:
        means = kept_once(means)  # a row per bucket gives the bounds and the result
        bounds = means.agg(F.min("_b").alias("lo"), F.max("_b").alias("hi")).collect()[0]
        if bounds["lo"] is None:
            return means.select(F.timestamp_seconds(F.col("_b") * w).alias("bucket_start"), *cols).limit(0)
        spine = df.sparkSession.range(bounds["lo"], bounds["hi"] + 1).withColumnRenamed("id", "_b")
        means = spine.join(means, "_b", "left")
    return means.select(F.timestamp_seconds(F.col("_b") * F.lit(w)).alias("bucket_start"), *cols)


def corr_by_timeframe(datasets: dict[str, tuple[DataFrame, Sequence[str]]],
                      widths: Sequence[str] = ("5 minutes", "1 hour", "1 day")) -> DataFrame:
    """Correlation matrices of bucket means, per dataset and timeframe, in one long table.

    Each row of a dataset is expanded once per timeframe and all timeframes
    are averaged in a single aggregation; empty buckets would hold null
    means and so never count as pairs, hence no gap filling is needed.
    """
    out = None
    for name, (df, cols) in datasets.items():
        src = df.where(F.col("ts").isNotNull())
        tagged = F.explode(F.array(*[
            F.struct(F.lit(w).alias("timeframe"), bucket_index("ts", w).alias("bucket")) for w in widths
        ]))
        means = src.select(tagged.alias("_t"), *cols) \
            .groupBy(F.col("_t.timeframe").alias("timeframe"), F.col("_t.bucket").alias("bucket")) \
            .agg(*[F.avg(c).alias(c) for c in cols])
        m = corr_matrix(means, list(cols), group_by=["timeframe"]).withColumn("dataset", F.lit(name))
        out = m if out is None else out.unionByName(m)
    return out.select("timeframe", "dataset", "col_a", "col_b", "n", "corr")


def merge_timeline(posts: DataFrame, bars: DataFrame, width: int = 3600) -> DataFrame:
    """Posts and bars in one event-time sequence cut into numbered slices.

    ``t0`` is the least ``ts`` over both; ``slice = ceil((ts - t0) / width)``
    so rows at ``t0`` are slice 0.  ``seq`` numbers all rows by slice, bars
    before posts, then ``ts`` and ``id``.
    """
    p = posts.where(F.col("ts").isNotNull()).select(F.lit("post").alias("kind"), "ts", F.col("id").cast("bigint").alias("id"))
    b = bars.where(F.col("ts").isNotNull()).select(F.lit("bar").alias("kind"), "ts", F.unix_seconds("ts").alias("id"))
    both = b.unionByName(p)
    t0 = both.agg(F.min(F.unix_seconds("ts")).alias("t0")).collect()[0]["t0"]
    if t0 is None:
        t0 = 0
    sliced = both.withColumn(
        "slice", F.ceil((F.unix_seconds("ts") - F.lit(t0)) / F.lit(float(width))).cast("bigint")
    ).withColumn("_k", F.when(F.col("kind") == "bar", 0).otherwise(1))
    numbered = number_rows(sliced, ["slice", "_k", "ts", "id"], "seq")
    return numbered.select("seq", "slice", "kind", "ts", "id")


def ingest_progress(records: DataFrame, width: int = 3600) -> DataFrame:
    """Per slice of ``merge_timeline``: bars and posts, their running totals, and the share of the period covered.

    ``records`` has ``kind`` (``bar`` or ``post``) and ``ts``.  They are read once, into a row per
    second; that small table gives the period's bounds and the slices.  The running sums are windows
    over one row per slice.
    """
    second = F.unix_seconds("ts").alias("second")
    seconds = kept_once(records.where("ts is not null").groupBy(second).agg(
        F.count_if(F.col("kind") == "bar").alias("bars"), F.count_if(F.col("kind") == "post").alias("posts")))
    first, last = seconds.agg(F.min("second"), F.max("second")).first()
    span = (last or 0) - (first or 0)
    slices = seconds.groupBy(F.ceil((F.col("second") - F.lit(first or 0)) / F.lit(float(width))).alias("slice")) \
        .agg(F.sum("bars").alias("bars"), F.sum("posts").alias("posts"))
    so_far = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = F.least(F.col("slice") * F.lit(width), F.lit(span)).cast("double")
    return slices.select(
        "slice", "bars", "posts", F.sum("bars").over(so_far).alias("bars_total"), F.sum("posts").over(so_far).alias("posts_total"),
        F.try_divide(F.lit(100.0) * covered, F.lit(float(span))).alias("pct"))
