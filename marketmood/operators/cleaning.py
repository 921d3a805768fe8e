"""Cleaning and profiling of the scraped post file and the minute-bar export.

Every function is a projection, filter or single aggregation; none depends on
row order, so the files can be read in parallel splits.  Where a step drops
rows and the count of dropped rows must be reported, the count is attached as
a Spark ``Observation``: it is collected while the result is computed, without
a second pass over the data.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from marketmood.operators.filtering import keep_where
from marketmood.functions.parsing import (
    decimal_text_to_long,
    epoch_seconds_to_timestamp,
    nan_to_null,
    parse_time_text,
    text_nan_to_null,
)
from marketmood.schemas import BAR_VALUES, RAW_POST_COLUMNS, STUDY_END, STUDY_START


def is_header_record(id_col: str = "id", user_col: str = "user") -> Column:
    """A repeated header line: ``id`` is the text ``id`` and ``user`` the text ``user``."""
    return F.coalesce((F.col(id_col) == "id") & (F.col(user_col) == "user"), F.lit(False))


def skip_header_rows(raw: DataFrame) -> DataFrame:
    """Drops header records found anywhere in the file; every other row is kept as it is."""
    return raw.where(~is_header_record())


def coerce_posts(raw: DataFrame) -> DataFrame:
    """Nine text fields to a typed post; a row's values depend on that row only.

    Ids and counters are decimal text truncated toward zero (``12.0`` is 12,
    ``2.7`` is 2, ``x`` is null; 19-digit ids stay exact).  Times in any
    accepted form become UTC timestamps.  ``url`` text ``nan`` becomes null;
    names and text are copied unchanged.
    """
    return raw.select(
        decimal_text_to_long("id").alias("id"),
        F.col("user").alias("author"),
        F.col("fullname"),
        text_nan_to_null("url").alias("url"),
        parse_time_text("timestamp").alias("ts"),
        decimal_text_to_long("replies").alias("replies"),
        decimal_text_to_long("likes").alias("likes"),
        decimal_text_to_long("retweets").alias("retweets"),
        F.col("text"),
    )


def coerce_bars(raw: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Raw bars to ``ts`` (UTC, from epoch seconds) and seven values with NaN made null."""
    return raw.select(
        epoch_seconds_to_timestamp(F.col(time_col).cast("bigint")).alias("ts"),
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in BAR_VALUES],
    )


def skip_gap_bars(bars: DataFrame) -> DataFrame:
    """Drops bars whose ``open`` is missing, as gap minutes are not published."""
    return bars.where(F.col("open").isNotNull())


def parse_time_text_col(col: str = "timestamp") -> Column:
    """The accepted UTC instant of a post's time text column (null when rejected)."""
    return parse_time_text(col)


def normalize_post_times(raw: DataFrame) -> DataFrame:
    """The raw time text, its UTC timestamp and that timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    ts = parse_time_text("timestamp")
    return raw.select(
        F.col("timestamp").alias("raw"), ts.alias("ts"), F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("ts_text")
    )


def drop_bad_timestamps(raw: DataFrame, name: str = "dropped_timestamps") -> tuple[DataFrame, Observation]:
    """Keeps rows whose time text parses, adding ``ts``; headers and bad or null times are dropped.

    Returns the kept rows and an ``Observation`` whose ``dropped`` metric is
    the number of dropped rows once the result has been computed.
    """
    obs = Observation(name)
    typed = raw.select(*RAW_POST_COLUMNS, parse_time_text("timestamp").alias("ts"))
    bad = is_header_record() | F.col("ts").isNull()
    observed = typed.observe(obs, F.count_if(bad).alias("dropped"), F.count(F.lit(1)).alias("rows"))
    return keep_where(observed, ~bad), obs


def filter_date_range(df: DataFrame, start: str = STUDY_START, end: str = STUDY_END, col: str = "ts",
                      computed: bool = False) -> DataFrame:
    """Rows with ``start <= ts < end`` (UTC); null times are dropped.

    On a stored, typed column the bounds are literals the filter carries to
    the scan, pruning files and row groups.  Set ``computed`` when ``ts`` is
    parsed from text in the same plan: the time then leaves a generator, so the
    parse is not repeated in a pushed-down filter (see ``operators.filtering``)
    and the other columns are still pruned from the scan.
    """
    t = F.col(col)
    cond = (t >= F.to_timestamp(F.lit(start))) & (t < F.to_timestamp(F.lit(end)))
    if not computed:
        return df.where(cond)
    inside = F.explode(F.when(F.coalesce(cond, F.lit(False)), F.array(t))).alias(col)
    return df.select(*[c for c in df.columns if c != col], inside).select(*df.columns)


def in_epoch_range(raw: DataFrame, start: str = STUDY_START, end: str = STUDY_END, col: str = "timestamp") -> DataFrame:
    """Rows whose stored epoch second lies in the period; the bounds reach the scan, which skips row groups."""
    bound = lambda text: int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp())
    return raw.where((F.col(col) >= bound(start)) & (F.col(col) < bound(end)))


def any_missing(cols: list[str]) -> Column:
    """True when any of ``cols`` is null (NaN must already be null, see ``coerce_bars``)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def incomplete_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with at least one missing value among ``cols`` (all columns by default)."""
    return df.where(any_missing(cols or df.columns))


def drop_incomplete_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with no missing value among ``cols``; together with ``incomplete_rows`` a partition of the input."""
    return df.where(~any_missing(cols or df.columns))


def observed(obs: Observation, metric: str):
    """An observed metric once the observed result has been computed, or None if Spark has none."""
    try:
        return obs.get.get(metric)
    except Exception:  # the metric is a report beside the result, never the result itself
        return None


def observe_incomplete(df: DataFrame, cols: list[str] | None = None, name: str = "incomplete") -> tuple[DataFrame, Observation]:
    """Attaches a count of incomplete rows (metric ``incomplete``) to ``df``."""
    obs = Observation(name)
    return df.observe(obs, F.count_if(any_missing(cols or df.columns)).alias("incomplete")), obs


def incomplete_share(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row: total, incomplete and complete counts and their percentages of the total."""
    miss = any_missing(cols or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(miss).alias("incomplete_rows"))
    hundred = F.lit(100.0)
    return agg.select(
        "total_rows",
        "incomplete_rows",
        (F.col("total_rows") - F.col("incomplete_rows")).alias("complete_rows"),
        F.try_divide(hundred * F.col("incomplete_rows"), F.col("total_rows")).alias("incomplete_pct"),
        F.try_divide(hundred * (F.col("total_rows") - F.col("incomplete_rows")), F.col("total_rows")).alias("complete_pct"),
    )


def time_extent(df: DataFrame, dataset: str, col: str = "ts", start: str = STUDY_START, end: str = STUDY_END) -> DataFrame:
    """First and last time, and rows counted, before (``raw``) and inside (``study``) the period.

    One aggregation pass gives both stages; null times are not counted.
    """
    t = F.col(col)
    inside = (t >= F.to_timestamp(F.lit(start))) & (t < F.to_timestamp(F.lit(end)))
    study_t = F.when(inside, t)
    agg = df.agg(
        F.min(t).alias("raw_first"), F.max(t).alias("raw_last"), F.count(t).alias("raw_rows"),
        F.min(study_t).alias("study_first"), F.max(study_t).alias("study_last"), F.count(study_t).alias("study_rows"),
    )
    return agg.select(F.inline(F.array(
        F.struct(F.lit(dataset).alias("dataset"), F.lit("raw").alias("stage"),
                 F.col("raw_first").alias("first_ts"), F.col("raw_last").alias("last_ts"),
                 F.col("raw_rows").alias("rows")),
        F.struct(F.lit(dataset).alias("dataset"), F.lit("study").alias("stage"),
                 F.col("study_first").alias("first_ts"), F.col("study_last").alias("last_ts"),
                 F.col("study_rows").alias("rows")),
    )))


def half_year_label(ts: Column) -> Column:
    """``YYYY-1`` for January to June, ``YYYY-3`` for July to December (the starting quarter)."""
    return F.concat(
        F.year(ts).cast("string"), F.lit("-"), F.when(F.month(ts) <= 6, F.lit("1")).otherwise(F.lit("3"))
    )


def count_by_half_year(posts: DataFrame) -> DataFrame:
    """Posts per half-year label, for rows with a time."""
    return posts.where(F.col("ts").isNotNull()).groupBy(half_year_label(F.col("ts")).alias("half_year")) \
        .agg(F.count(F.lit(1)).alias("n"))


def cumulative_by_half_year(counts: DataFrame) -> DataFrame:
    """Running total of ``n`` over half-years in time order (a count, not a fraction).

    The window runs over the per-label totals, a few rows per year, never
    over posts.
    """
    w = Window.orderBy("half_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("cumulative", F.sum("n").over(w))


def sort_by_time(df: DataFrame, tiebreak: tuple[str, ...] = ("id",), limit: int | None = None) -> DataFrame:
    """Ascending event-time order; ``limit`` gives a first-rows preview."""
    out = df.orderBy("ts", *[c for c in tiebreak if c in df.columns])
    return out.limit(limit) if limit else out

