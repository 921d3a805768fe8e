"""Decoding and encoding of topic records.

Producers publish two shapes to the topics:

* an *envelope*: ``{"payload": "<record as a JSON string>", "created_at":
  <epoch seconds>, "schema_version": 1}``;
* a *flat* record: the fields themselves, often as a single-quoted
  dictionary, with capitalised names for bars.

Every decoder below is a projection (plus a filter), so it runs per record on
batch or streaming input without a shuffle.  The outer value is parsed once,
leniently, into a map of field texts; the payload string is parsed once more.
Records that decode as neither shape are reported by ``reject_bad_messages``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmood.functions.json import (
    has_field,
    json_integer,
    json_integer_or_digits,
    json_number,
    json_string,
    json_text,
    lenient_object,
    strict_integer,
    strict_integer_or_digits,
    strict_number,
    strict_object,
    strict_parse,
    strict_string,
    utf8_text,
    variant_kind,
)
from marketmood.operators.filtering import keep_where
from marketmood.functions.parsing import (
    decimal_text_to_double,
    decimal_text_to_timestamp,
    epoch_seconds_to_timestamp,
    integer_text_to_long,
    parse_time_text,
)
from marketmood.schemas import BAR_TOPIC, BAR_VALUES, FLAT_BAR_TOPIC

_TEXT = "_text"
_ENV = "_env"
_BODY = "_body"
_REASON = "_reason"

# Field names of a flat bar as exported, and their snake_case names.
FLAT_BAR_FIELDS = {
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume_(BTC)": "volume_btc",
    "Volume_(Currency)": "volume_currency",
    "Weighted_Price": "weighted_price",
}

# Reasons a record is rejected.
NULL_VALUE = "null_value"
NOT_JSON = "not_json"
NO_PAYLOAD = "no_payload"
BAD_PAYLOAD = "bad_payload"


def decode_key_value(messages: DataFrame) -> DataFrame:
    """Binary key and value as UTF-8 text; absent keys and values stay null."""
    return messages.select(
        "topic", "partition", "offset",
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
    )


def with_envelope(messages: DataFrame) -> DataFrame:
    """Adds the value text, its top-level fields and the payload's fields (internal columns)."""
    text = utf8_text("value")
    df = messages.withColumn(_TEXT, text).withColumn(_ENV, lenient_object(F.col(_TEXT)))
    return df.withColumn(_BODY, lenient_object(json_string(F.col(_ENV)["payload"])))


def _is_envelope() -> Column:
    return F.col(_BODY).isNotNull()


def _created_at(env: Column) -> Column:
    return decimal_text_to_double(json_text(env["created_at"]))


def _schema_version(env: Column) -> Column:
    return F.when(has_field(env, "schema_version"), json_integer(env["schema_version"]).try_cast("int")) \
        .otherwise(F.lit(1))


def _post_columns(obj: Column, ts: Column, counter: Callable[[Column], Column]) -> list[Column]:
    return [
        json_integer_or_digits(obj["id"]).alias("id"),
        json_text(obj["user"]).alias("author"),
        json_text(obj["fullname"]).alias("fullname"),
        json_text(obj["url"]).alias("url"),
        ts.alias("ts"),
        *[counter(obj[c]).alias(c) for c in ("replies", "likes", "retweets")],
        json_text(obj["text"]).alias("text"),
    ]


def _epoch(v: Column) -> Column:
    return epoch_seconds_to_timestamp(json_integer(v))


def parse_post_envelopes(messages: DataFrame, topic: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Post envelopes to typed posts, one row per decoded record.

    Ids are exact to 64 bits (JSON integers or digit strings); ``ts`` comes
    from integer epoch seconds; counters must be JSON integers.  ``created_at``
    and ``schema_version`` (1 when absent) come from the envelope.  ``keep``
    names extra input columns to carry through.
    """
    df = with_envelope(messages if topic is None else messages.where(F.col("topic") == topic))
    return posts_from_envelopes(df, keep)


def posts_from_envelopes(enveloped: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed posts from a frame already carrying ``with_envelope``'s columns."""
    body, env = F.col(_BODY), F.col(_ENV)
    return keep_where(enveloped, _is_envelope(), [
        *keep, "partition", "offset",
        *_post_columns(body, _epoch(body["timestamp"]), json_integer),
        _created_at(env).alias("created_at"),
        _schema_version(env).alias("schema_version"),
    ])


def rejects_from_envelopes(enveloped: DataFrame) -> DataFrame:
    """Rejected records, with reason and text, from a frame carrying ``with_envelope``'s columns."""
    reason = reject_reason()
    return keep_where(enveloped, reason.isNotNull(), [
        "topic", "partition", "offset", reason.alias("reason"), F.col(_TEXT).alias("value")
    ])


def posts_and_rejects(messages: DataFrame) -> DataFrame:
    """Typed posts and rejected records side by side: rejects have a ``reason`` and their text as ``value``, posts neither.

    Flat records are left out.  Rows hold only what either kind needs, not the parsed
    documents, so they are small enough to persist and read several times.
    """
    body, reason = F.col(_BODY), F.col(_REASON)
    return keep_where(with_envelope(messages).withColumn(_REASON, reject_reason()), _is_envelope() | reason.isNotNull(), [
        "topic", "partition", "offset", *_post_columns(body, _epoch(body["timestamp"]), json_integer),
        reason.alias("reason"), F.when(reason.isNotNull(), F.col(_TEXT)).alias("value"),
    ])


def parse_bar_envelopes(messages: DataFrame, topic: str | None = BAR_TOPIC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bar envelopes to typed minute bars; NaN, absent or non-numeric values are null."""
    df = with_envelope(messages if topic is None else messages.where(F.col("topic") == topic))
    body, env = F.col(_BODY), F.col(_ENV)
    return keep_where(df, _is_envelope(), [
        *keep, "partition", "offset",
        _epoch(body["timestamp"]).alias("ts"),
        *[json_number(body[c]).alias(c) for c in BAR_VALUES],
        _created_at(env).alias("created_at"),
        _schema_version(env).alias("schema_version"),
    ])


def _is_flat(env: Column) -> Column:
    return env.isNotNull() & ~has_field(env, "payload") & (
        has_field(env, "id") | has_field(env, "user") | has_field(env, "timestamp") | has_field(env, "Timestamp")
    )


def parse_flat_posts(messages: DataFrame, topic: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One-level post records (often single-quoted) to typed posts.

    A flat post is an object without ``payload`` that has ``id``, ``user`` or
    ``timestamp``.  Its time may be offset text or integer epoch seconds.
    """
    df = with_envelope(messages if topic is None else messages.where(F.col("topic") == topic))
    env = F.col(_ENV)
    is_post = env.isNotNull() & ~has_field(env, "payload") & (
        has_field(env, "id") | has_field(env, "user") | has_field(env, "timestamp")
    )
    return keep_where(df, is_post, [
        *keep, "partition", "offset", *_post_columns(env, parse_time_text(json_text(env["timestamp"])), json_integer_or_digits)
    ])


def parse_flat_bars(messages: DataFrame, topic: str | None = FLAT_BAR_TOPIC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat bars with exported (capitalised) field names to typed bars with snake_case names."""
    df = messages if topic is None else messages.where(F.col("topic") == topic)
    df = df.withColumn(_ENV, lenient_object(utf8_text("value")))
    env = F.col(_ENV)
    return keep_where(df, env.isNotNull(), [
        *keep, "partition", "offset",
        _epoch(env["Timestamp"]).alias("ts"),
        *[json_number(env[src]).alias(dst) for src, dst in FLAT_BAR_FIELDS.items()],
    ])


def reject_reason() -> Column:
    """Why a record decodes as neither an envelope nor a flat record (null when it decodes)."""
    env = F.col(_ENV)
    return (
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(env.isNull(), F.lit(NOT_JSON))
        .when(has_field(env, "payload"), F.when(F.col(_BODY).isNull(), F.lit(BAD_PAYLOAD)))
        .when(~_is_flat(env), F.lit(NO_PAYLOAD))
    )


def topic_fill(messages: DataFrame) -> DataFrame:
    """How each topic partition has filled: records, times, offsets, gaps, redeliveries and record kinds.

    A redelivery repeats a key and value.  Equal records are counted first, by a digest of the
    value, so that no value is shuffled and a record delivered very often is one row.
    """
    reason, env = reject_reason(), F.col(_ENV)
    kind = F.when(reason.isNotNull(), "rejected").when(has_field(env, "payload"), "envelopes").otherwise("flat")
    same = with_envelope(messages).select("topic", "partition", "offset", "timestamp", "key",
                                          F.sha2("value", 256).alias("_digest"), kind.alias("_kind")) \
        .groupBy("topic", "partition", "key", "_digest", "_kind").agg(
            F.count(F.lit(1)).alias("_n"), *[f(c).alias(f"_{name}_{c}") for c in ("timestamp", "offset")
                                             for name, f in (("min", F.min), ("max", F.max))])
    total = F.sum("_n")
    first, last = F.min("_min_offset"), F.max("_max_offset")
    return same.groupBy("topic", "partition").agg(
        total.alias("records"), F.min("_min_timestamp").alias("first_time"), F.max("_max_timestamp").alias("last_time"),
        first.alias("first_offset"), last.alias("last_offset"), (last - first + 1 - total).alias("missing_offsets"),
        (total - F.count(F.lit(1))).alias("redelivered"),
        *[F.sum(F.when(F.col("_kind") == k, F.col("_n")).otherwise(0)).alias(k) for k in ("envelopes", "flat", "rejected")])


def reject_bad_messages(messages: DataFrame) -> DataFrame:
    """Records that are neither envelopes nor flat records, with a reason and their text."""
    return rejects_from_envelopes(with_envelope(messages))


def envelope_fields(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """The envelope's ``payload`` text, ``created_at`` and ``schema_version`` per JSON-object record."""
    df = messages if topic is None else messages.where(F.col("topic") == topic)
    df = df.withColumn(_ENV, lenient_object(utf8_text("value")))
    env = F.col(_ENV)
    return keep_where(df, env.isNotNull(), [
        "partition", "offset",
        json_text(env["payload"]).alias("payload"),
        _created_at(env).alias("created_at"),
        json_integer(env["schema_version"]).try_cast("int").alias("schema_version"),
    ])


def stream_sql_view(messages: DataFrame, name: str, topic: str | None = None) -> DataFrame:
    """Registers the topic's envelope fields as temp view ``name`` and returns ``SELECT *`` from it."""
    envelope_fields(messages, topic).createOrReplaceTempView(name)
    return messages.sparkSession.sql(f"SELECT partition, offset, payload, created_at, schema_version FROM {name}")


def _strict_payload(messages: DataFrame) -> DataFrame:
    v = strict_parse(utf8_text("value"))
    payload = F.when(variant_kind(v, "$.payload") == "STRING", F.try_variant_get(v, "$.payload", "string"))
    p = strict_parse(payload)
    return messages.withColumn("_p", F.when(strict_object(p), p))


def extract_post_fields(messages: DataFrame) -> DataFrame:
    """Nine typed path lookups into the payload under strict JSON, nulls for anything unreadable."""
    p = F.col("_p")
    df = _strict_payload(messages)
    return df.select(
        "partition", "offset",
        strict_integer_or_digits(p, "$.id").alias("id"),
        strict_string(p, "$.user").alias("user"),
        strict_string(p, "$.fullname").alias("fullname"),
        strict_string(p, "$.url").alias("url"),
        strict_integer_or_digits(p, "$.timestamp").alias("timestamp"),
        strict_integer_or_digits(p, "$.replies").alias("replies"),
        strict_integer_or_digits(p, "$.likes").alias("likes"),
        strict_integer_or_digits(p, "$.retweets").alias("retweets"),
        strict_string(p, "$.text").alias("text"),
    )


def extract_bar_fields(messages: DataFrame, topic: str | None = BAR_TOPIC) -> DataFrame:
    """Eight typed path lookups into a bar payload under strict JSON (no NaN), else nulls."""
    df = messages if topic is None else messages.where(F.col("topic") == topic)
    p = F.col("_p")
    df = _strict_payload(df)
    return df.select(
        "partition", "offset",
        strict_integer(p, "$.timestamp").alias("timestamp"),
        *[strict_number(p, f"$.{c}").alias(c) for c in BAR_VALUES],
    )


def parse_post_lines(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Compact ``id;user;epoch;likes;text`` lines to five typed fields.

    The line is split at its first four separators, so the text keeps any
    further ones; missing fields are null and no field is trimmed.
    """
    parts = F.split(F.col("value"), sep.replace("|", "\\|"), 5)
    return lines.select(
        integer_text_to_long(F.get(parts, 0)).alias("id"),
        F.get(parts, 1).alias("author"),
        decimal_text_to_timestamp(F.get(parts, 2)).alias("ts"),
        integer_text_to_long(F.get(parts, 3)).alias("likes"),
        F.get(parts, 4).alias("text"),
    )


def encode_json(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each row as one JSON object in ``value``; null fields are left out."""
    cols = [c for c in df.columns]
    return df.select(*keep, F.to_json(F.struct(*cols)).alias("value"))


def _envelope_value(payload: Column, created_at: Column | float | None, version: int) -> Column:
    created = (
        F.lit(created_at).cast("double") if created_at is not None
        else (F.unix_micros(F.current_timestamp()) / F.lit(1_000_000.0))
    )
    return F.to_json(F.struct(
        payload.alias("payload"),
        created.alias("created_at"),
        F.lit(version).cast("int").alias("schema_version"),
    ))


_WITH_NULLS = {"ignoreNullFields": "false"}


def wrap_post_envelopes(posts: DataFrame, created_at: Column | float | None = None, version: int = 1,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed posts to keyed envelopes: key the id, value the envelope with the post as a JSON string.

    Without ``created_at`` the current time is used, as a live publisher would.
    """
    payload = F.to_json(F.struct(
        F.col("id").alias("id"),
        F.col("author").alias("user"),
        F.col("fullname"),
        F.col("url"),
        F.unix_seconds(F.col("ts")).alias("timestamp"),
        F.col("replies"),
        F.col("likes"),
        F.col("retweets"),
        F.col("text"),
    ), _WITH_NULLS)
    return posts.select(
        *keep,
        F.col("id").cast("string").alias("key"),
        _envelope_value(payload, created_at, version).alias("value"),
    )


def wrap_bar_envelopes(bars: DataFrame, created_at: Column | float | None = None, version: int = 1,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed bars to keyed envelopes: key the bar's epoch second, value the envelope."""
    payload = F.to_json(F.struct(
        F.unix_seconds(F.col("ts")).alias("timestamp"), *[F.col(c) for c in BAR_VALUES]
    ), _WITH_NULLS)
    return bars.select(
        *keep,
        F.unix_seconds(F.col("ts")).cast("string").alias("key"),
        _envelope_value(payload, created_at, version).alias("value"),
    )
