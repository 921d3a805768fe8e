"""The history, series, text and window jobs stated as DuckDB SQL.

Each constant is a complete query over the input tables registered as views
under their own names (``post_history``, ``bar_history``, ``post_lines``,
``book_lines``, ``events``...).  They are written independently of the Spark
plans, with plain SQL, and the test suite compares the two.  Times are UTC
``TIMESTAMP`` values.
"""

from __future__ import annotations

# -- shared parts ----------------------------------------------------------

# Decimal number text: optional sign, digits with optional fraction, optional exponent.
_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
# Accepted time text: yyyy-MM-dd HH:mm:ss (T allowed) with optional Z, +HH, -HH, +HH:MM, -HH:MM.
_TIME = r"'([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}(:[0-9]{2})?)?'"


def _num(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, {_NUMBER}) "
            f"THEN TRY_CAST(trunc(TRY_CAST({col} AS DECIMAL(38,18))) AS BIGINT) END")


def _time(col: str) -> str:
    zone = f"regexp_extract({col}, {_TIME}, 3)"
    norm_zone = (f"CASE WHEN {zone} IN ('', 'Z') THEN '+00:00' "
                 f"WHEN length({zone}) = 3 THEN {zone} || ':00' ELSE {zone} END")
    text = f"regexp_extract({col}, {_TIME}, 1) || ' ' || regexp_extract({col}, {_TIME}, 2) || {norm_zone}"
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]+') AND length({col}) <= 12 "
            f"THEN CAST(to_timestamp(CAST({col} AS BIGINT)) AS TIMESTAMP) "
            f"WHEN regexp_full_match({col}, {_TIME}) "
            f"THEN CAST(try_strptime({text}, '%Y-%m-%d %H:%M:%S%z') AS TIMESTAMP) END")


_STUDY = "ts >= TIMESTAMP '2016-01-01 00:00:00' AND ts < TIMESTAMP '2019-03-29 00:00:00'"

TYPED_POSTS = f"""typed_posts AS (
  SELECT {_num('id')} AS id, "user" AS author, fullname,
         CASE WHEN url = 'nan' THEN NULL ELSE url END AS url,
         {_time('"timestamp"')} AS ts,
         {_num('replies')} AS replies, {_num('likes')} AS likes, {_num('retweets')} AS retweets, text,
         coalesce(id = 'id' AND "user" = 'user', false) AS is_header
  FROM post_history)"""

# Finite values only: NaN and infinities become NULL.
_NAN = "CASE WHEN isfinite({c}) THEN {c} END AS {c}"
_BAR_VALUES = ["open", "high", "low", "close", "volume_btc", "volume_currency", "weighted_price"]

TYPED_BARS = "typed_bars AS (\n  SELECT CAST(to_timestamp(\"timestamp\") AS TIMESTAMP) AS ts, " + ", ".join(
    _NAN.format(c=c) for c in _BAR_VALUES) + "\n  FROM bar_history)"

_BAR_COLS = "ts, " + ", ".join(_BAR_VALUES)
_POST_COLS = "id, author, fullname, url, ts, replies, likes, retweets, text"
_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in ["ts"] + _BAR_VALUES)

KEPT_POSTS = f"kept_posts AS (SELECT {_POST_COLS} FROM typed_posts WHERE NOT is_header AND {_STUDY})"
KEPT_BARS = f"kept_bars AS (SELECT {_BAR_COLS} FROM typed_bars WHERE NOT ({_ANY_NULL}) AND {_STUDY})"
CLEAN = f"WITH {TYPED_POSTS},\n{TYPED_BARS},\n{KEPT_POSTS},\n{KEPT_BARS}\n"

# -- history ----------------------------------------------------------------

COERCE_POSTS = f"WITH {TYPED_POSTS}\nSELECT {_POST_COLS} FROM typed_posts"
COERCE_BARS = f"WITH {TYPED_BARS}\nSELECT {_BAR_COLS} FROM typed_bars"
NORMALIZE_POST_TIMES = (
    f"SELECT \"timestamp\" AS raw, {_time('\"timestamp\"')} AS ts, "
    f"strftime({_time('\"timestamp\"')}, '%Y-%m-%d %H:%M:%S') AS ts_text FROM post_history"
)
SKIP_HEADER_ROWS = "SELECT * FROM post_history WHERE NOT coalesce(id = 'id' AND \"user\" = 'user', false)"
SKIP_GAP_BARS = f"WITH {TYPED_BARS}\nSELECT {_BAR_COLS} FROM typed_bars WHERE open IS NOT NULL"
DROP_BAD_TIMESTAMPS = (
    f"SELECT *, {_time('\"timestamp\"')} AS ts FROM post_history "
    f"WHERE {_time('\"timestamp\"')} IS NOT NULL AND NOT coalesce(id = 'id' AND \"user\" = 'user', false)"
)
FILTER_STUDY_PERIOD = f"WITH {TYPED_POSTS}\nSELECT {_POST_COLS} FROM typed_posts WHERE {_STUDY}"
INCOMPLETE_BARS = f"WITH {TYPED_BARS}\nSELECT {_BAR_COLS} FROM typed_bars WHERE {_ANY_NULL}"
DROP_INCOMPLETE_BARS = f"WITH {TYPED_BARS}\nSELECT {_BAR_COLS} FROM typed_bars WHERE NOT ({_ANY_NULL})"
INCOMPLETE_SHARE = f"""WITH {TYPED_BARS},
c AS (SELECT count(*) AS total_rows, count(*) FILTER (WHERE {_ANY_NULL}) AS incomplete_rows FROM typed_bars)
SELECT total_rows, incomplete_rows, total_rows - incomplete_rows AS complete_rows,
       CASE WHEN total_rows > 0 THEN 100.0 * incomplete_rows / total_rows END AS incomplete_pct,
       CASE WHEN total_rows > 0 THEN 100.0 * (total_rows - incomplete_rows) / total_rows END AS complete_pct
FROM c"""
TIME_EXTENT = f"""WITH {TYPED_POSTS},
{TYPED_BARS},
d AS (SELECT 'posts' AS dataset, ts FROM typed_posts UNION ALL SELECT 'bars', ts FROM typed_bars)
SELECT dataset, 'raw' AS stage, min(ts) AS first_ts, max(ts) AS last_ts, count(ts) AS rows FROM d GROUP BY dataset
UNION ALL
SELECT dataset, 'study', min(ts) FILTER (WHERE {_STUDY}), max(ts) FILTER (WHERE {_STUDY}),
       count(ts) FILTER (WHERE {_STUDY}) FROM d GROUP BY dataset"""
_HALF = "CAST(year(ts) AS VARCHAR) || '-' || CASE WHEN month(ts) <= 6 THEN '1' ELSE '3' END"
POSTS_BY_HALF_YEAR = (
    f"WITH {TYPED_POSTS}\nSELECT {_HALF} AS half_year, count(*) AS n FROM typed_posts "
    f"WHERE ts IS NOT NULL GROUP BY 1"
)
CUMULATIVE_POSTS_BY_HALF_YEAR = (
    f"WITH {TYPED_POSTS},\nh AS (SELECT {_HALF} AS half_year, count(*) AS n FROM typed_posts "
    f"WHERE ts IS NOT NULL GROUP BY 1)\n"
    f"SELECT half_year, n, sum(n) OVER (ORDER BY half_year ROWS UNBOUNDED PRECEDING) AS cumulative FROM h"
)
CLEAN_POST_HISTORY = CLEAN + f"SELECT {_POST_COLS} FROM kept_posts"
CLEAN_BAR_HISTORY = CLEAN + f"SELECT {_BAR_COLS} FROM kept_bars"

# -- series -----------------------------------------------------------------

JOIN_ON_TIMESTAMP = CLEAN + """SELECT b.ts, b.close, b.volume_btc, p.id, p.likes, p.replies, p.retweets
FROM kept_bars b JOIN kept_posts p ON b.ts = p.ts"""

JOIN_BY_POSITION = CLEAN + """, lp AS (
  SELECT row_number() OVER (ORDER BY ts NULLS FIRST, id NULLS FIRST, likes NULLS FIRST,
                                     replies NULLS FIRST, retweets NULLS FIRST) AS pos,
         ts AS post_ts, id AS post_id, likes FROM kept_posts),
rb AS (SELECT row_number() OVER (ORDER BY ts, close) AS pos, ts AS bar_ts, close FROM kept_bars)
SELECT coalesce(lp.pos, rb.pos) AS pos, post_ts, post_id, likes, bar_ts, close
FROM lp FULL OUTER JOIN rb ON lp.pos = rb.pos"""


def _resample(source: str, cols: list[str]) -> str:
    means = ", ".join(f"avg({c}) AS {c}" for c in cols)
    outs = ", ".join(f"m.{c}" for c in cols)
    return CLEAN + f""", m AS (
  SELECT CAST(floor(epoch(ts) / 3600) AS BIGINT) AS b, {means} FROM {source} GROUP BY 1),
spine AS (SELECT range AS b FROM range((SELECT min(b) FROM m), (SELECT max(b) FROM m) + 1))
SELECT CAST(to_timestamp(spine.b * 3600) AS TIMESTAMP) AS bucket_start, {outs}
FROM spine LEFT JOIN m ON spine.b = m.b"""


RESAMPLE_BAR_MEANS = _resample("kept_bars", _BAR_VALUES)
RESAMPLE_POST_MEANS = _resample("kept_posts", ["likes", "replies", "retweets"])


def _corr_rows(source: str, cols: list[str], group: str = "") -> str:
    """Long correlation matrix of ``cols`` over ``source`` (optionally per ``group`` column)."""
    parts = []
    gsel = f"{group}, " if group else ""
    gby = f" GROUP BY {group}" if group else ""
    for a in cols:
        for b in cols:
            parts.append(
                f"SELECT {gsel}'{a}' AS col_a, '{b}' AS col_b, "
                f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
                f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
                f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS corr "
                f"FROM {source}{gby}"
            )
    return "\nUNION ALL\n".join(parts)


BAR_CORR_MATRIX = (
    f"WITH {TYPED_BARS},\nx AS (SELECT CAST(epoch(ts) AS DOUBLE) AS \"timestamp\", "
    + ", ".join(_BAR_VALUES) + " FROM typed_bars)\n"
    + _corr_rows("x", ['"timestamp"'] + _BAR_VALUES).replace("'\"timestamp\"'", "'timestamp'")
)

CORR_ACROSS_DATASETS = JOIN_BY_POSITION.replace(
    "SELECT coalesce(lp.pos, rb.pos) AS pos, post_ts, post_id, likes, bar_ts, close\nFROM lp FULL OUTER JOIN rb ON lp.pos = rb.pos",
    "x AS (SELECT CAST(epoch(post_ts) AS DOUBLE) AS post_ts, CAST(likes AS DOUBLE) AS likes, "
    "CAST(epoch(bar_ts) AS DOUBLE) AS bar_ts, close FROM lp FULL OUTER JOIN rb ON lp.pos = rb.pos)\n"
    + _corr_rows("x", ["post_ts", "likes", "bar_ts", "close"]),
).replace("rb AS (SELECT row_number() OVER (ORDER BY ts, close) AS pos, ts AS bar_ts, close FROM kept_bars)\n",
          "rb AS (SELECT row_number() OVER (ORDER BY ts, close) AS pos, ts AS bar_ts, close FROM kept_bars),\n")


def _timeframe_means(source: str, cols: list[str], name: str) -> str:
    means = ", ".join(f"avg({c}) AS {c}" for c in cols)
    return (f"{name} AS (SELECT tf.timeframe, CAST(floor(epoch(ts) / tf.w) AS BIGINT) AS bucket, {means} "
            f"FROM {source}, (VALUES ('5 minutes', 300), ('1 hour', 3600), ('1 day', 86400)) tf(timeframe, w) "
            f"GROUP BY 1, 2)")


_JOINED = ("joined AS (SELECT b.ts, p.likes, p.replies, p.retweets, b.close, b.volume_btc "
           "FROM kept_bars b JOIN kept_posts p ON b.ts = p.ts)")
_PC = ["likes", "replies", "retweets"]
_JC = ["likes", "replies", "retweets", "close", "volume_btc"]
CORR_BY_TIMEFRAME = (
    CLEAN + ", " + _JOINED + ",\n"
    + _timeframe_means("kept_posts", _PC, "mp") + ",\n"
    + _timeframe_means("kept_bars", _BAR_VALUES, "mb") + ",\n"
    + _timeframe_means("joined", _JC, "mj") + "\n"
    + "SELECT timeframe, 'posts' AS dataset, col_a, col_b, n, corr FROM (" + _corr_rows("mp", _PC, "timeframe") + ")\n"
    + "UNION ALL SELECT timeframe, 'bars', col_a, col_b, n, corr FROM (" + _corr_rows("mb", _BAR_VALUES, "timeframe") + ")\n"
    + "UNION ALL SELECT timeframe, 'joined', col_a, col_b, n, corr FROM (" + _corr_rows("mj", _JC, "timeframe") + ")"
)

_TIMELINE = CLEAN + """, u AS (
  SELECT 'bar' AS kind, 0 AS k, ts, CAST(epoch(ts) AS BIGINT) AS id FROM kept_bars
  UNION ALL SELECT 'post', 1, ts, id FROM kept_posts),
t AS (SELECT *, CAST(ceil((epoch(ts) - (SELECT min(epoch(ts)) FROM u)) / 3600.0) AS BIGINT) AS slice FROM u)
"""
MERGE_TIMELINE = _TIMELINE + (
    "SELECT row_number() OVER (ORDER BY slice, k, ts, id NULLS FIRST) AS seq, slice, kind, ts, id FROM t"
)
INGEST_PROGRESS = _TIMELINE + """, s AS (
  SELECT slice, count(*) FILTER (WHERE kind = 'bar') AS bars, count(*) FILTER (WHERE kind = 'post') AS posts
  FROM t GROUP BY slice),
span AS (SELECT max(epoch(ts)) - min(epoch(ts)) AS span FROM u)
SELECT slice, bars, posts,
       sum(bars) OVER (ORDER BY slice ROWS UNBOUNDED PRECEDING) AS bars_total,
       sum(posts) OVER (ORDER BY slice ROWS UNBOUNDED PRECEDING) AS posts_total,
       CASE WHEN span <> 0 THEN 100.0 * least(slice * 3600, span) / span END AS pct
FROM s, span"""

# -- compact lines and windows ---------------------------------------------------

PARSED_LINES = r"""parts AS (SELECT regexp_split_to_array(value, ';') AS a FROM post_lines),
lines AS (
  SELECT CASE WHEN regexp_full_match(a[1], '[+-]?[0-9]+') THEN TRY_CAST(a[1] AS BIGINT) END AS id,
         a[2] AS author,
         CASE WHEN regexp_full_match(a[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(make_timestamp(CAST(round(TRY_CAST(a[3] AS DECIMAL(38,6)) * 1000000) AS BIGINT)) AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_full_match(a[4], '[+-]?[0-9]+') THEN TRY_CAST(a[4] AS BIGINT) END AS likes,
         CASE WHEN len(a) >= 5 THEN array_to_string(a[5:], ';') END AS text
  FROM parts)"""

PARSE_POST_LINES = f"WITH {PARSED_LINES}\nSELECT id, author, ts, likes, text FROM lines"


def _tumbling(width: int, extra_key: str = "", count: str = "count(*) AS total_tweets") -> str:
    key = f", {extra_key}" if extra_key else ""
    return (f"SELECT CAST(to_timestamp(floor(epoch(ts) / {width}) * {width}) AS TIMESTAMP) AS window_start, "
            f"CAST(to_timestamp(floor(epoch(ts) / {width}) * {width} + {width}) AS TIMESTAMP) AS window_end{key}, "
            f"sum(likes) AS total_likes, {count} FROM lines WHERE ts IS NOT NULL GROUP BY 1, 2{key}")


TUMBLING_ENGAGEMENT = f"WITH {PARSED_LINES}\n" + _tumbling(300)
ENGAGEMENT_BY_LIKE_COUNT = f"WITH {PARSED_LINES}\n" + _tumbling(300, "likes", "count(id) AS tweet_count")
SLIDING_ENGAGEMENT = f"""WITH {PARSED_LINES},
w AS (SELECT l.*, CAST(to_timestamp((floor(epoch(ts) / 300) - k) * 300) AS TIMESTAMP) AS window_start
      FROM lines l, range(0, 6) r(k) WHERE ts IS NOT NULL)
SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end,
       sum(likes) AS total_likes_30min, count(id) AS total_tweets_30min
FROM w WHERE ts < window_start + INTERVAL 30 MINUTE GROUP BY 1, 2"""
_UNION = (
    "SELECT '5 minutes' AS bucket, * FROM (" + _tumbling(300) + ")\n"
    "UNION ALL SELECT '30 minutes', * FROM (" + _tumbling(1800) + ")\n"
    "UNION ALL SELECT '1 hour', * FROM (" + _tumbling(3600) + ")"
)
UNION_RESOLUTIONS = f"WITH {PARSED_LINES}\n" + _UNION
NEWEST_WINDOWS = f"WITH {PARSED_LINES}\nSELECT * FROM (" + _tumbling(300) + ") ORDER BY window_start DESC LIMIT 576"
LATEST_WINDOW_PER_RESOLUTION = f"""WITH {PARSED_LINES},
u AS ({_UNION}),
r AS (SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY window_start DESC) AS rn FROM u)
SELECT bucket, window_start, window_end, total_likes, total_tweets FROM r WHERE rn = 1
ORDER BY window_start DESC, bucket LIMIT 2"""

# -- text ---------------------------------------------------------------------

WORD_COUNT = "SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM book_lines) GROUP BY word"
TOP_WORDS = (
    "SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM ("
    + WORD_COUNT + ") ORDER BY count DESC, word LIMIT 10"
)

RUNNING_MEAN_BY_KEY = "SELECT event_type, count(value) AS n, avg(value) AS mean_value FROM events GROUP BY event_type"

# -- post topic ----------------------------------------------------------------------


def _json_int(doc: str, path: str, digit_strings: bool) -> str:
    """A JSON integer at ``path`` (or, with ``digit_strings``, a string of digits) as BIGINT."""
    text = f"json_extract_string({doc}, '{path}')"
    cond = f"json_type({doc}, '{path}') IN ('UBIGINT', 'BIGINT')"
    if digit_strings:
        cond = f"({cond} OR (json_type({doc}, '{path}') = 'VARCHAR' AND regexp_full_match({text}, '[+-]?[0-9]+')))"
    return f"CASE WHEN {cond} THEN TRY_CAST({text} AS BIGINT) END"


# Envelopes whose payload is a string holding a JSON object, with the post's fields typed.
_DECODED_POSTS = f"""decoded AS (
  SELECT partition, "offset", v, p FROM (
    SELECT partition, "offset", v, json_extract_string(v, '$.payload') AS p
    FROM (SELECT partition, "offset", decode(value) AS v FROM post_messages WHERE value IS NOT NULL)
    WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.payload') = 'VARCHAR')
  WHERE json_valid(p) AND json_type(p) = 'OBJECT'),
posts AS (
  SELECT partition, "offset",
         {_json_int('p', '$.id', True)} AS id,
         json_extract_string(p, '$.user') AS author,
         json_extract_string(p, '$.fullname') AS fullname,
         json_extract_string(p, '$.url') AS url,
         CAST(to_timestamp({_json_int('p', '$.timestamp', False)}) AS TIMESTAMP) AS ts,
         {_json_int('p', '$.replies', False)} AS replies,
         {_json_int('p', '$.likes', False)} AS likes,
         {_json_int('p', '$.retweets', False)} AS retweets,
         json_extract_string(p, '$.text') AS text,
         CASE WHEN json_type(v, '$.created_at') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'VARCHAR')
              THEN TRY_CAST(json_extract_string(v, '$.created_at') AS DOUBLE) END AS created_at,
         CASE WHEN json_type(v, '$.schema_version') IS NULL THEN 1
              ELSE TRY_CAST({_json_int('v', '$.schema_version', False)} AS INTEGER) END AS schema_version
  FROM decoded)"""

PARSE_POST_ENVELOPES = f"WITH {_DECODED_POSTS}\nSELECT * FROM posts"

_LATEST = """latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, partition DESC, "offset" DESC) AS rn
    FROM posts WHERE id IS NOT NULL) WHERE rn = 1)"""

LATEST_POST_COUNTERS = (
    f"WITH {_DECODED_POSTS},\n{_LATEST}\n"
    "SELECT id, author, ts, likes, replies, retweets, created_at FROM latest"
)
HOTTEST_POSTS = (
    f"WITH {_DECODED_POSTS},\n{_LATEST},\n"
    "e AS (SELECT *, coalesce(likes, 0) + coalesce(replies, 0) + coalesce(retweets, 0) AS engagement FROM latest)\n"
    "SELECT CAST(row_number() OVER (ORDER BY engagement DESC, id) AS INTEGER) AS rank, id, author, text, likes, "
    "replies, retweets, engagement FROM e ORDER BY engagement DESC, id LIMIT 10"
)
RECENT_POSTS = (
    f"WITH {_DECODED_POSTS},\n"
    + _LATEST.replace("FROM posts WHERE id IS NOT NULL", "FROM posts WHERE id IS NOT NULL AND created_at IS NOT NULL")
    + "\nSELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank, id, author, ts, "
    "created_at, text FROM latest ORDER BY created_at DESC, id DESC LIMIT 10"
)

# Strict-JSON path lookups: strings only where the value is a JSON string.
_STRICT_STR = "CASE WHEN json_type(p, '$.{f}') = 'VARCHAR' THEN json_extract_string(p, '$.{f}') END AS {f}"
EXTRACT_POST_FIELDS = f"""WITH m AS (SELECT partition, "offset", decode(value) AS v FROM post_messages),
e AS (SELECT partition, "offset",
             CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v, '$.payload') = 'VARCHAR'
                  THEN json_extract_string(v, '$.payload') END AS q FROM m),
x AS (SELECT partition, "offset", CASE WHEN q IS NOT NULL AND json_valid(q) AND json_type(q) = 'OBJECT' THEN q END AS p
      FROM e)
SELECT partition, "offset", {_json_int('p', '$.id', True)} AS id, {_STRICT_STR.format(f='user')},
       {_STRICT_STR.format(f='fullname')}, {_STRICT_STR.format(f='url')},
       {_json_int('p', '$.timestamp', True)} AS "timestamp", {_json_int('p', '$.replies', True)} AS replies,
       {_json_int('p', '$.likes', True)} AS likes, {_json_int('p', '$.retweets', True)} AS retweets,
       {_STRICT_STR.format(f='text')}
FROM x"""


# Decoded posts scored with the lexicon: tokens of a-z and apostrophes, terms
# as hits, an intensifier before a hit scaling both values, a negator before
# the hit (or before its intensifier) scaling polarity, clamped, then averaged.
_SCORED_POSTS = _DECODED_POSTS + r""",
lex AS (SELECT map_from_entries(list({'k': word, 'v': {'kind': kind, 'pol': coalesce(polarity, 0.0), 'sub': coalesce(subjectivity, 0.0), 'f': coalesce(factor, if(kind = 'negator', -0.5, 1.0))}})) AS m FROM lexicon_terms WHERE word IS NOT NULL),
withlex AS (SELECT posts.*, (SELECT m FROM lex) AS lm FROM posts),
tok AS (SELECT withlex.*, list_transform(regexp_extract_all(lower(text), '[a-z'']+'), lambda t: lm[t]) AS e FROM withlex),
hits AS (
  SELECT tok.*, list_filter(list_transform(range(1, len(e) + 1), lambda i:
     CASE WHEN e[i].kind = 'term' THEN
       {'p': greatest(-1.0, least(1.0, e[i].pol
              * CASE WHEN i > 1 AND e[i-1].kind = 'intensifier' THEN e[i-1].f ELSE 1.0 END
              * CASE WHEN i > 1 AND e[i-1].kind = 'intensifier'
                     THEN (CASE WHEN i > 2 AND e[i-2].kind = 'negator' THEN e[i-2].f ELSE 1.0 END)
                     ELSE (CASE WHEN i > 1 AND e[i-1].kind = 'negator' THEN e[i-1].f ELSE 1.0 END) END)),
        's': greatest(0.0, least(1.0, e[i].sub
              * CASE WHEN i > 1 AND e[i-1].kind = 'intensifier' THEN e[i-1].f ELSE 1.0 END))}
     END), lambda h: h IS NOT NULL) AS hs
  FROM tok),
scored AS (
  SELECT hits.*,
    CASE WHEN text IS NULL THEN NULL WHEN len(hs) = 0 THEN 0.0
         ELSE list_reduce(list_transform(hs, lambda h: h.p), lambda a, b: a + b) / len(hs) END AS sentiment_polarity,
    CASE WHEN text IS NULL THEN NULL WHEN len(hs) = 0 THEN 0.0
         ELSE list_reduce(list_transform(hs, lambda h: h.s), lambda a, b: a + b) / len(hs) END AS sentiment_subjectivity
  FROM hits)"""

_SCORED_WITH = f"WITH {_SCORED_POSTS}\n"
SCORE_SENTIMENT = _SCORED_WITH + 'SELECT partition, "offset", id, text, sentiment_polarity, sentiment_subjectivity FROM scored'
_LABEL = ("CASE WHEN sentiment_polarity > 0 THEN 'positive' WHEN sentiment_polarity < 0 THEN 'negative' "
          "WHEN sentiment_polarity = 0 THEN 'neutral' END")
LABEL_SENTIMENT = _SCORED_WITH + f'SELECT partition, "offset", sentiment_polarity, {_LABEL} AS label FROM scored'
SENTIMENT_LABEL_SHARE = _SCORED_WITH + f"""SELECT window_start,
       count(*) FILTER (WHERE label = 'positive') AS positive, count(*) FILTER (WHERE label = 'negative') AS negative,
       count(*) FILTER (WHERE label = 'neutral') AS neutral, count(*) FILTER (WHERE label IS NULL) AS unscored
FROM (SELECT date_trunc('hour', ts) AS window_start, {_LABEL} AS label FROM scored WHERE ts IS NOT NULL)
GROUP BY window_start"""
TUMBLING_SENTIMENT = _SCORED_WITH + """SELECT CAST(to_timestamp(floor(epoch(ts) / 300) * 300) AS TIMESTAMP) AS window_start,
       CAST(to_timestamp(floor(epoch(ts) / 300) * 300 + 300) AS TIMESTAMP) AS window_end,
       sum(likes) AS total_likes, count(*) AS total_tweets, avg(sentiment_polarity) AS sentiment
FROM scored WHERE ts IS NOT NULL GROUP BY 1, 2"""

DECODE_KEY_VALUE = 'SELECT topic, partition, "offset", decode("key") AS "key", decode(value) AS value FROM post_messages'

# Job name -> its DuckDB statement.
DUCKDB_SQL = {
    "coerce_posts": COERCE_POSTS,
    "coerce_bars": COERCE_BARS,
    "normalize_post_times": NORMALIZE_POST_TIMES,
    "skip_header_rows": SKIP_HEADER_ROWS,
    "skip_gap_bars": SKIP_GAP_BARS,
    "drop_bad_timestamps": DROP_BAD_TIMESTAMPS,
    "filter_study_period": FILTER_STUDY_PERIOD,
    "incomplete_bars": INCOMPLETE_BARS,
    "drop_incomplete_bars": DROP_INCOMPLETE_BARS,
    "incomplete_share": INCOMPLETE_SHARE,
    "time_extent": TIME_EXTENT,
    "posts_by_half_year": POSTS_BY_HALF_YEAR,
    "cumulative_posts_by_half_year": CUMULATIVE_POSTS_BY_HALF_YEAR,
    "clean_post_history": CLEAN_POST_HISTORY,
    "clean_bar_history": CLEAN_BAR_HISTORY,
    "join_on_timestamp": JOIN_ON_TIMESTAMP,
    "join_by_position": JOIN_BY_POSITION,
    "resample_bar_means": RESAMPLE_BAR_MEANS,
    "resample_post_means": RESAMPLE_POST_MEANS,
    "bar_corr_matrix": BAR_CORR_MATRIX,
    "corr_across_datasets": CORR_ACROSS_DATASETS,
    "corr_by_timeframe": CORR_BY_TIMEFRAME,
    "merge_timeline": MERGE_TIMELINE,
    "ingest_progress": INGEST_PROGRESS,
    "parse_post_lines": PARSE_POST_LINES,
    "tumbling_engagement": TUMBLING_ENGAGEMENT,
    "engagement_by_like_count": ENGAGEMENT_BY_LIKE_COUNT,
    "sliding_engagement": SLIDING_ENGAGEMENT,
    "union_resolutions": UNION_RESOLUTIONS,
    "newest_windows": NEWEST_WINDOWS,
    "latest_window_per_resolution": LATEST_WINDOW_PER_RESOLUTION,
    "word_count": WORD_COUNT,
    "word_count_formats": WORD_COUNT,
    "decode_key_value": DECODE_KEY_VALUE,
    "score_sentiment": SCORE_SENTIMENT,
    "label_sentiment": LABEL_SENTIMENT,
    "sentiment_label_share": SENTIMENT_LABEL_SHARE,
    "tumbling_sentiment": TUMBLING_SENTIMENT,
    # Streams read as one micro-batch drop nothing and end in the batch result.
    "window_metrics_stream": TUMBLING_SENTIMENT,
    "stream_engagement_update": TUMBLING_ENGAGEMENT,
    "delimited_window_stream": TUMBLING_ENGAGEMENT,
    "stream_union_resolutions": UNION_RESOLUTIONS,
    "top_words": TOP_WORDS,
    "running_mean_by_key": RUNNING_MEAN_BY_KEY,
    "parse_post_envelopes": PARSE_POST_ENVELOPES,
    "latest_post_counters": LATEST_POST_COUNTERS,
    "hottest_posts": HOTTEST_POSTS,
    "recent_posts": RECENT_POSTS,
    "extract_post_fields": EXTRACT_POST_FIELDS,
}
