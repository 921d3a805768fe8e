"""Column expressions that type raw text: numbers, times and nulls.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work the same on batch and streaming frames.  ANSI mode is
assumed to be on: every cast is a ``try_cast`` and bad input becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written as optional sign and ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Digits only, as epoch seconds are written.
DIGITS_TEXT = r"^[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# yyyy-MM-dd HH:mm:ss, T allowed for the space, then Z, +HH, -HH, +HH:MM or -HH:MM.
TIME_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}(:[0-9]{2})?)?\z"
# Greatest epoch second that is still a valid timestamp (9999-12-31 23:59:59).
MAX_EPOCH_SECONDS = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text_to_long(c: Column | str) -> Column:
    """An optional sign and digits as a bigint; anything else, or out of range, is null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def decimal_text_to_long(c: Column | str) -> Column:
    """Decimal text (fraction and exponent allowed) truncated toward zero to bigint.

    ``12.0`` gives 12, ``2.7`` gives 2 and ``1.0716e+18`` is exact; text that is
    not a number, or falls outside the bigint range, gives null.  The decimal
    path keeps 19-digit ids exact, which a double cannot.
    """
    c = _col(c)
    whole = F.regexp_extract(c, r"^[+-]?[0-9]*", 0)  # cut off as text: a cast would round long fractions
    without_exponent = F.when(whole.rlike("[0-9]"), whole.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    return F.when(c.rlike(r"^[0-9]{1,18}\z"), c.try_cast("bigint")) \
        .when(c.rlike("[eE]") & c.rlike(DECIMAL_TEXT), c.try_cast("decimal(38,18)").try_cast("bigint")) \
        .when(c.rlike(DECIMAL_TEXT), without_exponent)


def decimal_text_to_double(c: Column | str) -> Column:
    """Number text as a double with NaN and infinities made null."""
    return nan_to_null(_col(c).try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """NaN (and infinities) become SQL null, so averages skip them like missing values."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def decimal_text_to_timestamp(c: Column | str) -> Column:
    """Decimal epoch-seconds text (``1551398400.0`` included) as a UTC timestamp, else null."""
    c = _col(c)
    secs = c.try_cast("decimal(38,6)")
    return F.when(
        c.rlike(DECIMAL_TEXT) & secs.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(secs)
    )


def epoch_seconds_to_timestamp(c: Column | str) -> Column:
    """Integer epoch seconds (a bigint) as a UTC timestamp; out-of-range values give null."""
    c = _col(c)
    return F.when(c.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(c))


def integer_text_to_timestamp(c: Column | str) -> Column:
    """Integer epoch-seconds text as a UTC timestamp, else null."""
    return epoch_seconds_to_timestamp(integer_text_to_long(c))


def parse_time_text(c: Column | str) -> Column:
    """Post time text in any accepted form as a UTC timestamp, else null.

    Accepted: digits only (epoch seconds), or ``yyyy-MM-dd HH:mm:ss`` with ``T``
    allowed for the space and an optional ``Z``, ``+HH``, ``-HH``, ``+HH:MM`` or
    ``-HH:MM``.  No zone means UTC.  Impossible dates such as February 30 give
    null because the strict parser rejects them.
    """
    c = _col(c)
    date = F.regexp_extract(c, TIME_TEXT, 1)
    clock = F.regexp_extract(c, TIME_TEXT, 2)
    zone = F.regexp_extract(c, TIME_TEXT, 3)
    offset = (
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00"))
        .when(F.length(zone) == 3, F.concat(zone, F.lit(":00")))
        .otherwise(zone)
    )
    text = F.concat(date, F.lit(" "), clock, offset)
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    epoch = epoch_seconds_to_timestamp(c.try_cast("bigint"))
    return F.when(c.rlike(DIGITS_TEXT), epoch).when(c.rlike(TIME_TEXT), parsed)


def format_utc(c: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text without zone (the session zone is UTC)."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def epoch_seconds(c: Column | str) -> Column:
    """A timestamp as whole epoch seconds (bigint)."""
    return F.unix_seconds(_col(c))


def text_nan_to_null(c: Column | str) -> Column:
    """The exact text ``nan`` (how pandas wrote a missing url) becomes null; other text is kept."""
    c = _col(c)
    return F.when(c.isNull() | (c != "nan"), c)
