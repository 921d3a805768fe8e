"""File outputs: cleaned CSV history, multi-format results and their readers.

CSV is written RFC 4180 style (quotes doubled, fields with line breaks
quoted, no whitespace trimming) with a header and zoneless UTC times, so
multi-line post text survives a read back.  Reading uses ``multiLine``, which
makes each file one task; the writers therefore produce many part files and
the readers repartition after the scan when needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmood.schemas import BAR_SCHEMA, BAR_VALUES, POST_SCHEMA, RAW_POST_COLUMNS

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIME_FORMAT,
    "lineSep": "\n",
}
# Nulls are written as unquoted empty fields and empty strings as "".  The
# reader maps unquoted empty fields to a NUL marker, which it then reads as
# null, so empty text stays empty instead of turning into null.
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIME_FORMAT,
    "mode": "PERMISSIVE",
}

# Header names of the cleaned files, as the loader reads them (by position).
CLEAN_POST_HEADER = RAW_POST_COLUMNS
CLEAN_BAR_HEADER = ["timestamp"] + BAR_VALUES


def write_clean_csv(df: DataFrame, path: str, kind: str, order: Sequence[str] | None = None) -> None:
    """Writes typed posts or bars as a time-ordered comma CSV with a header and no index.

    The global order comes from a range-partitioned sort, so the part files
    are in ``ts`` order and each is sorted.
    """
    if kind == "post":
        out = df.select(*[F.col(c) for c in POST_SCHEMA.fieldNames()]).toDF(*CLEAN_POST_HEADER)
        order = list(order or ["timestamp", "id"])
    elif kind == "bar":
        out = df.select(*[F.col(c) for c in BAR_SCHEMA.fieldNames()]).toDF(*CLEAN_BAR_HEADER)
        order = list(order or ["timestamp"])
    else:
        raise ValueError(f"unknown kind {kind!r}")
    out.orderBy(*order).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_clean_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Reads a cleaned CSV back with the canonical typed schema (by column position)."""
    schema = POST_SCHEMA if kind == "post" else BAR_SCHEMA
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def read_clean_csv_text(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Reads a cleaned CSV as text columns by position, tolerating a leading byte-order mark.

    The columns get the raw names (``id``, ``user``, ... or ``timestamp``,
    ``open``, ...), ready for ``coerce_posts`` or the bar coercion.
    """
    names = CLEAN_POST_HEADER if kind == "post" else CLEAN_BAR_HEADER
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    first = names[0]
    return df.withColumn(first, F.regexp_replace(F.col(first), "^﻿", ""))


def sink_multi_format(df: DataFrame, base: str, formats: Sequence[str] = ("json", "csv", "parquet")) -> dict[str, str]:
    """Overwrites one result in several formats below ``base``; returns format -> path.

    The result is persisted first so the formats do not recompute it.
    """
    paths = {}
    cached = df.persist()
    try:
        for fmt in formats:
            path = f"{base.rstrip('/')}/{fmt}"
            writer = cached.write.mode("overwrite")
            if fmt == "csv":
                writer = writer.options(**CSV_WRITE_OPTIONS)
            writer.format(fmt).save(path)
            paths[fmt] = path
    finally:
        cached.unpersist()
    return paths


def export_history(spark: SparkSession, archive: str, start: str, end: str, path: str | None = None) -> DataFrame:
    """Rows of a date-partitioned archive with ``start <= ts < end``; only dates in the period are read.

    The ``date`` filter prunes partition folders before any file is opened;
    the ``ts`` filter then trims the edge days.  With ``path`` the extract is
    also written there as Parquet.
    """
    s, e = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    df = spark.read.parquet(archive)
    day_lo = F.to_date(s)
    day_hi = F.to_date(e - F.expr("INTERVAL 1 MICROSECOND"))
    out = df.where((F.col("date") >= day_lo) & (F.col("date") <= day_hi)) \
        .where((F.col("ts") >= s) & (F.col("ts") < e)).drop("date")
    if path:
        out.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    return out
