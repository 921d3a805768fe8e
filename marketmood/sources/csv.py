"""Readers for the raw CSV exports: minute bars and scraped posts.

Both are read with explicit schemas, by column position, so no inference
pass runs and a repeated header line inside the file is just another row for
the cleaning step to drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmood.schemas import BAR_VALUES, RAW_BAR_CSV_COLUMNS, RAW_POST_SCHEMA
from marketmood.session import use_utc

# The bar export: epoch-seconds Timestamp, then seven values, "NaN" for gaps.
_RAW_BAR_CSV_SCHEMA = T.StructType(
    [T.StructField("Timestamp", T.StringType())] +
    [T.StructField(c, T.StringType()) for c in RAW_BAR_CSV_COLUMNS[1:]]
)


def source_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """The comma-separated bar export as ``timestamp`` (bigint) and seven doubles, names in snake_case.

    Values that are not numbers (``NaN`` for gap minutes) stay NaN here;
    ``operators.cleaning.coerce_bars`` turns them into nulls.
    """
    use_utc(spark)
    raw = spark.read.schema(_RAW_BAR_CSV_SCHEMA).options(header="true", mode="PERMISSIVE").csv(path)
    return raw.select(
        F.col("Timestamp").try_cast("bigint").alias("timestamp"),
        *[F.col(src).try_cast("double").alias(dst) for src, dst in zip(RAW_BAR_CSV_COLUMNS[1:], BAR_VALUES)],
    )


def source_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """The scraped post file: ``;``-separated, header, byte-order mark, quoted multi-line text.

    Every field stays text (``id``, ``user``, ..., ``text``) for the typing
    step.  Quoted fields may hold line breaks, semicolons and doubled quotes;
    a CRLF line break inside quoted text comes back as a single LF, as
    Spark's CSV parser normalises line ends within quotes.
    Such a file cannot be split, so each file is read by one task; the rows
    are spread afterwards so the typing runs in parallel.
    """
    use_utc(spark)
    raw = spark.read.schema(RAW_POST_SCHEMA).options(
        header="true", sep=";", quote='"', escape='"', multiLine="true", encoding="UTF-8",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", mode="PERMISSIVE",
    ).csv(path)
    first = RAW_POST_SCHEMA.fieldNames()[0]
    raw = raw.withColumn(first, F.regexp_replace(F.col(first), "^﻿", ""))
    return raw.repartition(spark.sparkContext.defaultParallelism)
