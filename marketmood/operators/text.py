"""Word counts over plain text lines.

Lines are split on every single space, keeping case, punctuation and the
empty pieces that repeated, leading or trailing spaces produce.  The count is
a declarative aggregate, so frequent words are combined map-side before the
shuffle and a very common word never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per distinct piece: ``word`` and its ``count``; counts sum to the number of pieces."""
    pieces = lines.select(F.explode(F.split(F.col(col), " ", -1)).alias("word"))
    return pieces.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words with the greatest count, ties by word in code point order, ranked from 1."""
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    # The window runs over the k rows left after the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count")
