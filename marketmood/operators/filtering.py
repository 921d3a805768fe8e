"""Filtering on expensive computed columns without computing them twice.

Catalyst pushes a deterministic filter below the projection that defines its
columns and inlines their expressions.  For a cheap comparison on a stored
column that is what we want (it reaches the scan).  For a condition on a
parsed value (a JSON document, a time text) it means the parse runs once in
the filter and again in the projection.  ``keep_where`` expresses the filter
as a generator instead: each row becomes an array of zero or one rows, which
``explode`` flattens.  Generators are not pushed through, so every expression
is evaluated once per row, after any repartitioning above the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, cond: Column, cols: Sequence[Column | str] | None = None) -> DataFrame:
    """Rows of ``df`` where ``cond`` is true, projected to ``cols`` (all columns by default)."""
    cols = list(cols) if cols is not None else [F.col(c) for c in df.columns]
    # A projection of its own: there Spark evaluates what several columns have in common once, in explode it doesn't.
    typed = df.select(F.coalesce(cond, F.lit(False)).alias("_keep"), *cols)
    row = F.struct(*typed.columns[1:])
    return typed.select(F.explode(F.when(F.col("_keep"), F.array(row))).alias("_kept")).select("_kept.*")
