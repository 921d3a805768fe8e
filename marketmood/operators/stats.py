"""Correlation expressions.

Pearson correlation is computed from the regression aggregates, which skip
rows where either value is null (pairwise-complete) and combine partial
results across partitions.  ``try_divide`` turns a zero variance into null
instead of failing under ANSI mode, and fewer than two pairs also gives null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_count(a: Column, b: Column) -> Column:
    """Rows where both values are non-null."""
    return F.count_if(a.isNotNull() & b.isNotNull())


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation over the rows where both are non-null; null below two pairs or at zero variance."""
    n = F.regr_count(b, a)
    r = F.try_divide(F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a)))
    return F.when(n >= 2, r)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def corr_matrix(df: DataFrame, cols: Sequence[str] | None = None, group_by: Sequence[str] = ()) -> DataFrame:
    """Long-form correlation matrix: one row per ordered pair ``(col_a, col_b)`` with ``n`` and ``corr``.

    All numeric columns are used when ``cols`` is not given.  One aggregation
    pass computes every pair (per ``group_by`` group); the wide result is
    turned into rows with ``inline``.  ``corr(a, b)`` is computed once per
    unordered pair and mirrored, so the matrix is exactly symmetric.  The
    aggregates are written as SQL text, one expression each, which keeps plan
    construction cheap for wide matrices.
    """
    if cols is None:
        numeric = ("int", "bigint", "double", "float", "smallint", "tinyint")
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() in numeric or
                f.dataType.simpleString().startswith("decimal")]
    cols = list(cols)
    x = df.select(*group_by, *[F.col(c).cast("double").alias(c) for c in cols])
    aggs = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            qa, qb = _quoted(a), _quoted(cols[j])
            aggs.append(F.expr(f"count_if({qa} IS NOT NULL AND {qb} IS NOT NULL)").alias(f"n_{i}_{j}"))
            aggs.append(F.expr(
                f"CASE WHEN regr_count({qb}, {qa}) >= 2 THEN "
                f"try_divide(regr_sxy({qb}, {qa}), sqrt(regr_sxx({qb}, {qa}) * regr_syy({qb}, {qa}))) END"
            ).alias(f"r_{i}_{j}"))
    wide = x.groupBy(*group_by).agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            entries.append(f"named_struct('col_a', {_sql_text(a)}, 'col_b', {_sql_text(b)}, "
                           f"'n', n_{lo}_{hi}, 'corr', r_{lo}_{hi})")
    return wide.select(*group_by, F.expr(f"inline(array({', '.join(entries)}))"))
