"""Sentiment labels, and scoring of post text by a caller's own function.

The lexicon method is in ``marketmood.functions.sentiment``.  ``custom_sentiment`` runs a caller's
own scoring function, for example a third-party model, through an Arrow-batched
pandas UDF; it is the only Python evaluation in the library's post path.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmood.functions.sentiment import sentiment_label


def add_label(df: DataFrame) -> DataFrame:
    """Adds ``label`` from ``sentiment_polarity``."""
    return df.withColumn("label", sentiment_label(F.col("sentiment_polarity")))


def custom_sentiment(
    df: DataFrame,
    scorer: Callable[[str | None], object],
    return_type: T.DataType | str = T.DoubleType(),
    text_col: str = "text",
    name: str = "sentiment",
) -> DataFrame:
    """Adds ``name`` computed by ``scorer`` on each text, moved in Arrow batches.

    When ``return_type`` is a struct, ``scorer`` returns a dict or tuple per
    text and the struct's fields become top-level columns.
    """
    rtype = T._parse_datatype_string(return_type) if isinstance(return_type, str) else return_type

    if isinstance(rtype, T.StructType):
        names = [f.name for f in rtype.fields]

        @F.pandas_udf(rtype)
        def run_struct(texts: pd.Series) -> pd.DataFrame:
            out = [scorer(t) for t in texts]
            rows = [
                (list(r.get(n) for n in names) if isinstance(r, dict) else list(r)) if r is not None
                else [None] * len(names)
                for r in out
            ]
            return pd.DataFrame(rows, columns=names)

        tmp = f"_{name}"
        return df.withColumn(tmp, run_struct(F.col(text_col))).select(
            "*", *[F.col(tmp)[n].alias(n) for n in names]
        ).drop(tmp)

    @F.pandas_udf(rtype)
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([scorer(t) for t in texts])

    return df.withColumn(name, run(F.col(text_col)))
