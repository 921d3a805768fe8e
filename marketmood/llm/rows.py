"""Runs a Python generator over the rows of each partition, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 256  # long texts: only so many rows are Python objects at a time


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """``function`` gets the rows of a partition as tuples, one after the other, and yields rows of ``schema``."""
    types = to_arrow_schema(StructType.fromDDL(schema))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                piece = batch.slice(start, ROWS_AT_ONCE)
                yield from zip(*[column.to_pylist() for column in piece.columns], strict=True)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = iter(function(rows(batches)))
        while chunk := list(islice(out, 2048)):
            columns = zip(*chunk, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, types, strict=True)], schema=types)

    return df.mapInArrow(run, schema)
