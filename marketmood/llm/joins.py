"""Join helpers for keys that a large share of all rows may hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmood.session import work_dir

FILTER_BUCKETS = 1 << 20


def computed_once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """``df.select(*columns)``, each evaluated once per row.

    The optimizer copies a plain projection into later filters and behind
    explodes, where a hash of a long text would run again for every piece of it.
    It does not look into a generator.
    """
    return df.select(F.explode(F.array(F.struct(*columns))).alias("_row")).select("_row.*")


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read back: lineage ends there, in compressed columns."""
    path = work_dir(df.sparkSession, "kept")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def keep_possible(df: DataFrame, key: Column, keys: DataFrame, buckets: int = FILTER_BUCKETS) -> DataFrame:
    """Rows of ``df`` whose 64-bit ``key`` may be among the values of the only column of ``keys``.

    Only the bucket numbers of ``keys`` are broadcast, so at most ``buckets``
    integers travel, however many keys there are.  Rows that merely share a
    bucket pass as well: an exact join has to follow.
    """
    value = F.col(keys.columns[0])
    filled = keys.select(F.pmod(value, F.lit(buckets)).alias("_bucket")).distinct()
    return df.withColumn("_bucket", F.pmod(key, F.lit(buckets))) \
        .join(F.broadcast(filled), "_bucket", "left_semi").drop("_bucket")


def salted_join(many: DataFrame, few: DataFrame, on: Sequence[str], spread_by: Column, salts: int = 16) -> DataFrame:
    """Inner join that deals the rows of each key of ``many`` over ``salts`` tasks.

    ``few`` is repeated once per salt.  ``spread_by`` must differ between the
    rows of a hot key (a document id, say).
    """
    left = many.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(salts)))
    right = few.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return left.join(right, [*on, "_salt"]).drop("_salt")
