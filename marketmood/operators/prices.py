"""The price known at a moment, and the change after it.

Bars are gathered per hour: each hour gets its bars in time order and the last bar before it.
A moment then needs only its own hour's row, so posts meet prices in an equal-key join, which
adaptive execution splits where one hour holds very many posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmood.session import kept_once

_HOUR = 3600


def hourly_prices(bars: DataFrame, delay: int = 60) -> DataFrame:
    """Per ``hour`` (epoch hours) its ``bars`` in time order, as structs of known, ts and price.

    A bar's close is known ``delay`` seconds after its ``ts``.  Repeated bars count once; of different
    ones with the same time, the highest close comes last and counts.  Hours without bars have no row.
    """
    known = F.unix_seconds("ts") + delay
    bar = F.struct(known.alias("known"), "ts", F.col("close").alias("price"))
    return bars.where("ts is not null").groupBy(F.floor(known / _HOUR).alias("hour")) \
        .agg(F.array_sort(F.collect_set(bar)).alias("bars"))


def _price_at(moment: Column, hour: str) -> Column:
    known = F.filter(F.col(f"{hour}.bars"), lambda bar: bar["known"] <= moment)
    return F.coalesce(F.try_element_at(known, F.lit(-1)), F.col(f"{hour}.earlier"))


def price_after(posts: DataFrame, bars: DataFrame, after: int = 24 * _HOUR) -> DataFrame:
    """Adds to every post the last price known at its ``ts`` and ``after`` seconds later (whole hours).

    New columns: ``price_time`` and ``price``; ``later_price``, null if that moment is after the last
    bar became known; ``change`` between the two, null if either is missing or ``price`` is 0.
    """
    hourly = kept_once(hourly_prices(bars))
    first, last, end = hourly.agg(F.min("hour"), F.max("hour"), F.max(F.element_at("bars", -1)["known"])).first()
    if first is None:
        nothing = {"price_time": "timestamp", "price": "double", "later_price": "double", "change": "double"}
        return posts.withColumns({name: F.lit(None).cast(kind) for name, kind in nothing.items()})
    shift = after // _HOUR
    # Every hour up to the one after the last bar's; later posts find the last price there, too.
    hours = posts.sparkSession.range(first - shift, last + 2).withColumnRenamed("id", "hour").join(hourly, "hour", "left")
    carried = F.last(F.try_element_at("bars", F.lit(-1)), ignorenulls=True).over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("hour", F.struct("bars", carried.alias("earlier")).alias("now"))
    later = hours.select((F.col("hour") - shift).alias("hour"), F.col("now").alias("later"))
    second = F.unix_seconds("ts")
    keyed = posts.withColumn("hour", F.least(F.floor(second / _HOUR), F.lit(last + 1)))
    found = keyed.join(hours.join(later, "hour", "left"), "hour", "left") \
        .withColumn("_now", _price_at(second, "now")) \
        .withColumn("later_price", F.when(second + after <= end, _price_at(second + after, "later")["price"]))
    return found.select(
        *[F.col(c) for c in posts.columns], F.col("_now.ts").alias("price_time"), F.col("_now.price").alias("price"), "later_price",
        (F.try_divide("later_price", F.col("_now.price")) - 1).alias("change"))
