"""Per-bar expressions: price mean, trend label and the surge predicate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UP = "Up"
DOWN = "Down"

# The original consumer's surge factor: a volume at least this many times its baseline.
SURGE_FACTOR = 5


def ohlc_mean(open_: Column, high: Column, low: Column, close: Column) -> Column:
    """(open + high + low + close) / 4 in double precision, added in that order.

    NULL if any price is NULL; NaN if any is NaN and none is NULL.
    """
    return (open_.cast("double") + high.cast("double") + low.cast("double") + close.cast("double")) / 4


def ohlc_mean_float32(open_: Column, high: Column, low: Column, close: Column) -> Column:
    """The same mean with each price narrowed to a 32-bit float and the sum rounded
    to 32 bits after each addition, then widened to double and divided by 4."""
    o, h, lo, c = (x.cast("float") for x in (open_, high, low, close))
    return (((o + h) + lo) + c).cast("double") / 4


def trend(open_: Column, close: Column) -> Column:
    """'Up' when open < close and neither is NaN; NULL when either is NULL; else 'Down'.

    Spark orders NaN above every number, so the NaN test is explicit: a NaN close
    must not count as a rise.
    """
    return (F.when(open_.isNull() | close.isNull(), F.lit(None).cast("string"))
            .when((open_ < close) & ~F.isnan(open_) & ~F.isnan(close), F.lit(UP))
            .otherwise(F.lit(DOWN)))


def surge_flag(volume: Column, baseline: Column, factor: float = SURGE_FACTOR) -> Column:
    """True when both are present and volume >= factor * baseline; never NULL."""
    return F.coalesce(volume >= F.lit(factor) * baseline, F.lit(False))
